"""Publish the expense summary, either as a full refresh or incrementally."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from claimbook import schemas, storage
from claimbook.functions.moments import MOMENTS_TYPE, merge_moments, compute_moments
from claimbook.operators import summary
from claimbook.operators.quality import count_by_tax_id_status
from claimbook.session import run_concurrently
from claimbook.sinks.handover import csv_export, read_staged_csv
from claimbook.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

VALIDATION_REPORT = "validation_report"

_STATS_SCHEMA = (
    f"razao_social string, uf string, moments {MOMENTS_TYPE}, outcome string"
)


def summarize_expenses(
    spark: SparkSession, consolidated_csv: str, summary_csv: str
) -> DataFrame:
    """Summarize the consolidated CSV export into a CSV directory and return the written summary.

    When the output files are read in filename order, rows are sorted by total, descending.
    """
    claims = read_staged_csv(spark, consolidated_csv, schemas.CONSOLIDATED_SCHEMA)
    export_summary(summary.compute_company_state_stats(claims), summary_csv)
    return read_staged_csv(spark, summary_csv, schemas.SUMMARY_SCHEMA)


def export_summary(stats: DataFrame, summary_csv: str) -> None:
    """Overwrite the summary CSV directory with ``stats``, sorted by total before rounding."""
    csv_export(summary.round_measures(summary.sort_stats_by_total(stats)), summary_csv)


class ClaimTotals:
    """Consolidated claims pre-aggregated in one pass, shared by the summary and its validation."""

    def __init__(self, consolidated: DataFrame):
        by_company = consolidated.groupBy("reg_ans", "cnpj", *summary.SUMMARY_KEYS)
        agg_exprs = count("*").alias("n_rows"), compute_moments(
            col("valor_despesa")
        ).alias("moments")
        self._totals = storage.materialize(by_company.agg(*agg_exprs), "claim-totals")

    def publish(self, summary_csv: str, validation_table: str) -> DataFrame:
        """Overwrite the summary and the tax ID validation report, and return the saved report."""
        return run_concurrently(
            self._totals.sparkSession,
            lambda: storage.save_table(
                count_by_tax_id_status(self._totals), validation_table
            ),
            lambda: export_summary(self._stats(), summary_csv),
        )[0]

    def leaders(self, n_rows: int = 5) -> DataFrame:
        """Return the top ``n_rows`` summary rows, ranked by unrounded total."""
        return summary.build_expense_summary(
            summary.sort_stats_by_total(self._stats()).limit(n_rows)
        )

    def by_tax_status(self) -> DataFrame:
        """Aggregate by company name, state and tax ID status, flagging ``summarized`` groups."""
        total = F.sum("moments.total").cast("double").alias("total")
        return count_by_tax_id_status(self._totals, summary.SUMMARY_KEYS, total).select(
            *summary.SUMMARY_KEYS,
            "cnpj_status",
            (isnotnull("razao_social") & isnotnull("uf")).alias("summarized"),
            "n_rows",
            "n_companies",
            "total",
        )

    def _stats(self) -> DataFrame:
        by_name_and_state = summary.filter_with_name_and_state(self._totals).groupBy(
            *summary.SUMMARY_KEYS
        )
        return by_name_and_state.agg(merge_moments(col("moments")).alias("moments"))


def validate_consolidated_csv(
    spark: SparkSession, consolidated_csv: str, output: str
) -> DataFrame:
    """Summarize a CSV export and validate its tax IDs in one pass. File layouts may differ.

    Overwrites the ``summary`` CSV directory and the ``validation_report`` table under ``output``,
    and returns :meth:`ClaimTotals.by_tax_status`. Rows with invalid tax IDs are still summarized.
    """
    totals = ClaimTotals(
        read_staged_csv(spark, consolidated_csv, schemas.CONSOLIDATED_SCHEMA)
    )
    summary_csv = posixpath.join(output, "summary")
    report = totals.publish(summary_csv, posixpath.join(output, VALIDATION_REPORT))
    log.info(
        "Claims and companies by tax-ID status: %s",
        sorted(map(tuple, report.collect())),
    )
    return totals.by_tax_status()


class SummaryStore:
    """An expense summary that is updated incrementally, without rereading earlier claims.

    It stores the exact moments for each row, so the result always matches a full recomputation.
    Before each version is committed, the names of its batches are recorded in a manifest.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._stats = VersionedTable(
            spark, posixpath.join(path, "stats"), _STATS_SCHEMA
        )

    def add_batch(self, name: str, consolidated: DataFrame) -> bool:
        """Merge a batch of claims unless ``name`` was already applied. Return True if merged."""
        if len(name.splitlines()) != 1 or name != name.strip():
            raise ValueError(f"A batch needs a name of one line, not {name!r}")
        version = self._stats.next_version()
        applied_batches = (
            storage.read_control_file(self._spark, self._note(version - 1)) or ""
        ).splitlines()
        if name in applied_batches:
            return False
        batch_stats = summary.compute_company_state_stats(consolidated)
        storage.write_control_file(
            self._spark, self._note(version), "\n".join([*applied_batches, name])
        )
        self._stats.write(
            summary.merge_stats(self._stats.latest(), batch_stats), version
        )
        return True

    def summary(self) -> DataFrame:
        """Return the summary, with each row's merge ``outcome`` from the latest batch."""
        return summary.build_expense_summary(self._stats.latest())

    def _note(self, version: int) -> str:
        return posixpath.join(self._path, "batches", f"{version}.txt")
