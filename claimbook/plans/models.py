"""Models fitted to the ledger and the consolidated claims.

Queries that accept ``output`` write ``result`` and ``report`` tables to that directory (a new work
directory by default) and log the report.
"""

import logging
import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimbook.models import (
    anomalies,
    claim_classifier,
    company_type,
    forecast,
    market_level,
    segments,
    wordings,
)
from claimbook.plans import inputs
from claimbook.sources.tables import read_table
from claimbook.storage import save_table, generate_work_path

log = logging.getLogger(__name__)


def clipped_market_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quarter's market mean, removing outlier company totals by sigma clipping."""
    return market_level.compute_sigma_clipped_mean(
        inputs.read_staged_totals(spark, data_dir)
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quarterly claim expense index that controls for company entry and exit."""
    return market_level.fit_market_index(inputs.read_staged_totals(spark, data_dir))


def forecast_expenses(
    spark: SparkSession,
    data_dir: str,
    target: str = "1T2023",
    output: str | None = None,
) -> DataFrame:
    """Return each company's forecast and actual claim totals for a held-out quarter."""
    forecasts = forecast.forecast_expenses(
        inputs.read_staged_totals(spark, data_dir), target
    )
    return _with_report(forecasts, forecast.forecast_errors, output)


def classify_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each ledger row as claim or non-claim with a model trained on ``claim_labels``."""
    ledger = read_table(spark, data_dir, "ledger_rows")
    predictions = claim_classifier.classify_claims(
        ledger, read_table(spark, data_dir, "claim_labels")
    )
    return _with_report(predictions, claim_classifier.held_out_accuracy, output)


def segment_companies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster companies into five segments by the size and volatility of their claim expenses."""
    segmented = segments.segment_companies(inputs.read_staged_totals(spark, data_dir))
    return _with_report(segmented, segments.segment_profiles, output)


def infer_company_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each company's type from its accounts to impute missing registry values."""
    ledger = inputs.read_ledger(spark, data_dir)
    companies = inputs.companies(spark, data_dir)
    predictions = company_type.infer_company_type(ledger, companies)
    return _with_report(predictions, company_type.type_accuracy, output)


def anomalous_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all filings for audit by their deviation from the company's history and its peers."""
    ledger = inputs.read_ledger(spark, data_dir)
    companies = inputs.companies(spark, data_dir)
    return anomalies.rank_anomalous_filings(ledger, companies)


def harmonize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each claim description to a common expense category and a canonical description."""
    return wordings.harmonize_descriptions(inputs.read_staged(spark, data_dir))


def _with_report(
    result: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    output = output or generate_work_path(result.sparkSession, "model")
    saved_result = save_table(result, posixpath.join(output, "result"))
    report = save_table(build_report(saved_result), posixpath.join(output, "report"))
    log.info("Report in %s: %s", output, report.collect())
    return saved_result
