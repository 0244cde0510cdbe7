"""Incremental extraction of claims from the raw zone."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, pmod, xxhash64

from claimbook.operators import ingestion
from claimbook.operators.joins import lookup
from claimbook.operators.ordering import get_last_per_key
from claimbook.sinks.versioned import VersionedTable
from claimbook.sources.archives import (
    BAD_ARCHIVE,
    UNTERMINATED_RECORD,
    get_first_archive_per_folder,
    read_ledger_records,
)
from claimbook.sources.files import filter_paths
from claimbook.storage import checkpoint

log = logging.getLogger(__name__)

_JOURNAL_SCHEMA = "folder string, path string, failed boolean, error string, n_rows bigint, loaded_in int"


class ClaimStore:
    """Store the claims from each raw-zone folder's archive, with a journal of processed archives.

    Each step writes its extract and then commits its archives to the journal under the same
    version number. Only claims referenced by the journal are visible, so a failure between the
    two writes exposes no partial data and the next run retries the step.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._extracts = VersionedTable(
            spark, posixpath.join(path, "extracts"), ingestion.EXTRACT_SCHEMA
        )
        self._journal = VersionedTable(
            spark, posixpath.join(path, "journal"), _JOURNAL_SCHEMA
        )

    def update(
        self, files: DataFrame, run: int, n_steps: int = 1, retry_failed: bool = False
    ) -> int:
        """Ingest archives that are new or supersede their folder's previous archive.

        Records them under run number ``run`` and returns their count. Completed archives are never
        reprocessed; failed ones are retried only with ``retry_failed``, e.g. after a new download.
        With ``n_steps`` > 1, an interruption loses only the step in progress.
        """
        processed = (
            self.archives().filter(~col("failed")) if retry_failed else self.archives()
        )
        unprocessed = get_first_archive_per_folder(files.select("path")).join(
            processed, "path", "left_anti"
        )
        step_col = pmod(xxhash64("path"), lit(n_steps)).alias("step")
        pending = checkpoint(unprocessed.select("path", step_col))
        counts_by_step = dict(pending.groupBy("step").count().collect())
        for step in sorted(counts_by_step):
            paths = pending.filter(col("step") == step)
            self._take_in(filter_paths(files, paths, keep=True), run)
        log.info("%d archives taken in", sum(counts_by_step.values()))
        return sum(counts_by_step.values())

    def next_run(self) -> int:
        return (self._journal.latest().agg(F.max("loaded_in")).first()[0] or 0) + 1

    def archives(self) -> DataFrame:
        """Return each folder's current archive, its ``failed`` flag and the run that loaded it."""
        return get_last_per_key(
            self._journal.read(version_as="version"), ["folder"], "version"
        )

    def claims(self) -> DataFrame:
        """Return the claims from the current archives, with their ``folder`` and ``loaded_in``."""
        extracts = self._extracts.read(self._journal.versions(), version_as="version")
        current_archives = self.archives().select("folder", "version", "loaded_in")
        claims = ingestion.get_extracted_claims(extracts, "folder", "version")
        return lookup(claims, current_archives, ["folder", "version"]).drop("version")

    def _take_in(self, archives: DataFrame, run: int) -> None:
        version = self._journal.next_version()
        self._extracts.write(
            ingestion.build_ledger_extract(read_ledger_records(archives)), version
        )
        entries = (
            self._extracts.read([version])
            .groupBy("folder", "path")
            .agg(
                bool_or(col("status").isin(BAD_ARCHIVE, UNTERMINATED_RECORD)).alias(
                    "failed"
                ),
                F.min("error").alias("error"),
                count_if(col("kind") == "claim").alias("n_rows"),
                lit(run).alias("loaded_in"),
            )
        )
        self._journal.write(entries, version)
