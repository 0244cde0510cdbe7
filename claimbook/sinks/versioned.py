"""Versioned Parquet tables. Each update adds a numbered directory instead of editing in place.

A version is committed once Spark writes its ``_SUCCESS`` marker, so partial writes are invisible
to readers and retrying a version is safe. This module never deletes superseded versions; cleanup
is left to the storage retention policy.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from claimbook import storage
from claimbook.operators.ordering import get_last_per_key

_VERSION_COLUMN = "table_version"
_BUCKET_COLUMN = "key_bucket"
_N_BUCKETS = 4096


class VersionedTable:
    """A directory of table versions, read individually (snapshots) or together (appends)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = storage.glob_paths(
            self.spark, posixpath.join(self.folder("*"), "_SUCCESS")
        )
        return sorted(
            int(posixpath.dirname(marker).rpartition("=")[2]) for marker in markers
        )

    def next_version(self) -> int:
        return max(self.versions(), default=0) + 1

    def folder(self, version: int | str) -> str:
        return posixpath.join(self.path, f"{_VERSION_COLUMN}={version}")

    def write(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version``, overwriting any output from an earlier attempt."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            self.folder(version), mode="overwrite", partitionBy=self.partition_by
        )

    def commit(self, df: DataFrame, version: int) -> None:
        """Write a micro-batch as ``version``, unless it is a replay of a committed version."""
        if storage.exists(self.spark, posixpath.join(self.folder(version), "_SUCCESS")):
            # A replayed batch must still be evaluated for the streaming state to advance.
            df.write.format("noop").mode("append").save()
        else:
            self.write(df, version)

    def read(
        self, versions: Sequence[int] | None = None, version_as: str = ""
    ) -> DataFrame:
        """Read ``versions`` (default: all), adding a version column named ``version_as`` if set."""
        paths = [
            self.folder(v) for v in (self.versions() if versions is None else versions)
        ]
        reader = self.spark.read.schema(self.schema)
        if paths:
            df = reader.option("basePath", self.path).parquet(*paths)
        else:
            df = reader.parquet().withColumn(_VERSION_COLUMN, lit(None))
        if version_as:
            df = df.withColumn(version_as, col(_VERSION_COLUMN).cast("bigint"))
        return df.drop(_VERSION_COLUMN)

    def latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none exists."""
        return self.read(self.versions()[-1:])


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the changed rows, not the table size.

    Each batch is appended to a change log, and reads return the latest row per key. A merged
    snapshot is written every ``snapshot_every`` batches to bound the read cost. If ``bucket_by``
    (an expression over the keys) is set, snapshots are partitioned by its hash, so key lookups
    scan only the matching buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        bucket_by: Column | None = None,
    ):
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        bucket_hash = F.hash(lit(0) if bucket_by is None else bucket_by)
        self._bucket = pmod(bucket_hash, lit(_N_BUCKETS)).alias(_BUCKET_COLUMN)
        fields = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fields
        snapshot_schema = StructType([*fields]).add(_BUCKET_COLUMN, "integer")
        self._changes = VersionedTable(spark, posixpath.join(path, "changes"), schema)
        self._snapshots = VersionedTable(
            spark, posixpath.join(path, "snapshots"), snapshot_schema, _BUCKET_COLUMN
        )

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df``, which must have one row per key, and return the committed batch."""
        self._changes.commit(df, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0:
            snapshot = (
                self.read().select("*", self._bucket).hint("rebalance", _BUCKET_COLUMN)
            )
            self._snapshots.commit(snapshot, batch_id)
        return self._changes.read([batch_id])

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in ``among``."""
        snapshot_versions = self._snapshots.versions()[-1:]
        change_versions = [
            v
            for v in self._changes.versions()
            if v > max(snapshot_versions, default=-1)
        ]
        snapshot = self._snapshots.read(snapshot_versions, version_as="batch_id")
        if among is not None and snapshot_versions:
            buckets = [
                bucket for (bucket,) in among.select(self._bucket).distinct().collect()
            ]
            snapshot = snapshot.filter(col(_BUCKET_COLUMN).isin(buckets))
        df = snapshot.drop(_BUCKET_COLUMN).unionByName(
            self._changes.read(change_versions, version_as="batch_id")
        )
        if among is not None:
            df = df.join(among.distinct(), among.columns, "left_semi")
        return get_last_per_key(df, self.keys, "batch_id").drop("batch_id")
