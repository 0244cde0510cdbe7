"""Streaming sources for table rows and files that arrive in a folder."""

import posixpath
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from claimbook import storage
from claimbook.schemas import INPUT_SCHEMAS
from claimbook.session import clone_session, get_task_count
from claimbook.sources.files import list_files_lazily
from claimbook.sources.tables import read_table

# Name of the manifest subfolder for jobs that stream files.
MANIFEST = "manifest"

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# State grows with the number of companies and claims, so store it off-heap unless overridden.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``folder``, regardless of age, using the schema of ``table``."""
    settings = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_SETTINGS.items()
    }
    session = clone_session(spark, settings)
    return _read_parquet_stream(session, folder, INPUT_SCHEMAS[table], files_per_batch)


class FileManifest:
    """An append-only table of the files discovered under ``root``, regardless of name or age.

    Executors list the folder and detect new files. The streaming query reads only the manifest,
    one manifest file per micro-batch.
    """

    _SCHEMA = "path string, uri string, n_bytes bigint"

    def __init__(
        self, spark: SparkSession, root: str, folder: str, files_per_batch: int
    ):
        self._spark = spark
        self._folder = folder
        self._files_per_batch = files_per_batch
        self._landed = list_files_lazily(spark, root).select("path", "uri", "n_bytes")
        storage.make_folder(spark, folder)

    def enter_new_files(self) -> None:
        registered = self._spark.read.schema(self._SCHEMA).parquet(self._folder)
        unregistered = self._landed.join(registered, "path", "left_anti")
        new_files = storage.checkpoint(unregistered.hint("rebalance"))
        if not new_files.isEmpty():
            writer = new_files.write.option("maxRecordsPerFile", self._files_per_batch)
            writer.parquet(self._folder, mode="append")

    def stream(self) -> DataFrame:
        """Stream ``path, uri, n_bytes`` once per registered file, without reading its contents."""
        return _read_parquet_stream(
            self._spark, self._folder, self._SCHEMA, files_per_batch=1
        )


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored input table as a stream of ``n_batches`` micro-batches, as in a backfill.

    The table's files are streamed directly. If there are too few, a repartitioned copy is used.
    """
    df = read_table(spark, data_dir, table)
    folder = posixpath.join(data_dir, f"{table}.parquet")
    if len(df.inputFiles()) < max(n_batches, 2):
        folder = storage.generate_work_path(spark, f"{table}-replay")
        partitioned = df.repartition(n_batches * get_task_count(spark), df.columns[0])
        df = storage.save_table(partitioned, folder)
    # Streaming can't coalesce small partitions at runtime, and each adds overhead to every batch.
    n_tasks = get_task_count(spark, storage.get_stored_bytes(spark, folder))
    n_partitions = min(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    session = clone_session(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})
    return read_table_stream(
        session, folder, table, max(1, ceil(len(df.inputFiles()) / n_batches))
    )


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(folder)
