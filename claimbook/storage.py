"""Shared storage utilities for work folders, checkpoints and file system operations.

Intermediate results are written to ``spark.checkpoint.dir``, which all executors can access,
so that jobs can recover from executor loss.
"""

import atexit
import posixpath
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OBJECT_HASH_AGGREGATE_KEY = "spark.sql.execution.useObjectHashAggregateExec"
_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Each open Parquet file buffers a row group, so limit the number of writers per task.
_MAX_CONCURRENT_WRITERS = 4
_OUTPUT_FILE_PATTERN = re.compile(
    r"/(\.?(_SUCCESS|part-\d[^/]*\.(csv|parquet))(\.crc)?|_temporary|\.spark-staging-[^/]+)\Z"
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder for intermediate results.

    It must be configured except in local mode, which defaults to a temporary folder that is
    deleted on process exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="claimbook-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def generate_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique folder path in shared storage."""
    return posixpath.join(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that downstream branches don't recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as an intermediate Parquet table and clean up its shuffle files.

    Unlike a checkpoint, the table supports column pruning and gives the planner size statistics.
    """
    spark = df.sparkSession
    path = generate_work_path(spark, prefix)
    with _override_setting(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def save_table(
    df: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the saved table.

    Each task writes partitions concurrently and sorts its rows only if it exceeds the writer limit.
    """
    spark = df.sparkSession
    check_replaceable(spark, path)
    writer = df.write.option("partitionOverwriteMode", "static")
    with (
        _override_setting(spark, _CONCURRENT_WRITERS_KEY, str(_MAX_CONCURRENT_WRITERS))
        if partition_by
        else nullcontext()
    ):
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent partition writers, so tasks sort only past the writer limit."""
    return _override_setting(
        spark, _CONCURRENT_WRITERS_KEY, str(_MAX_CONCURRENT_WRITERS)
    )


def use_sort_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use sort-based aggregation, for collecting sets over high-cardinality keys.

    Object hash aggregation would soon fall back to sorting anyway, with every key in memory twice.
    """
    return _override_setting(spark, _OBJECT_HASH_AGGREGATE_KEY, "false")


def save_metrics(spark: SparkSession, path: str, **metrics: int) -> None:
    """Overwrite the table at ``path`` with a single row of counts."""
    columns = (lit(value).cast("bigint").alias(name) for name, value in metrics.items())
    save_table(spark.range(1, numPartitions=1).select(*columns), path)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but Spark output, to guard against mistyped paths."""
    file_system, hadoop_path = _resolve_file_system(spark, path)
    if file_system.exists(hadoop_path) and not _contains_only_spark_output(spark, path):
        raise FileExistsError(
            f"Not replacing {path}, where something is no earlier output"
        )


def _contains_only_spark_output(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_file_system(spark, path)
    if not file_system.getFileStatus(hadoop_path).isDirectory():
        return False
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    # Fetch all paths in a single Py4J call instead of one per file.
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(entries).mkString("\0")
    unmatched = (
        entry
        for entry in joined_paths.split("\0")
        if entry and not _OUTPUT_FILE_PATTERN.search(entry)
    )
    return all(
        "=" in posixpath.basename(child) and _contains_only_spark_output(spark, child)
        for child in unmatched
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` using Spark's default file system and working directory."""
    file_system, hadoop_path = _resolve_file_system(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_file_system(spark, path)
    return file_system.exists(hadoop_path)


def get_stored_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_file_system(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_largest_file_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_file_system(spark, path)
    sizes = (
        (
            entry.getLen()
            if entry.isFile()
            else get_largest_file_bytes(spark, entry.getPath().toString())
        )
        for entry in file_system.listStatus(hadoop_path)
    )
    return max(sizes, default=0)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_file_system(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_file_system(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def read_control_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a small control file, or ``None`` if it does not exist."""
    file_system, hadoop_path = _resolve_file_system(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_control_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small control file, overwriting any existing content."""
    file_system, hadoop_path = _resolve_file_system(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring it only if this thread changed it."""
    previous_value = spark.conf.get(key)
    if previous_value != value:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(key, previous_value)


def _resolve_file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
