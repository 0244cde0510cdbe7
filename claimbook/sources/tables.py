"""Reader for input tables stored as Parquet in a single folder."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from claimbook.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = posixpath.join(data_dir, f"{name}.parquet")
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
