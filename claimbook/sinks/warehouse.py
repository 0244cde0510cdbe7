"""Warehouse tables in the Spark catalog: a company dimension, a fact table and a summary."""

import posixpath
import uuid
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, when
from pyspark.sql.types import StructType

from claimbook import schemas, storage

COMPANIES_TABLE = "operadoras"
FACTS_TABLE = "despesas"
SUMMARY_TABLE = "despesas_agregadas"

TABLE_SCHEMAS = {
    COMPANIES_TABLE: schemas.COMPANIES_SCHEMA,
    FACTS_TABLE: schemas.FACTS_SCHEMA,
    SUMMARY_TABLE: schemas.SUMMARY_SCHEMA,
}
PERIOD_COLUMNS = ("ano", "trimestre")

# Quarter labels can be arbitrary strings, so partition directories use a derived key.
_PARTITION_COLUMNS = ("ano", "quarter_key")
_STORED_SCHEMAS = {
    **TABLE_SCHEMAS,
    FACTS_TABLE: f"{schemas.FACTS_SCHEMA}, quarter_key string",
}


class Warehouse:
    """The three warehouse tables in one database. The fact table is partitioned by period.

    If ``location`` is set, each table is an external table at ``<location>/<table>``, so later
    sessions can find the data even without a persistent catalog.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not database.isidentifier():
            raise ValueError(f"Not a plain database name: {database!r}")
        self.spark, self.database = spark, database
        self.location = location and storage.qualify_path(spark, location)

    def create_tables(self) -> None:
        """Create the database and its tables if they do not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {self._located_at('')}"
        )
        for table, schema in _STORED_SCHEMAS.items():
            qualified_name = self._name(table)
            if self.spark.catalog.tableExists(qualified_name):
                continue
            if self.location:
                storage.check_replaceable(self.spark, self._folder(table))
                storage.make_folder(self.spark, self._folder(table))
            partition_clause = (
                f"PARTITIONED BY ({', '.join(_PARTITION_COLUMNS)})"
                if table == FACTS_TABLE
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({schema}) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'static') {partition_clause} {self._located_at(table)}"
            )
            if partition_clause and self.location:
                self.spark.catalog.recoverPartitions(qualified_name)

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite all rows of a table, preserving its definition."""
        qualified_name = self._name(table)
        output_df = _rebalance_by_period(df) if table == FACTS_TABLE else df
        with (
            storage.use_concurrent_writers(self.spark)
            if table == FACTS_TABLE
            else nullcontext()
        ):
            output_df.select(self.spark.table(qualified_name).columns).write.insertInto(
                qualified_name, overwrite=True
            )

    def read(self, table: str) -> DataFrame:
        columns = StructType.fromDDL(TABLE_SCHEMAS[table]).fieldNames()
        return self.spark.table(self._name(table)).select(columns)

    def read_quarters(self, *labels: str) -> DataFrame:
        """Read the facts for the given quarter labels, pruning all other partitions."""
        partition_filter = col("quarter_key").isin(
            *(_build_quarter_key(lit(label)) for label in labels)
        )
        return (
            self.spark.table(self._name(FACTS_TABLE))
            .filter(partition_filter)
            .select(*schemas.FACT_COLUMNS)
        )

    def _name(self, table: str) -> str:
        return f"`{self.database}`.{table}"

    def _folder(self, table: str) -> str:
        return posixpath.join(self.location, table)

    def _located_at(self, table: str) -> str:
        if not self.location:
            return ""
        escaped_path = self._folder(table).replace("\\", "\\\\").replace("'", "\\'")
        return f"LOCATION '{escaped_path}'"


def generate_work_database_name() -> str:
    """Generate a unique database name for this run."""
    return f"claimbook_{uuid.uuid4().hex}"


def replace_periods(facts: DataFrame, path: str) -> None:
    """Overwrite the partitions of the fact table at ``path`` for the periods in ``facts``.

    Other partitions are left unchanged. New files are written to a staging directory and committed
    once all tasks finish. The write is idempotent: rerunning the same batch after a failure at any
    point produces the same table as an uninterrupted run.
    """
    storage.check_replaceable(facts.sparkSession, path)
    writer = _rebalance_by_period(
        facts.select(*schemas.FACT_COLUMNS)
    ).write.partitionBy(*_PARTITION_COLUMNS)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(_STORED_SCHEMAS[FACTS_TABLE])
        .parquet(path)
        .select(*schemas.FACT_COLUMNS)
    )


def _rebalance_by_period(facts: DataFrame) -> DataFrame:
    """Rebalance by period to avoid small files while letting Spark split skewed partitions."""
    keyed_facts = facts.withColumn("quarter_key", _build_quarter_key(col("trimestre")))
    return keyed_facts.hint("rebalance", *_PARTITION_COLUMNS)


def _build_quarter_key(label: Column) -> Column:
    """Return the label if it is 1-32 uppercase letters or digits, otherwise its SHA-256 hash."""
    return when(label.rlike(r"^[0-9A-Z]{1,32}\z"), label).otherwise(sha2(label, 256))
