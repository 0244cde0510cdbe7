"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from claimbook.functions.money import sum_or_zero
from claimbook.storage import checkpoint, materialize

BROADCAST_BYTES_SETTING = "spark.claimbook.lookup.broadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_HASHED_BYTES_PER_PARTITION = 64 << 20
_FIELD_BYTES = 24
_ELEMENT_BYTES = 9
# Salted keys are hash-partitioned, so many small buckets balance better than a few large ones.
_SALTS_PER_PARTITION = 8


class LookupTable:
    """A checkpointed table with one or a few rows per key that picks its join strategy by size.

    A small table is broadcast, which avoids shuffling the fact side. Otherwise, the fact side's
    hot keys are salted: their rows are distributed across as many tasks as needed, and only the
    matching rows of this table are replicated.

    A ``unique`` table, with one row per key, partitions evenly. If its partitions are small enough
    to fit in memory, a shuffle hash join is used to avoid sorting.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], unique: bool = False):
        self.rows = checkpoint(rows)
        self.keys = list(keys)
        self.unique = unique
        row_bytes = _estimate_value_bytes(struct(*rows.columns), rows.schema)
        self.n_rows, self.n_bytes = self.rows.agg(
            count("*"), sum_or_zero(row_bytes)
        ).first()

    def fits_broadcast(self, spark: SparkSession) -> bool:
        """Return whether the table can be broadcast. If not, joins scan the fact side twice."""
        return self.n_bytes <= _get_broadcast_threshold(spark)

    def attach_to(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to this table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.fits_broadcast(facts.sparkSession):
            return facts.join(broadcast(self.rows), self.keys, how)
        partition_bytes = self.n_bytes / _get_shuffle_partitions(facts.sparkSession)
        join_hint = (
            "shuffle_hash"
            if self.unique and partition_bytes <= _HASHED_BYTES_PER_PARTITION
            else "merge"
        )
        return salted_join(facts, self.rows, self.keys, how, join_hint)


def lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``table`` with one or a few rows per key; see :class:`LookupTable`."""
    return LookupTable(table, keys).attach_to(facts, how)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    join_hint: str = "merge",
) -> DataFrame:
    """Run a shuffle join, salting each key that has more fact rows than an average partition."""
    counts = facts.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
        count("*").alias("n_rows")
    )
    return _join_with_salt(facts, table, keys, how, counts, join_hint)


def compute_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Materialize the ``aggregates`` and row count ``n_rows`` of each group matching ``having``."""
    groups = rows.groupBy(*keys).agg(count("*").alias("n_rows"), *aggregates)
    return materialize(groups if having is None else groups.filter(having), "groups")


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``rows`` to the output of :func:`compute_group_totals`, salting by known group size.

    This replaces a window over ``keys`` without shuffling a whole group to one task.
    """
    counts = groups.select(xxhash64(*keys).alias("_key_hash"), "n_rows")
    return _join_with_salt(rows, groups, keys, "inner", counts, "merge")


def _join_with_salt(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    counts: DataFrame,
    join_hint: str,
) -> DataFrame:
    salts_by_hash = _get_hot_key_salt_counts(counts)
    if not salts_by_hash:
        return facts.join(table.hint(join_hint), list(keys), how)
    hot_keys = facts.sparkSession.createDataFrame(
        pa.table(
            {"_key_hash": list(salts_by_hash), "_n_salts": list(salts_by_hash.values())}
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        hashed = df.withColumn("_key_hash", xxhash64(*keys))
        with_salt_counts = hashed.join(broadcast(hot_keys), "_key_hash", "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    n_salts = coalesce("_n_salts", lit(1))
    # Unlike a random salt, this hash is deterministic across task retries. The column values
    # distribute the rows of one input partition, and the partition ID distributes identical rows.
    row_hash = xxhash64(spark_partition_id(), *facts.columns)
    salted_facts = add_salt(
        facts, when(n_salts > 1, pmod(row_hash, n_salts)).otherwise(0)
    )
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(
        replicated_table.hint(join_hint), [*keys, "_salt"], how
    ).drop("_salt")


def _get_hot_key_salt_counts(counts: DataFrame) -> dict[int, int]:
    """Return salt counts by key hash for keys with more rows than an average partition.

    The result is safe to collect: there are fewer hot keys than partitions.
    """
    n_partitions = _get_shuffle_partitions(counts.sparkSession)
    skew_ratio = col("n_rows") * n_partitions / counts.agg(F.sum("n_rows")).scalar()
    n_salts = least(ceil(skew_ratio * _SALTS_PER_PARTITION), "n_rows")
    return dict(counts.filter(skew_ratio > 1).select("_key_hash", n_salts).collect())


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, or 0 if automatic broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return 0
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate an upper bound on a value's in-memory size within a row, in bytes."""
    overhead = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            overhead,
        )
    if isinstance(kind, StringType | BinaryType):
        return overhead + coalesce(octet_length(value), lit(0))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return overhead * 2 + coalesce(array_size(value), lit(0)) * _ELEMENT_BYTES
    if isinstance(kind, ArrayType | MapType):
        raise TypeError(f"A lookup table can't hold {kind.simpleString()}")
    return overhead
