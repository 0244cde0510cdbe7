"""Order-dependent operators that avoid processing an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from claimbook.storage import checkpoint

SortOrder = Sequence[Column | str]


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ``order``, with all columns. Null keys form a group.

    Optimized for many rows that differ only in the last column of ``order``: a hash aggregate
    deduplicates those first, which reduces the input to the sort that ``min_by`` requires.
    """
    tiebreaker = order[-1]
    other_columns = [column for column in df.columns if column != tiebreaker]
    deduplicated = df.groupBy(*other_columns).agg(F.min(tiebreaker).alias(tiebreaker))
    first_row = min_by(struct(*df.columns), struct(*order))
    return deduplicated.groupBy(*keys).agg(first_row.alias("_row")).select("_row.*")


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Return the full row with the greatest ``order_column`` per key. Null keys form a group."""
    last_row = max_by(
        struct(*(column for column in df.columns if column not in keys)), order_column
    )
    return (
        df.groupBy(*keys)
        .agg(last_row.alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def get_top_n(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows in ``order``, prepending their 1-based rank as ``place``."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")


def get_top_n_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return each group's first ``n`` rows in ``order``, with their 1-based rank in ``place``.

    Spark applies the limit within each input partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn(place, row_number).filter(col(place) <= n)


def with_running_sums(
    df: DataFrame, order: SortOrder, group_keys: Sequence[str] = (), **exprs: Column
) -> DataFrame:
    """Add a struct column per keyword with its expression's running sum and group total.

    ``so_far`` is the sum up to and including the current row in ``order``, which must be unique
    within a group. ``overall`` is the group total. A literal 1 yields the row number and row count.

    A plain window would process each group in a single task. Instead, rows are range-partitioned,
    and each partition adds its local running sum to the group's total from preceding partitions.
    """
    partition_key = struct(spark_partition_id().alias("_range"), *group_keys)
    partitioned = checkpoint(
        df.repartitionByRange(*group_keys, *order).withColumn("_part", partition_key)
    )

    # These windows process one row per range partition, regardless of group size.
    group_window = Window.partitionBy(*(f"_part.{column}" for column in group_keys))
    preceding_window = group_window.orderBy("_part._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_part")
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            "_part",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in exprs)
            ).alias("_earlier"),
            struct(
                *(F.sum(name).over(group_window).alias(name) for name in exprs)
            ).alias("_overall"),
        )
    )

    local_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: struct(
            (
                coalesce(f"_earlier.{name}", lit(0)) + F.sum(expr).over(local_window)
            ).alias("so_far"),
            col(f"_overall.{name}").alias("overall"),
        )
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(offsets, "_part")
        .withColumns(sums)
        .drop("_part", "_earlier", "_overall")
    )
