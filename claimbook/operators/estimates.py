"""Approximate aggregations using bounded-size sketches, and stratified sampling for audits."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from claimbook.functions.text import has_value, is_claim, wording
from claimbook.operators.joins import lookup
from claimbook.schemas import MONEY_TYPE, NOT_DETERMINED
from claimbook.storage import checkpoint

SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Below this, an amount has at most 15 digits and round-trips through a double without loss.
_MAX_EXACT_DOUBLE_AMOUNT = 1e9
_SAMPLE_BUCKET_BITS = 16
_SKETCH_GROUPS = 512


def build_company_sketches(
    consolidated: DataFrame, precision_bits: int = SKETCH_BITS
) -> DataFrame:
    """Build a theta ``sketch`` of the companies in each state and year.

    The sketch keeps the smallest key hashes, so duplicates and row order don't affect it.
    With 14 bits it takes at most 128 KiB, and its standard error is 0.8%.
    """
    valid_rows = consolidated.dropna(subset=["reg_ans", "ano"]).filter(
        col("uf") != NOT_DETERMINED
    )
    sketch = theta_sketch_agg("reg_ans", precision_bits)
    return valid_rows.groupBy("uf", "ano").agg(sketch.alias("sketch"))


def estimate_distinct_companies(
    sketches: DataFrame, precision_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate distinct companies per state and year; null in either column marks a rollup row."""
    estimate = theta_sketch_estimate(theta_union_agg("sketch", precision_bits))
    return sketches.cube("uf", "ano").agg(estimate.alias("n_companies"))


def estimate_expense_quantiles(
    consolidated: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate :data:`QUANTILES` of the amounts per company type and quarter.

    Each estimate is an amount from the group, with a relative rank error of at most ``rank_error``.
    """
    amount = col("valor_despesa")
    rows = consolidated.filter(amount.isNotNull()).select(
        struct("modalidade", "trimestre").alias("group"), amount
    )
    percentiles = percentile_approx(
        amount.cast("double"), [*QUANTILES.values()], ceil(1 / rank_error)
    )
    estimates = checkpoint(
        rows.groupBy("group").agg(
            count("*").alias("n_rows"),
            *(percentiles[i].alias(q) for i, q in enumerate(QUANTILES))
        )
    )
    max_abs_estimate = greatest(*(F.abs(q) for q in QUANTILES))
    if not estimates.filter(max_abs_estimate >= _MAX_EXACT_DOUBLE_AMOUNT).isEmpty():
        # The sketch stores doubles, so large amounts lose precision. Recover them in a second pass.
        exact_amounts = (
            F.min(when(amount == col(q), amount)).alias(q) for q in QUANTILES
        )
        estimates = (
            lookup(rows, estimates, ["group"])
            .groupBy("group", "n_rows")
            .agg(*exact_amounts)
        )
    return estimates.select(
        "group.*", "n_rows", *(col(q).cast(MONEY_TYPE) for q in QUANTILES)
    )


def find_frequent_descriptions(
    ledger: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find normalized descriptions on at least ``min_share`` of the rows, shuffling only sketches.

    The count error is below ``tolerance`` of all rows, and no result is more than ``tolerance``
    below ``min_share``. Sketches are merged in two stages so that no task receives them all.
    """
    description = col("descricao")
    # A sketch of m items has an error below 3.5 / m of all rows; here, half the tolerance.
    n_reported = ceil(1 / (min_share - tolerance))
    n_tracked = ceil(7 / tolerance)
    sketch = call_function("approx_top_k_accumulate", col("wording"), lit(n_tracked))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(n_tracked))
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(n_reported))
    return (
        ledger.filter(has_value(description))
        .select(
            wording(description).alias("wording"), spark_partition_id().alias("split")
        )
        .groupBy(col("split") % _SKETCH_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("n_all"))
        # Without a grouping key, Spark would merge the sketches of empty partitions too, and fail.
        .groupBy(lit("all"))
        .agg(merged.alias("sketch"), F.sum("n_all").alias("n_all"))
        .select(inline(top_k).alias("wording", "n_rows"), "n_all")
        .filter(col("n_rows") >= col("n_all") * (min_share - tolerance / 2))
        .select("wording", "n_rows", is_claim(col("wording")).alias("is_claim"))
    )


def draw_audit_sample(
    consolidated: DataFrame, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly one row in ``one_in``, rounded up, stratified by state and quarter.

    The rows with the lowest hashes of ``line_no`` are selected, so the sample is independent of
    partitioning and row order. Each sampled row represents ``weight`` rows.

    To avoid sorting a whole stratum, rows are counted per bucket, a narrow range of hash values.
    Rows past their stratum's cutoff bucket are filtered out before any shuffle, and the rest are
    ranked within their bucket.
    """
    row_hash = col("ticket")
    bucket_size = col("size")
    # Only a tiny stratum can need hashes past four times the sampling rate, so they share a bucket.
    max_bucket = (4 << _SAMPLE_BUCKET_BITS) // one_in
    bucket = least(shiftright(row_hash, 63 - _SAMPLE_BUCKET_BITS), lit(max_bucket))
    rows = consolidated.withColumn(
        "ticket", shiftrightunsigned(xxhash64("line_no", lit(seed)), 1)
    ).withColumns({"stratum": struct("uf", "trimestre"), "lot": bucket})

    stratum_window = Window.partitionBy("stratum")
    n_rows = F.sum(bucket_size).over(stratum_window)
    sample_size = F.ceil(n_rows / one_in)
    cutoff_buckets = (
        rows.groupBy("stratum", "lot")
        .agg(count("*").alias("size"))
        .withColumn(
            "n_wanted",
            sample_size
            - F.sum(bucket_size).over(stratum_window.orderBy("lot"))
            + bucket_size,
        )
        .withColumn("weight", n_rows / sample_size)
        .filter(col("n_wanted").between(1, bucket_size))
        .select("stratum", col("lot").alias("last_lot"), "n_wanted", "weight")
    )
    rank = row_number().over(
        Window.partitionBy("stratum", "lot").orderBy(row_hash, "line_no")
    )
    return (
        lookup(rows, cutoff_buckets, ["stratum"])
        .filter(col("lot") <= col("last_lot"))
        .withColumn("rank", rank)
        .filter((col("lot") < col("last_lot")) | (col("rank") <= col("n_wanted")))
        .select("line_no", "reg_ans", "uf", "trimestre", "valor_despesa", "weight")
    )
