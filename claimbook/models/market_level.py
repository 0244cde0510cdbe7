"""Market-level metrics that are robust to very large companies and to market entry and exit.

Both take the output of :func:`~claimbook.operators.trends.compute_calendar_totals`. All work that
scales with the number of companies runs in Spark; only calendar-quarter aggregates are collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    log,
    size,
    sort_array,
)

from claimbook.functions.moments import compute_stddev_bounds, compute_moments
from claimbook.functions.periods import quarter_label
from claimbook.operators.reports import MIN_GROWTH_BASE
from claimbook.storage import checkpoint

_INTERVALS_SCHEMA = pa.schema(
    {
        "trimestre": pa.string(),
        "low": pa.decimal128(38, 6),
        "high": pa.decimal128(38, 6),
    }
)
_CLIPPED_MEANS_SCHEMA = pa.schema(
    {
        "trimestre": pa.string(),
        "n_companies": pa.int64(),
        "plain_mean": pa.float64(),
        "n_kept": pa.int64(),
        "clipped_mean": pa.float64(),
        "n_rounds": pa.int32(),
    }
)


def compute_sigma_clipped_mean(totals: DataFrame, n_deviations: float = 3) -> DataFrame:
    """Compute quarterly means, iteratively dropping totals beyond ``n_deviations`` sigmas.

    The retained totals always lie in a single interval, so no data is rewritten. Each iteration
    aggregates the moments within each unconverged quarter's interval, then narrows the interval.
    """
    if n_deviations < 1:
        raise ValueError(
            "Clipping at less than one deviation could discard every total"
        )
    spark, total = totals.sparkSession, col("total")
    moments = compute_moments(total)
    in_bounds = total.between(col("low"), col("high"))
    remaining = totals = checkpoint(totals.select("trimestre", total))
    stats = {}
    while True:
        unconverged = []
        for quarter, sums in remaining.groupBy("trimestre").agg(moments).collect():
            previous = stats.get(quarter)
            if previous is None or sums.n < previous["n_kept"]:
                stats[quarter] = {
                    "trimestre": quarter,
                    **_update_clipping_stats(previous, sums, n_deviations),
                }
                unconverged.append(stats[quarter])
        if not unconverged:
            return spark.createDataFrame(
                pa.Table.from_pylist([*stats.values()], _CLIPPED_MEANS_SCHEMA)
            )
        intervals = spark.createDataFrame(
            pa.Table.from_pylist(unconverged, _INTERVALS_SCHEMA)
        )
        remaining = totals.join(broadcast(intervals), "trimestre").filter(in_bounds)


def fit_market_index(
    totals: DataFrame, min_total: float = MIN_GROWTH_BASE
) -> DataFrame:
    """Fit ``log(total) = company effect + quarter effect`` and return quarter effects as an index.

    The earliest quarter is the base, at 100. Quarters that aren't connected to it through a chain
    of shared companies get a null index.

    Demeaning by company removes the company fixed effects exactly. This leaves one linear equation
    per quarter, whose coefficients Spark aggregates in a single pass, with no iterative fitting.
    """
    company_window = Window.partitionBy("reg_ans")
    log_total = log("total")
    demeaned = totals.filter(col("total") > min_total).select(
        "quarter",
        (log_total - avg(log_total).over(company_window)).alias("deviation"),
        sort_array(collect_list("quarter").over(company_window)).alias("filed"),
    )
    # Pre-aggregate companies that filed the same quarters, since they have the same coefficients.
    quarter_pairs = (
        demeaned.groupBy("filed", "quarter")
        .agg(count("*").alias("n_companies"), F.sum("deviation").alias("deviation"))
        .withColumn("other", explode("filed"))
        .groupBy("quarter", "other")
        .agg(
            F.sum("n_companies").alias("n_companies"),
            F.sum(col("n_companies") / size("filed")).alias("weight"),
            F.sum("deviation").alias("deviation"),
        )
    )
    index = totals.sparkSession.createDataFrame(_solve_index(quarter_pairs.toArrow()))
    label = quarter_label(col("quarter")).alias("trimestre")
    return index.select(label, "n_companies", "index_value")


def _update_clipping_stats(
    previous: dict | None, moments: Row, n_deviations: float
) -> dict:
    """Update a quarter's clipping statistics from the ``moments`` of its remaining totals."""
    mean = float(moments.total / moments.n)
    bounds = compute_stddev_bounds(moments, n_deviations)
    stats = {"n_kept": moments.n, "clipped_mean": mean}
    if previous is None:
        return {
            "n_companies": moments.n,
            "plain_mean": mean,
            "n_rounds": 0,
            **stats,
            **bounds,
        }
    interval = {
        "low": max(previous["low"], bounds["low"]),
        "high": min(previous["high"], bounds["high"]),
    }
    return {**previous, "n_rounds": previous["n_rounds"] + 1, **stats, **interval}


def _solve_index(quarter_pairs: pa.Table) -> pa.Table:
    """Solve the normal equations for the quarters connected to the earliest, whose effect is 0."""
    sums = {
        name: quarter_pairs.sort_by("quarter")[name].to_numpy()
        for name in quarter_pairs.column_names
    }
    is_diagonal = sums["quarter"] == sums["other"]
    quarters = sums["quarter"][is_diagonal]
    n_companies = sums["n_companies"][is_diagonal]
    rows, columns = (
        np.searchsorted(quarters, sums[key]) for key in ("quarter", "other")
    )
    matrix = np.diag(n_companies.astype(float))
    matrix[rows, columns] -= sums["weight"]

    connected = np.arange(len(quarters)) == 0
    while not connected[neighbours := columns[connected[rows]]].all():
        connected[neighbours] = True
    free = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(quarters))
    effects[free] = np.linalg.solve(
        matrix[np.ix_(free, free)], sums["deviation"][is_diagonal][free]
    )
    values = pa.array(100 * np.exp(effects), mask=~connected)
    return pa.table(
        {"quarter": quarters, "n_companies": n_companies, "index_value": values}
    )
