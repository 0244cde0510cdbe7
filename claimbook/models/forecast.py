"""Forecasting of a company's next quarterly total from its history."""

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    asinh,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    sinh,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    zip_with,
)

from claimbook.functions.periods import quarter_index, quarter_of_year
from claimbook.storage import checkpoint

_MIN_RESIDUAL = 0.03
# Regularisation towards the typical total, in training examples. It weakens as the data grows.
_PRIOR_CASES = 1.0


def forecast_expenses(
    totals: DataFrame, target: str, history_quarters: int = 8, tolerance: float = 0.005
) -> DataFrame:
    """Forecast the ``target`` quarter for companies with totals one and four quarters earlier.

    Fits one pooled model on the same quarter of earlier years. It regresses a quarter on the
    preceding ``history_quarters``, all expressed as asinh-scaled ratios to the company's typical
    size. For robustness to outliers it minimises the absolute error, reweighting until every
    coefficient changes by less than ``tolerance``. ``baseline`` is the total a year before the
    target, and is the fallback forecast if there are no training examples.
    """
    if history_quarters < 4:
        raise ValueError(
            "The history must cover at least the four quarters before the target"
        )
    target_index = quarter_index(lit(target))
    examples = checkpoint(_build_examples(totals, target_index, history_quarters))
    training = examples.filter(
        (col("origin") < target_index) & col("label").isNotNull()
    )
    forecast = col("baseline")
    if n_examples := training.count():
        prediction = _linear_prediction(
            _fit_lad_regression(training, _PRIOR_CASES / n_examples, tolerance)
        )
        forecast = sinh(prediction + math.asinh(1)) * col("usual")
    target_examples = examples.filter(col("origin") == target_index)
    return target_examples.select(
        "reg_ans", "baseline", "actual", forecast.alias("forecast")
    )


def forecast_errors(forecasts: DataFrame, min_actual: float = 1000) -> DataFrame:
    """Return the median relative error of the model and of the baseline, in one row."""
    actual = col("actual")
    errors = (
        percentile_approx(F.abs(col(column) - actual) / actual, 0.5).alias(
            f"{column}_error"
        )
        for column in ("forecast", "baseline")
    )
    return forecasts.filter(actual > min_actual).agg(
        count("*").alias("n_companies"), *errors
    )


def _fit_lad_regression(
    training: DataFrame, penalty: float, tolerance: float
) -> np.ndarray:
    """Return the intercept and slopes of ``label`` on ``shape``, by reweighted least squares."""
    vectorized = training.withColumn("features", array_to_vector(col("shape")))
    regression = LinearRegression(weightCol="weight", regParam=penalty, solver="normal")
    weight, prev_coefficients = lit(1.0), math.inf
    while True:
        model = regression.fit(vectorized.withColumn("weight", weight))
        # Round off floating-point noise from summation order so that forecasts are reproducible.
        coefficients = np.round([model.intercept, *model.coefficients], 6)
        if np.abs(coefficients - prev_coefficients).max() < tolerance:
            return coefficients
        residual = F.abs(col("label") - _linear_prediction(coefficients))
        weight = 1 / greatest(residual, lit(_MIN_RESIDUAL))
        prev_coefficients = coefficients


def _linear_prediction(coefficients: np.ndarray) -> Column:
    intercept, *slopes = coefficients.tolist()
    terms = zip_with("shape", lit(slopes), lambda value, slope: value * slope)
    return aggregate(terms, lit(intercept), lambda acc, term: acc + term)


def _build_examples(
    totals: DataFrame, target: Column, history_quarters: int
) -> DataFrame:
    """Build lag features and labels per company for the target and its quarter in earlier years."""
    quarter = col("quarter")
    origin = col("origin")
    total = col("total").cast("double")
    next_origin = quarter + pmod(target - quarter, lit(4))
    origins = sequence(next_origin, quarter + history_quarters, lit(4))
    histories = (
        totals.withColumn("origin", explode(origins))
        .filter(origin <= target)
        .groupBy("reg_ans", "origin")
        .agg(
            map_from_entries(collect_list(struct(origin - quarter, total))).alias(
                "back"
            )
        )
    )
    totals_by_lag = col("back")
    # Balances are year-to-date, so divide by the quarters elapsed to get comparable run rates.
    rates = transform(
        sequence(lit(1), lit(history_quarters)),
        lambda lag: totals_by_lag[lag] / quarter_of_year(origin - lag),
    )
    last_year = sort_array(array_compact(F.slice("rates", 1, 4)))
    prior_year_max = array_max(F.slice("rates", 5, 4))
    features = concat(
        "rates", array(array_min(last_year), array_max(last_year), prior_year_max)
    )
    median_rate = col("usual_rate")
    typical_total = median_rate * quarter_of_year(origin)

    def normalize_rate(rate: Column) -> Column:
        return coalesce(_signed_log_scale(try_divide(rate, median_rate)), lit(0.0))

    return (
        histories.filter(totals_by_lag[1].isNotNull() & totals_by_lag[4].isNotNull())
        .withColumn("rates", rates)
        .withColumn("usual_rate", get(last_year, (size(last_year) / 2).cast("int")))
        .select(
            "reg_ans",
            "origin",
            totals_by_lag[4].alias("baseline"),
            totals_by_lag[0].alias("actual"),
            typical_total.alias("usual"),
            _signed_log_scale(try_divide(totals_by_lag[0], typical_total)).alias(
                "label"
            ),
            transform(features, normalize_rate).alias("shape"),
        )
    )


def _signed_log_scale(ratio: Column) -> Column:
    """Compress large ratios with asinh, shifted so 1 maps to 0. Supports zero and negatives."""
    return asinh(ratio) - math.asinh(1)
