"""Company segmentation by the size and volatility of claim expenses."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_samp,
)

from claimbook.functions.money import safe_divide
from claimbook.storage import checkpoint

FEATURES = ("log_size", "volatility")


def segment_companies(
    totals: DataFrame, n_segments: int = 5, min_quarters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster companies with at least ``min_quarters`` positive quarterly totals using k-means.

    ``log_size`` is the log of a company's mean total, and ``volatility`` is the coefficient of
    variation (sample standard deviation over mean). Both are standardised to have equal weight.
    Segments are numbered from 0 in ascending order of size.
    """
    mean = safe_divide(F.sum("total"), count("*"))
    profiles = checkpoint(
        totals.filter(col("total") > 0)
        .groupBy("reg_ans")
        .agg(
            count("*").alias("n_quarters"),
            log(mean).alias("log_size"),
            (stddev_samp("total") / mean).alias("volatility"),
        )
        .filter(col("n_quarters") >= min_quarters)
    )
    if profiles.isEmpty():
        return profiles.select("reg_ans", *FEATURES, lit(0).alias("segment"))
    vectorized = profiles.withColumn("point", array_to_vector(array(*FEATURES)))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    scaled = scaler.fit(vectorized).transform(vectorized)
    model = KMeans(k=n_segments, seed=seed, maxIter=200, tol=0.01, solver="row").fit(
        scaled
    )
    sorted_clusters = sorted(
        enumerate(model.clusterCenters()), key=lambda cluster: cluster[1][0]
    )
    segment = (
        array_position(lit([idx for idx, _ in sorted_clusters]), col("prediction")) - 1
    )
    assigned = model.transform(scaled).withColumn("segment", segment.cast("int"))
    return assigned.select("reg_ans", *FEATURES, "segment")


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Return the company count and centroid of each segment."""
    centroid = (avg(feature).alias(feature) for feature in FEATURES)
    return segments.groupBy("segment").agg(count("*").alias("n_companies"), *centroid)
