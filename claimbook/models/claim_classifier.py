"""A classifier that identifies claim expenses from ledger descriptions, trained on manual labels.

The keyword rule misses abbreviations and wrongly matches provisions and promotional "events".
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    when,
)

from claimbook.functions.text import (
    is_claim,
    null_if_marker,
    to_unaccented_upper,
    trigrams,
)
from claimbook.operators.joins import lookup
from claimbook.storage import checkpoint, generate_work_path

_N_FEATURES = 1 << 14
_UNLIMITED = 2**31 - 1


def majority_labels(annotations: DataFrame) -> DataFrame:
    """Return each row's majority vote as ``label``, dropping ties and rows with only null votes."""
    margin = count_if("is_claim") - count_if(~col("is_claim"))
    return (
        annotations.groupBy("row_id")
        .agg(when(margin != 0, margin > 0).alias("label"))
        .dropna()
    )


def classify_claims(
    ledger: DataFrame, annotations: DataFrame, hold_out_every: int = 5
) -> DataFrame:
    """Score every ledger row with the ``probability`` that it is a claim expense.

    The model is a logistic regression on character trigrams. Labelled rows whose ``row_id`` is
    divisible by ``hold_out_every`` are held out. Training descriptions are deduplicated, and
    scoring is done map-side, so the descriptions of unlabelled rows are never shuffled.
    """
    description = col("description")
    descriptions = ledger.select(
        "row_id",
        coalesce(null_if_marker(col("descricao")), lit("")).alias("description"),
    )
    labels = majority_labels(annotations)
    is_held_out = col("label").isNotNull() & (col("row_id") % hold_out_every == 0)
    examples = checkpoint(
        lookup(descriptions, labels.filter(~is_held_out), ["row_id"])
        .groupBy(description, col("label").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    scored = _score(descriptions, examples).drop("description")
    return scored.join(labels, "row_id", "left").select(
        "row_id",
        "label",
        is_held_out.alias("held_out"),
        "keyword_match",
        "probability",
        (col("probability") >= 0.5).alias("predicted"),
    )


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Return the accuracy of the model and of the keyword rule on the held-out rows, in one row."""
    accuracies = (
        avg((col(column) == col("label")).cast("int")).alias(name)
        for name, column in (
            ("model_accuracy", "predicted"),
            ("keyword_accuracy", "keyword_match"),
        )
    )
    return scored.filter("held_out").agg(count("*").alias("n_held_out"), *accuracies)


def _score(descriptions: DataFrame, examples: DataFrame) -> DataFrame:
    """Add the ``keyword_match`` and ``probability`` columns.

    Falls back to the smoothed class prior if the examples contain only one class, and to the
    keyword rule if there are no examples.
    """
    descriptions = descriptions.withColumn(
        "keyword_match", is_claim(col("description"))
    )
    class_counts = dict(examples.groupBy("label").sum("weight").collect())
    if not class_counts:
        return descriptions.withColumn(
            "probability", col("keyword_match").cast("double")
        )
    if len(class_counts) == 1:
        prior = (class_counts.get(1.0, 0) + 1) / (sum(class_counts.values()) + 2)
        return descriptions.withColumn("probability", lit(prior))
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, tol=1e-6, maxIter=_UNLIMITED
    )
    # Save and reload: a freshly fitted model would serialise its training session into every task.
    model_path = generate_work_path(examples.sparkSession, "claim-model")
    regression.fit(_with_features(examples)).save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_features(descriptions)
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored.select(*descriptions.columns, probability)


def _with_features(df: DataFrame) -> DataFrame:
    normalized = regexp_replace(
        to_unaccented_upper(col("description")), r"\P{L}+|^|\z", " "
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", trigrams(normalized)))
