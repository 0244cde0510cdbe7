"""Byte-level language model scoring using context-tree weighting (CTW).

Follows Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties"
(1995). Each byte is decomposed into eight binary decisions. Each decision, identified by its bit
prefix within the byte, has a tree whose nodes are the contexts of 0 to ``depth`` preceding bytes.
Every node holds a Krichevsky-Trofimov estimate, which internal nodes average with the product of
their children's weighted probabilities.

The trees are distributed tables with one row per node, so they scale with the corpus and are never
collected on one machine. A node ID is an integer that packs the context bytes, followed by a byte
holding a sentinel 1 bit and the bit prefix.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    explode,
    getbit,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    when,
)

from claimbook.llm.corpus import select_unique_texts
from claimbook.llm.terms import BROADCAST_BYTES, Tokenizer, count_terms, sum_over_terms
from claimbook.storage import materialize

# This byte never occurs in valid UTF-8, so it serves as start padding and the end-of-text symbol.
_BOUNDARY = b"\xff"
_MAX_DEPTH = 6
_STIRLING_SHIFT = 10


def compute_code_lengths(
    docs: DataFrame,
    is_training: Column,
    depth: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_bytes, log10_probability, bits_per_byte`` for all documents.

    The model is trained on documents whose ``doc_id`` satisfies ``is_training`` and is frozen
    during scoring. Texts are encoded as UTF-8 with A-Z lowercased, plus an end-of-text symbol that
    counts as one extra byte in ``bits_per_byte``. Without training data, each byte costs 8 bits.

    Null and empty texts are scored on the end-of-text symbol alone, and long texts are not
    truncated. Duplicate texts are each counted and get the same score. Rows with a null ID are
    dropped, and duplicate IDs keep the lexicographically greatest text. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 <= depth <= _MAX_DEPTH:
        raise ValueError(f"The depth must be 0 to {_MAX_DEPTH} bytes, not {depth}")
    texts = select_unique_texts(docs)
    tokenizer = Tokenizer(partial(_byte_ngrams, depth=depth), "bigint")
    ngram_counts = count_terms(
        texts.withColumn("training", is_training.eqNullSafe(True)), tokenizer
    )
    model = materialize(compute_ngram_code_lengths(ngram_counts, depth), "code-lengths")
    return sum_over_terms(texts, tokenizer, model, ["bits"], broadcast_bytes).select(
        "doc_id",
        (col("n_terms") - 1).alias("n_bytes"),
        (col("bits") * -math.log10(2)).alias("log10_probability"),
        (col("bits") / col("n_terms")).alias("bits_per_byte"),
    )


def compute_ngram_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of each n-gram's last byte, given its context."""
    term = col("term")
    n_remaining_bits = col("n_open")
    bit_prefix = call_function(
        "shiftright", term.bitwiseAND(0xFF) + 0x100, n_remaining_bits
    )
    decisions = ngram_counts.withColumn(
        "n_open", explode(lit(list(range(1, 9))))
    ).withColumns(
        {
            "node": term.bitwiseAND(~0xFF) + bit_prefix,
            "bit": getbit(term, n_remaining_bits - 1),
        }
    )
    leaves = decisions.groupBy("node").agg(
        F.sum(col("n_training") * (1 - col("bit"))).alias("zeros"),
        F.sum(col("n_training") * col("bit")).alias("ones"),
    )
    leaf_probabilities = _mix_leaf_probabilities(
        _compute_weighted_levels(leaves, depth)
    )
    probability = when(col("bit") == 1, col("one")).otherwise(col("zero"))
    scored_decisions = decisions.select("term", "n_all", "node", "bit").join(
        leaf_probabilities, "node"
    )
    return scored_decisions.groupBy("term", "n_all").agg(
        (-F.sum(log2(probability))).alias("bits")
    )


def _compute_weighted_levels(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return materialized levels, root first, with ``estimated`` and ``weighted`` log-probs."""
    log_estimate = _log_kt_estimate(col("zeros"), col("ones"))
    nodes = leaves.withColumn("estimated", log_estimate).withColumn(
        "weighted", col("estimated")
    )
    levels = [materialize(nodes, "context-tree")]
    for context_length in reversed(range(depth)):
        by_parent = levels[0].groupBy(_ancestor(context_length).alias("node"))
        child_sums = by_parent.agg(
            *(F.sum(name).alias(name) for name in ("zeros", "ones", "weighted"))
        )
        nodes = child_sums.withColumn("estimated", log_estimate).withColumn(
            "weighted", _log_mean_exp(col("estimated"), col("weighted"))
        )
        levels.insert(0, materialize(nodes, "context-tree"))
    return levels


def _mix_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``zero`` and ``one`` probabilities, mixed along its path from the root.

    A node's mixture weight is its posterior times the weight remaining after its ancestors. Each
    node has at most 256 children, so no join has a hot key.
    """
    mixture = levels[0].withColumns(
        {"zero": lit(0.0), "one": lit(0.0), "left": lit(1.0)}
    )
    posterior = least(exp(col("estimated") - col("weighted")) / 2, lit(1.0))
    for context_length, children in enumerate(levels[1:]):
        parents = _add_estimate(mixture, posterior).withColumnRenamed("node", "parent")
        mixture = children.withColumn("parent", _ancestor(context_length)).join(
            parents, "parent"
        )
    return _add_estimate(mixture, lit(1.0))


def _add_estimate(nodes: DataFrame, posterior: Column) -> DataFrame:
    weight_per_count = col("left") * posterior / (col("zeros") + col("ones") + 1)
    return nodes.select(
        "node",
        (col("zero") + weight_per_count * (col("zeros") + 0.5)).alias("zero"),
        (col("one") + weight_per_count * (col("ones") + 0.5)).alias("one"),
        (col("left") * (1 - posterior)).alias("left"),
    )


def _ancestor(context_length: int) -> Column:
    return col("node").bitwiseAND(_low_bytes_mask(context_length + 1))


def _log_kt_estimate(n_zeros: Column, n_ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    numerator = _log_gamma(n_zeros + 0.5) + _log_gamma(n_ones + 0.5)
    return numerator - _log_gamma(n_zeros + n_ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series.

    The argument is shifted up to where the series is accurate to 11 decimal places, and the shift
    is then undone with the gamma recurrence.
    """
    z = x + _STIRLING_SHIFT
    series = (1 / 12 - (1 / 360 - 1 / 1260 / (z * z)) / (z * z)) / z
    rising_factorial = math.prod(x + i for i in range(_STIRLING_SHIFT))
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _log_mean_exp(log_a: Column, log_b: Column) -> Column:
    return greatest(log_a, log_b) + log1p(exp(-F.abs(log_a - log_b))) - math.log(2)


def _byte_ngrams(texts: pa.Array, depth: int) -> pa.Array:
    """Pack each byte, including end-of-text, with its ``depth`` preceding bytes into an integer."""
    ngrams = []
    for text in texts.cast(pa.binary()).to_pylist():
        padded = _BOUNDARY * 7 + text.lower() + _BOUNDARY
        ngrams.append(np.ndarray(len(text) + 1, ">i8", padded, strides=(1,)))
    offsets = np.cumsum([0, *map(len, ngrams)])
    return pa.LargeListArray.from_arrays(
        offsets, np.concatenate(ngrams) & _low_bytes_mask(depth + 1)
    )


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1
