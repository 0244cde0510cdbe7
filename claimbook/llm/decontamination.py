"""Detect benchmark passages in training documents, using spaced seeds to tolerate substitutions.

A seed is a hash of the tokens selected by a mask. The masks form a lossless family (Kucherov, Noé
and Roytberg, "Multiseed Lossless Filtration", 2005): wherever the allowed substitutions occur in a
window, at least one mask placement avoids them all. Uses only built-in SQL functions.
"""

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_sort,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from claimbook.llm.corpus import select_unique_texts, sanitized_text
from claimbook.operators.joins import lookup
from claimbook.storage import materialize

_TOKEN = r"[\p{L}\p{M}\p{N}]+"
# Padding values for documents and benchmark items. They differ so that padding never matches.
_DOCUMENT_EDGE, _ITEM_EDGE = 0, 1
# The Bloom filter is capped at 2 ** 21 64-bit words, regardless of benchmark size.
_BLOOM_ADDRESS_BITS = 21
_BLOOM_NUM_HASHES = 4


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if ``window`` aligned tokens have at most ``substitutions`` mismatches.

    Items too short for this rule must match exactly. The ``masks`` cover items with at least
    ``shortest_item`` tokens; shorter items are hashed in full. In a mask, 1 selects a token and 0
    ignores it. Raises ``ValueError`` if the masks could miss a match.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def __post_init__(self):
        placements = [
            {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        mismatch_patterns = itertools.combinations(
            range(self.window), self.substitutions
        )
        for mismatches in (*mismatch_patterns, range(self.shortest_item, self.window)):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"No mask avoids the tokens {list(mismatches)} of a window"
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


DEFAULT_RULE = OverlapRule()


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id, contaminated, overlaps`` for all documents; see :func:`find_overlaps`.

    Null and empty texts are never flagged, and long texts are not truncated. Rows with a null ID
    are dropped, and duplicate document IDs keep the lexicographically greatest text. Other columns
    are ignored. An empty corpus produces empty output, and an empty benchmark flags no documents.
    """
    texts = select_unique_texts(docs)
    overlap = struct("item_id", "first_token", "last_token", "n_equal")
    by_doc = find_overlaps(texts, benchmark, rule).groupBy("doc_id")
    doc_overlaps = by_doc.agg(array_sort(collect_list(overlap)).alias("overlaps"))
    return texts.join(doc_overlaps, "doc_id", "left").select(
        "doc_id",
        col("overlaps").isNotNull().alias("contaminated"),
        coalesce("overlaps", array()).alias("overlaps"),
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``doc_id, item_id, first_token, last_token, n_equal`` for each overlapping pair.

    Tokens are case-insensitive runs of letters and digits, indexed from 0 within the document.
    ``n_equal`` is the number of matching tokens in the best window. A passage shared by several
    benchmark items is reported for each of them.
    """
    items = benchmark.select("item_id", "text").dropna()
    n_tokens = col("n_tokens")
    lengths = items.select(size(_tokenize()).alias("n_tokens"))
    short_lengths = lengths.filter(
        n_tokens.between(1, rule.shortest_item - 1)
    ).distinct()
    masks = (
        *rule.masks,
        *sorted("1" * length for (length,) in short_lengths.collect()),
    )
    is_whole_item = (col("place") == 0) & (
        n_tokens == lit([*map(len, masks)])[col("mask")]
    )
    is_spaced = col("mask") < len(rule.masks)
    min_matches = least(n_tokens, lit(rule.window - rule.substitutions))
    item_seeds = materialize(
        _generate_seeds(items, "item_id", _ITEM_EDGE, rule, masks)
        .filter(
            when(is_spaced, n_tokens >= rule.shortest_item).otherwise(is_whole_item)
        )
        .select(
            "item_id",
            "seed",
            _context_tokens(rule).alias("in_item"),
            min_matches.alias("needed"),
        )
        .withColumn("passage", xxhash64("in_item", "needed")),
        "item-seeds",
    )
    candidate_seeds = _apply_bloom_filter(
        _generate_seeds(docs, "doc_id", _DOCUMENT_EDGE, rule, masks), item_seeds
    )
    hits = materialize(
        candidate_seeds.select(
            "doc_id", "place", "seed", _context_tokens(rule).alias("in_document")
        ),
        "hits",
    )
    # Deduplicate passages shared by multiple items so that each is verified only once.
    candidate_pairs = lookup(hits, item_seeds.drop("item_id").distinct(), ["seed"])
    matched_passages = materialize(
        _aggregate_overlap_ranges(_verify_candidates(candidate_pairs, rule), "passage"),
        "quoted",
    )
    passage_items = item_seeds.select("passage", "item_id").distinct()
    return _aggregate_overlap_ranges(
        lookup(matched_passages, passage_items, ["passage"]), "item_id"
    )


def _aggregate_overlap_ranges(windows: DataFrame, key: str) -> DataFrame:
    return windows.groupBy("doc_id", key).agg(
        F.min("first_token").alias("first_token"),
        F.max("last_token").alias("last_token"),
        F.max("n_equal").alias("n_equal"),
    )


def _tokenize() -> Column:
    return regexp_extract_all(upper(sanitized_text()), lit(_TOKEN), 0)


def _generate_seeds(
    df: DataFrame, key: str, pad_value: int, rule: OverlapRule, masks: tuple[str, ...]
) -> DataFrame:
    """Return one ``seed`` per ``mask`` and token position (``place``), with padded ``tokens``."""
    pad_token = lit(pad_value).cast("bigint")
    left_pad = array_repeat(pad_token, rule.reach)
    right_pad = array_repeat(pad_token, rule.window)
    token_hashes = concat(
        left_pad, transform(_tokenize(), lambda token: xxhash64(token)), right_pad
    )
    tokens, position = col("tokens"), col("place")
    n_tokens = size(tokens) - (rule.reach + rule.window)
    seeds = [
        xxhash64(
            lit(mask_index),
            *(
                get(tokens, position + (rule.reach + offset))
                for offset, bit in enumerate(mask)
                if bit == "1"
            ),
        )
        for mask_index, mask in enumerate(masks)
    ]
    return (
        df.select(key, token_hashes.alias("tokens"))
        .withColumn("place", explode(sequence(lit(0), greatest(n_tokens - 1, lit(0)))))
        .select("*", posexplode(array(*seeds)).alias("mask", "seed"))
        .withColumn("n_tokens", n_tokens)
    )


def _context_tokens(rule: OverlapRule) -> Column:
    return F.slice("tokens", col("place") + 1, rule.reach + rule.window)


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prune ``doc_seeds`` not in ``item_seeds`` before any shuffle. False positives may remain."""
    seed = col("seed")
    address = shiftrightunsigned(seed, 64 - _BLOOM_ADDRESS_BITS).alias("address")
    bit_positions = (
        shiftright(seed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_NUM_HASHES)
    )
    one = lit(1).cast("bigint")
    bitmask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_words = item_seeds.groupBy(address).agg(bit_or(bitmask).alias("word"))
    probed_seeds = doc_seeds.select("*", address).join(
        broadcast(bloom_words), "address"
    )
    return probed_seeds.filter(col("word").bitwiseAND(bitmask) == bitmask)


def _verify_candidates(candidate_pairs: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare the tokens around each seed hit and return windows that meet the match threshold."""
    match_bits = sum(
        (col("in_document")[offset] == col("in_item")[offset]).cast("bigint")
        * (1 << offset)
        for offset in range(rule.reach + rule.window)
    )
    shifted = call_function("shiftright", col("equal_bits"), col("shift"))
    window_bits = shifted.bitwiseAND((1 << rule.window) - 1)
    position_before_window = col("place") + col("shift") - (rule.reach + 1)
    windows = candidate_pairs.withColumn("equal_bits", match_bits).withColumn(
        "shift", explode(lit(list(range(rule.reach + 1))))
    )
    return windows.filter(bit_count(window_bits) >= col("needed")).select(
        "doc_id",
        "passage",
        (
            position_before_window
            + F.length(F.bin(window_bits.bitwiseAND(-window_bits)))
        ).alias("first_token"),
        (position_before_window + F.length(F.bin(window_bits))).alias("last_token"),
        bit_count(window_bits).alias("n_equal"),
    )
