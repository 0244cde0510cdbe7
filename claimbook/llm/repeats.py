"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Each sliding window of words gets an anchor (a minimizer): the minimum hash of its n-grams.
   Adjacent windows usually share an anchor and form a segment. Only anchors that occur in multiple
   documents are kept as candidates.
2. Candidate windows are verified by hash, which identifies the first document containing each. If
   all segments of an anchor are identical, they are verified as whole segments.
3. Verified windows that always co-occur are merged into passages, whose text is extracted from
   that first document. Each shard of the corpus receives the passages that can occur in it.
4. Every document is streamed through its shard's automata. These compare the actual words, so a
   hash collision can't cause a false removal.
"""

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    floor,
    inline,
    lag,
    lit,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from claimbook.llm.batches import Batches, find_equal_runs, map_slices
from claimbook.llm.corpus import select_unique_texts
from claimbook.operators.joins import compute_group_totals, join_groups
from claimbook.storage import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_BASE = 0x9E3779B97F4A7C15
_PAGE_WORDS = 256
_ROW_BYTES = 64
_AUTOMATON_BYTES = 1 << 20
_RUN = "doc_id bigint, anchor bigint, digest bigint, start bigint, n_windows bigint"
_RESULT = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start:bigint, end:bigint>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = 256 << 10
) -> DataFrame:
    """Deduplicate passages, returning ``doc_id, n_words, n_removed, removed, kept_text``.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it falls within
    ``window`` consecutive words that also occur in the original text of a document with a smaller
    id. ``removed`` lists those word ranges, and ``kept_text`` joins the rest with single spaces.

    Every document gets a row. Null and empty texts have no words, and long texts are not truncated.
    Repeats within one document are kept, as is the first of several identical texts. Rows with a
    null id are dropped, and duplicate ids resolve to the maximum text. Other columns are ignored,
    and empty input gives empty output.
    """
    texts = select_unique_texts(docs)
    n_bytes = texts.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    passages = find_repeated_passages(texts, window, n_shards)
    sharded = texts.withColumn("shard", _shard_id(n_shards))
    row_type = to_arrow_type(DataType.fromDDL(_RESULT))

    def deduplicate_shard(documents: pa.Table, shard_passages: pa.Table) -> pa.Table:
        return pa.Table.from_struct_array(
            pa.array(_remove_shard_repeats(documents, shard_passages), row_type)
        )

    return (
        sharded.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(deduplicate_shard, _RESULT)
    )


def find_repeated_passages(texts: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Materialize ``shard, source_id, passage`` for passages repeated from earlier documents."""
    segments = _find_shared_segments(texts, window)
    candidates = _select_candidate_texts(texts, segments)
    ranges = _merge_runs(
        _verify_repeated_runs(segments, candidates, window), window, n_shards
    )
    return materialize(
        _extract_passages(materialize(ranges, "ranges"), candidates, window), "passages"
    )


def _shard_id(n_shards: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(n_shards))


def _filter_repeated_runs(
    runs: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Keep runs whose ``keys`` occur in multiple documents; ``source_id`` is the minimum id."""
    id_bounds = F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
    groups = compute_group_totals(
        runs, keys, *id_bounds, *aggregates, having=col("source_id") < col("last_id")
    )
    return join_groups(runs, groups, keys).drop("n_rows", "last_id")


def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Materialize segments with a shared anchor; ``varies`` flags those to verify per window."""

    def compute_segments(batches: Batches) -> Batches:
        return (_Windows(batch, window).segments() for batch in batches)

    segments = materialize(map_slices(texts, compute_segments, _RUN), "segments")
    # In periodic text one anchor can span more than a page, so long segments are split up too.
    varies = (F.min("digest") != F.max("digest")) | (F.max("n_windows") > window)
    return materialize(
        _filter_repeated_runs(segments, ["anchor"], varies.alias("varies")),
        "shared-segments",
    )


def _select_candidate_texts(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Materialize the texts that later stages need: sources and those with varying ``anchors``."""
    candidate_segments = segments.filter(
        col("varies") | (col("doc_id") == col("source_id"))
    )
    varying_anchors = collect_set(when(col("varies"), col("anchor"))).alias("anchors")
    return materialize(
        texts.join(candidate_segments.groupBy("doc_id").agg(varying_anchors), "doc_id"),
        "suspects",
    )


def _verify_repeated_runs(
    segments: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return the window runs that occur in an earlier document, at ``source_id, source_start``."""

    def compute_varying_windows(batches: Batches) -> Batches:
        for batch in batches:
            yield _Windows(batch, window).singly(batch["anchors"].flatten())

    windows = map_slices(
        candidates.filter(size("anchors") > 0), compute_varying_windows, _RUN
    )
    runs = materialize(windows, "windows").union(
        segments.filter(~col("varies")).select(windows.columns)
    )
    repeated_runs = _filter_repeated_runs(
        runs, ["anchor", "digest"], min_by("start", "doc_id").alias("source_start")
    )
    return repeated_runs.filter(col("doc_id") > col("source_id"))


def _merge_runs(verified_runs: DataFrame, window: int, n_shards: int) -> DataFrame:
    """Merge runs into word ranges of a source page: ``shard, source_id, page, start, end``.

    Two runs merge if, within the shard, one starts at exactly the positions where the other ends.
    A passage thus occurs in full wherever any part of it does, and no window is in two passages.
    """
    source_start = col("source_start")
    n_windows = col("n_windows")
    group_keys = ["shard", "source_id", "page"]
    runs = (
        verified_runs.withColumns(
            {"shard": _shard_id(n_shards), "page": floor(source_start / _PAGE_WORDS)}
        )
        .repartition(*group_keys)
        .groupBy(*group_keys, (source_start % _PAGE_WORDS).alias("first"), n_windows)
        .agg(
            bit_xor(xxhash64("doc_id", "start")).alias("starting_places"),
            bit_xor(xxhash64("doc_id", col("start") + n_windows)).alias(
                "ending_places"
            ),
        )
        .withColumn("next", col("first") + n_windows)
    )
    window_spec = Window.partitionBy(*group_keys).orderBy("first")
    is_continuation = (lag("next").over(window_spec) == col("first")) & (
        lag("ending_places").over(window_spec) == col("starting_places")
    )
    numbered_runs = runs.withColumn(
        "opens", ~is_continuation.eqNullSafe(True)
    ).withColumn("passage", count_if("opens").over(window_spec))
    ranges = numbered_runs.groupBy(*group_keys, "passage").agg(
        F.min("first").alias("start"), (F.max("next") + (window - 1)).alias("end")
    )
    return ranges.drop("passage")


def _extract_passages(
    ranges: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Extract each range's text from its page, to avoid copying a long source for every range."""
    pages = compute_group_totals(ranges, ["source_id", "page"]).groupBy("source_id")
    required_pages = pages.agg(collect_list(struct("page", "n_rows")).alias("pages"))
    words = regexp_extract_all("text", lit(_WORD), 0)
    page_words = F.slice(
        "words", col("page") * _PAGE_WORDS + 1, _PAGE_WORDS + 2 * window
    )
    page_texts = (
        candidates.withColumnRenamed("doc_id", "source_id")
        .join(required_pages, "source_id")
        .select("source_id", "pages", words.alias("words"))
        .select("source_id", "words", inline("pages"))
        .select(
            "source_id",
            "page",
            "n_rows",
            array_join(page_words, " ").alias("page_text"),
        )
    )
    passage = expr(
        "substring_index(substring_index(page_text, ' ', `end`), ' ', start - `end`)"
    )
    ranges_with_text = join_groups(
        ranges, materialize(page_texts, "pages"), ["source_id", "page"]
    )
    return ranges_with_text.select("shard", "source_id", passage.alias("passage"))


class _Windows:
    """Sliding word windows over a batch of texts, with their anchors and rolling hashes."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        word_hashes = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        n_words = np.array([len(doc_hashes) for doc_hashes in word_hashes])
        n_windows = np.maximum(n_words - window + 1, 0)
        self._window = window
        self._sums = np.cumulative_sum(
            np.concatenate(word_hashes) * _powers(_BASE, n_words.sum()),
            include_initial=True,
        )
        self._inverses = _powers(pow(_BASE, -1, 1 << 64), n_words.sum())
        self._doc_ids = np.repeat(batch["doc_id"].to_numpy(), n_windows)
        self._starts = np.concatenate([np.arange(count) for count in n_windows])
        self._places = self._starts + np.repeat(np.cumsum(n_words) - n_words, n_windows)

        ngram_size = math.ceil(window / 3)
        min_hashes = self._hash(np.arange(n_words.sum() - ngram_size + 1), ngram_size)
        n_covered, n_ngrams = 1, window - ngram_size + 1
        while step := min(n_covered, n_ngrams - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        self._anchors = min_hashes[self._places]

    def segments(self) -> pa.RecordBatch:
        """Return each run of consecutive windows in a document that share an anchor."""
        run_starts = np.flatnonzero(
            (self._starts == 0) | (self._anchors != np.roll(self._anchors, 1))
        )
        return self._runs(run_starts, np.diff(run_starts, append=len(self._starts)))

    def singly(self, anchors: pa.Array) -> pa.RecordBatch:
        """Return a single-window run for each window whose anchor is in ``anchors``."""
        indices = np.flatnonzero(pc.is_in(self._anchors, anchors))
        return self._runs(indices, np.ones_like(indices))

    def _runs(self, run_starts: np.ndarray, n_windows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": self._doc_ids[run_starts],
                "anchor": self._anchors[run_starts],
                "digest": self._hash(
                    self._places[run_starts], n_windows + self._window - 1
                ),
                "start": self._starts[run_starts],
                "n_windows": n_windows,
            }
        )

    def _hash(self, offsets: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        weighted_sums = self._sums[offsets + n_words] - self._sums[offsets]
        return (weighted_sums * self._inverses[offsets]).view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _remove_shard_repeats(documents: pa.Table, passages: pa.Table) -> list[tuple]:
    """Scan a shard's documents with its automata and remove matches from earlier documents."""
    doc_ids = documents["doc_id"].to_pylist()
    padded_texts = [
        _normalize_and_pad_whitespace(text)
        for text in documents["text"].cast(pa.binary()).to_pylist()
    ]
    doc_ranges: list[list[tuple[int, int]]] = [[] for _ in padded_texts]
    for automaton in _build_automata(passages):
        for doc_id, padded_text, ranges in zip(
            doc_ids, padded_texts, doc_ranges, strict=True
        ):
            char_offset = end = 0
            for last_space, (source_id, n_words) in automaton.iter(padded_text):
                end = end + padded_text.count(" ", char_offset, last_space)
                char_offset = last_space
                if source_id < doc_id:
                    ranges.append((end - n_words, end))
    return [
        (row[0], *_remove_ranges(*row[1:]))
        for row in zip(doc_ids, padded_texts, doc_ranges, strict=True)
    ]


def _build_automata(passages: pa.Table) -> Iterator[ahocorasick.Automaton]:
    """Lazily build one automaton per chunk of passages, to keep each automaton small."""
    sizes = pc.binary_length(passages["passage"]).to_numpy()
    for start, end in find_equal_runs(np.cumsum(sizes) // _AUTOMATON_BYTES):
        automaton = ahocorasick.Automaton()
        for row in passages.slice(start, end - start).to_pylist():
            passage = row["passage"]
            automaton.add_word(
                f" {passage} ", (row["source_id"], passage.count(" ") + 1)
            )
        automaton.make_automaton()
        yield automaton


def _normalize_and_pad_whitespace(text: bytes) -> str:
    """Collapse whitespace to single spaces and pad both ends, so that only whole words match."""
    return b" ".join([b"", *text.split(), b""]).decode()


def _remove_ranges(
    padded_text: str, ranges: list[tuple[int, int]]
) -> tuple[int, int, list[tuple], str]:
    if not ranges:
        return padded_text.count(" ") - 1, 0, [], padded_text[1:-1]
    words = padded_text[1:-1].split(" ")
    kept_words = []
    removed_ranges = []
    cursor = 0
    for start, end in sorted(ranges):
        kept_words += words[cursor:start]
        if removed_ranges and start <= cursor:
            start = removed_ranges.pop()[0]
        cursor = max(cursor, end)
        removed_ranges.append((start, cursor))
    kept_words += words[cursor:]
    return (
        len(words),
        len(words) - len(kept_words),
        removed_ranges,
        " ".join(kept_words),
    )
