"""SentencePiece encoding and decoding for BPE vocabularies with byte fallback.

The encoder tracks the adjacent symbol pairs that form a piece and always merges the highest-scoring
pair, choosing the leftmost on ties. The sentencepiece library is used to load the model, normalize
the text and verify the result.
"""

import heapq
import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col

from claimbook.llm.batches import Batches, map_slices
from claimbook.llm.corpus import sanitized_text

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
# A lone surrogate never occurs in valid text, so it can delimit the texts in a batch.
_TEXT_END = "\ud800"
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")
_NEIGHBOUR_BITS = 10
_LONG_FRAGMENT_THRESHOLD = 48
_GAP = -1


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    decoded: bool = False,
    verify: bool = True,
) -> DataFrame:
    """Tokenize each row into ``doc_id, ids``, without BOS or EOS tokens and without a shuffle.

    ``model_path`` is read on the driver and defaults to the 32k model in ``$TOKENIZER_DIR``.
    ``decoded`` adds a column of that name containing the ids decoded back to text. With ``verify``,
    the job fails if the sentencepiece library produces different ids for any text.

    Null and empty texts produce no tokens, and long texts are not truncated. Duplicate rows and
    rows with a null id each produce an output row. Other columns are ignored, and empty input
    returns an empty result.
    """
    vocabulary = Vocabulary.load(model_path)

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids = vocabulary.encode(batch["text"].to_pylist())
            if verify:
                _verify_against_sentencepiece(vocabulary, batch, ids)
            columns = {
                "doc_id": batch["doc_id"],
                "ids": pa.array(ids, pa.list_(pa.int32())),
            }
            if decoded:
                columns["decoded"] = pa.array(map(vocabulary.decode, ids), pa.string())
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decoded else "")
    return map_slices(texts, encode_batches, schema)


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``doc_id, ids`` rows into ``doc_id, text``, matching sentencepiece's ``decode``.

    Null arrays, null ids and control ids produce no text, and each invalid UTF-8 byte becomes
    U+FFFD. An out-of-vocabulary id fails the job.
    """
    vocabulary = Vocabulary.load(model_path)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [vocabulary.decode(ids.values.to_numpy()) for ids in id_lists], pa.string()
        )

    ids = coalesce(array_compact("ids"), array())
    return encoded.select("doc_id", decode_ids(ids).alias("text"))


def _verify_against_sentencepiece(
    vocabulary: "Vocabulary", batch: pa.RecordBatch, ids: list[np.ndarray]
) -> None:
    expected = vocabulary.library.encode_as_numpy(
        batch["text"].to_pylist(), num_threads=1
    )
    for doc_id, actual_ids, expected_ids in zip(
        batch["doc_id"], ids, expected, strict=True
    ):
        if not np.array_equal(actual_ids, expected_ids):
            raise ValueError(
                f"The sentencepiece library encodes document {doc_id} differently"
            )


class Vocabulary:
    """A SentencePiece vocabulary stored as lookup arrays for BPE merging and decoding."""

    def __init__(self, model: bytes):
        sp = self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._none = sp.get_piece_size()
        self._byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(sp.is_byte(self._byte_ids.tolist())):
            raise ValueError("Only vocabularies with byte fallback are supported")
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown)
        ids = {
            sp.id_to_piece(n): n
            for n in range(size)
            if not any(f(n) for f in special_checks)
        }
        self._index_merges(ids)
        self._index_surfaces(ids)

    @classmethod
    def load(cls, model_path: str | None = None) -> "Vocabulary":
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        return cls(path.read_bytes())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Split texts at boundaries no piece can span, and encode each distinct fragment once."""
        symbols = self._first_symbols(texts)
        splits = (
            np.flatnonzero(~self._may_join[_hash_char_pair(symbols[:-1], symbols[1:])])
            + 1
        )
        offsets = np.concatenate([[0], splits, [len(symbols)]]) * symbols.itemsize
        fragments = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) + 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(symbols)],
        ).dictionary_encode()
        ids = (
            self._merge(fragments.dictionary)
            .take(fragments.indices)
            .flatten()
            .to_numpy()
        )
        ends = np.flatnonzero(ids == self._none).tolist()
        return [
            ids[prev_end + 1 : end] for prev_end, end in itertools.pairwise([-1, *ends])
        ]

    def decode(self, ids: np.ndarray) -> str:
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._none:
            raise ValueError("An id lies outside the vocabulary")
        is_control = self._is_control[ids]
        runs = np.split(ids, np.flatnonzero(is_control))
        text = "".join(
            _decode_utf8_lenient(b"".join(self._surfaces[run].tolist())) for run in runs
        )
        return text[1:] if self._has_added_space[ids[~is_control][:1]].any() else text

    def _index_merges(self, ids: dict[str, int]) -> None:
        self._char_ids = np.full(0x110000, -1, np.int32)
        self._char_ids[ord(_TEXT_END)] = self._none
        self._may_join = np.zeros(1 << 2 * _NEIGHBOUR_BITS, bool)
        self._merges = {}
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._char_ids[ord(piece)] = piece_id
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    self._merges[_pair_key(ids[piece[:split]], ids[piece[split:]])] = (
                        piece_id
                    )
                    self._may_join[
                        _hash_char_pair(ids[piece[split - 1]], ids[piece[split]])
                    ] = True
        self._pair_keys = pd.Index([*self._merges])
        # The index returns -1 for a pair with no merge, which selects the trailing sentinel.
        self._pair_pieces = np.array([*self._merges.values(), self._none], np.int32)
        scores = np.array([*map(self.library.get_score, range(self._none)), -np.inf])
        self._ranks = np.unique(-scores, return_inverse=True)[1]

    def _index_surfaces(self, ids: dict[str, int]) -> None:
        sp = self.library
        self._is_control = np.array([sp.is_control(n) for n in range(self._none)])
        self._surfaces = np.full(self._none, b"", object)
        self._surfaces[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()
        for byte_value, piece_id in enumerate(self._byte_ids):
            self._surfaces[piece_id] = bytes([byte_value])
        adds_dummy_prefix = sp.normalize("a").startswith(_SPACE)
        self._has_added_space = np.zeros(self._none, bool)
        for piece, piece_id in ids.items():
            self._surfaces[piece_id] = piece.replace(_SPACE, " ").encode()
            self._has_added_space[piece_id] = adds_dummy_prefix and piece.startswith(
                _SPACE
            )

    def _first_symbols(self, texts: list[str]) -> np.ndarray:
        """Convert texts to character ids, falling back to byte ids for unknown characters."""
        joined = "".join(self.library.normalize(text) + _TEXT_END for text in texts)
        code_points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self._char_ids[code_points]
        unknown_positions = np.flatnonzero(symbols < 0)
        n_continuation_bytes = np.searchsorted(
            [0x7F, 0x7FF, 0xFFFF], code_points[unknown_positions]
        )
        symbols = np.insert(
            symbols, np.repeat(unknown_positions, n_continuation_bytes), -1
        )
        fallback_bytes = (
            code_points[unknown_positions].tobytes().decode("utf-32-le").encode()
        )
        symbols[symbols < 0] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return symbols

    def _merge(self, fragments: pa.LargeBinaryArray) -> pa.LargeListArray:
        _, offsets, data = fragments.buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(fragments) + 1) // np.int32().itemsize
        )
        symbols = np.frombuffer(data, np.int32, offsets[-1])
        lengths = np.diff(offsets)
        frag_ids = np.repeat(np.arange(len(fragments), dtype=np.int32), lengths)
        is_short = lengths[frag_ids] <= _LONG_FRAGMENT_THRESHOLD
        parts = list(self._merge_in_step(symbols[is_short], frag_ids[is_short]))
        for frag_id in np.flatnonzero(lengths > _LONG_FRAGMENT_THRESHOLD):
            ids = self._merge_by_heap(
                symbols[offsets[frag_id] : offsets[frag_id + 1]].tolist()
            )
            parts.append((np.array(ids, np.int32), np.full(len(ids), frag_id)))
        ids, frag_ids = map(np.concatenate, zip(*parts, strict=True))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(frag_ids))])
        return pa.LargeListArray.from_arrays(
            offsets, ids[np.argsort(frag_ids, kind="stable")]
        )

    def _merge_in_step(
        self, symbols: np.ndarray, frag_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge each short fragment's best pair per vectorized pass; yield finished fragments."""
        merges = np.empty_like(symbols)
        stale = np.ones(len(symbols), bool)
        while len(symbols):
            merges[stale] = self._piece_at(np.flatnonzero(stale), symbols, frag_ids)
            starts = np.flatnonzero(np.diff(frag_ids, prepend=-1))
            priority = self._ranks[merges] << 32 | np.arange(len(merges))
            best_positions = np.minimum.reduceat(priority, starts) & 0xFFFFFFFF
            can_merge = merges[best_positions] != self._none
            is_active = np.repeat(can_merge, np.diff(starts, append=len(frag_ids)))
            yield symbols[~is_active], frag_ids[~is_active]
            best_positions = best_positions[can_merge]
            symbols[best_positions] = merges[best_positions]
            is_active[best_positions + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[best_positions] = stale[best_positions - 1] = True
            idx = np.flatnonzero(is_active)
            symbols = symbols[idx]
            frag_ids = frag_ids[idx]
            merges = merges[idx]
            stale = stale[idx]

    def _piece_at(
        self, positions: np.ndarray, symbols: np.ndarray, frag_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merged piece id for the pair starting at each position, or ``_none``."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = _pair_key(symbols[positions].astype(np.int64), symbols[next_positions])
        is_pair = (next_positions > positions) & (
            frag_ids[next_positions] == frag_ids[positions]
        )
        return np.where(
            is_pair, self._pair_pieces[self._pair_keys.get_indexer(keys)], self._none
        )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long fragment using a heap, since rescanning all pairs would be quadratic."""
        symbols = [_GAP, *symbols, _GAP]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int) -> None:
            key = _pair_key(symbols[left], symbols[next_pos[left]])
            if key in self._merges:
                heapq.heappush(heap, (int(self._ranks[self._merges[key]]), left, key))

        for left in range(len(symbols) - 1):
            push_candidate(left)
        while heap:
            _, left, key = heapq.heappop(heap)
            right = next_pos[left]
            if _pair_key(symbols[left], symbols[right]) == key:
                symbols[left], symbols[right] = self._merges[key], _GAP
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != _GAP]


def _pair_key(left, right):
    return left << 32 | right


def _hash_char_pair(left, right):
    """Hash two adjacent characters. Collisions are safe: they only skip a possible split."""
    mask = (1 << _NEIGHBOUR_BITS) - 1
    return (left & mask) << _NEIGHBOUR_BITS | right & mask


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_ESCAPED_BYTES)
