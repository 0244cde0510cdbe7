"""An inverted trigram index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Postings are bitmaps over
blocks of 64 ids, so a full posting list is never collected and intersection is a bitwise AND.
"""

import itertools
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    shiftright,
    substring,
    when,
)

from claimbook.llm.corpus import sanitized_text

_BLOCK_BITS = 6
_MAX_EXPANSIONS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR query over ``parts``, which are trigrams or nested queries."""

    needs_all: bool
    parts: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )

    def bitmap(self, postings: Mapping[str, Column]) -> Column:
        bitmaps = (
            postings[p] if isinstance(p, str) else p.bitmap(postings)
            for p in self.parts
        )
        return reduce(
            Column.bitwiseAND if self.needs_all else Column.bitwiseOR, bitmaps
        )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Return ``trigram, block, documents``: a bitmap of matching documents per trigram and block.

    Text is lower-cased, and each run of non-ASCII characters is replaced with one NUL. Filters on
    ``trigram`` are pushed down before the shuffle, so an index that isn't materialised computes
    only the requested postings.
    """
    normalized = lower(regexp_replace(sanitized_text(), r"[^\x00-\x7F]+", "\0")).cast(
        "binary"
    )
    last_start = greatest(length("folded") - 2, lit(1))
    # Unlike strings, binary values can be sliced at an offset without scanning from the start.
    trigram = substring("folded", col("start"), lit(3)).cast("string")
    return (
        docs.select(
            doc_block_id().alias("block"),
            _doc_bitmask().alias("bit"),
            normalized.alias("folded"),
        )
        .withColumn("start", explode(F.sequence(lit(1), last_start)))
        .groupBy(trigram.alias("trigram"), "block")
        .agg(bit_or("bit").alias("documents"))
    )


def find_candidate_blocks(index: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return ``block, candidates``, with one bitmap of matching documents per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = {
        trigram: bit_or(when(col("trigram") == trigram, col("documents")).otherwise(0))
        for trigram in query_trigrams
    }
    bitmaps = array(*(query.bitmap(postings) for query in queries)).alias("candidates")
    blocks = (
        index.filter(col("trigram").isin(query_trigrams)).groupBy("block").agg(bitmaps)
    )
    return blocks.filter(exists("candidates", lambda bitmap: bitmap != 0))


def doc_block_id() -> Column:
    """Return the block id for the ``doc_id`` column."""
    return shiftright(col("doc_id").cast("bigint"), _BLOCK_BITS)


def bitmap_contains_doc(bitmap: Column) -> Column:
    """Check whether the bit for ``doc_id`` is set in a bitmap for that document's block."""
    return bitmap.bitwiseAND(_doc_bitmask()) != 0


def _doc_bitmask() -> Column:
    bit_offset = col("doc_id").bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_offset)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Return a query that every matching text satisfies, or ``None`` if no trigram is required.

    The pattern is parsed with Python's regex parser. Syntax that is Java-only or that Java
    interprets differently (nested character classes, Unicode case folding) also returns ``None``.
    """
    if re.search(r"\[[^\]]*\[|\(\?[a-zA-Z]*u|\\v", pattern):
        return None
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def _build_sequence_query(sequence: Iterable[tuple]) -> TrigramQuery | None:
    """Build an AND query from a sequence's expandable literal runs and its remaining elements."""
    clauses, literals = [], {""}
    for element in sequence:
        expansions = _expand_literals([element])
        if expansions is None:
            clauses += [_build_any_of_query(literals), _build_element_query(*element)]
            literals = {""}
            continue
        if len(literals) * len(expansions) > _MAX_EXPANSIONS:
            clauses.append(_build_any_of_query(literals))
            literals = {""}
        literals = {prefix + suffix for prefix in literals for suffix in expansions}
    parts = tuple(
        dict.fromkeys(filter(None, [*clauses, _build_any_of_query(literals)]))
    )
    return TrigramQuery(True, parts) if parts else None


def _build_element_query(opcode, value) -> TrigramQuery | None:
    if opcode is syntax.SUBPATTERN:
        return _build_sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        branches = tuple(map(_build_sequence_query, value[-1]))
        return TrigramQuery(False, branches) if all(branches) else None
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
        and value[0] > 0
    ):
        return _build_sequence_query(value[-1])
    return None


def _expand_literals(sequence: Iterable[tuple]) -> set[str] | None:
    """Return all lower-cased ASCII strings a sequence matches, or ``None`` if not a small set."""
    literals = {""}
    for opcode, value in sequence:
        if opcode is syntax.LITERAL:
            alternatives = [{chr(value).lower()} if value < 0x80 else None]
        elif opcode is syntax.IN:
            alternatives = [_expand_literals([member]) for member in value]
        elif opcode is syntax.SUBPATTERN:
            alternatives = [_expand_literals(value[-1])]
        elif opcode is syntax.BRANCH:
            alternatives = [_expand_literals(branch) for branch in value[-1]]
        elif opcode is syntax.MAX_REPEAT and value[:2] == (0, 1):
            alternatives = [{""}, _expand_literals(value[-1])]
        else:
            return None
        if None in alternatives:
            return None
        literals = set(
            map("".join, itertools.product(literals, set().union(*alternatives)))
        )
        if len(literals) > _MAX_EXPANSIONS:
            return None
    return literals


def _build_any_of_query(literals: set[str]) -> TrigramQuery | None:
    if min(map(len, literals)) < 3:
        return None
    trigrams = (
        tuple(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )
    return TrigramQuery(False, tuple(TrigramQuery(True, parts) for parts in trigrams))
