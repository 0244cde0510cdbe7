"""License detection using token automata compiled from marked-up templates.

The markup is modelled on that of the SPDX license list:

- ``<<beginOptional>> ... <<endOptional>>`` is matched in full or skipped, and may be nested.
- ``<<var;name="holder";words="1,8">>`` matches any one to eight words. Without ``words`` it
  matches up to twenty.
- All other words are mandatory. Matching ignores only ASCII case, whitespace and punctuation.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, array_sort, coalesce, lit

from claimbook.llm.batches import map_text
from claimbook.llm.license_templates import TEMPLATES, Template

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD_COUNTS = re.compile(r';words="(\d+),(\d+)"')
_DEFAULT_WORD_COUNTS = (0, 20)
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_MATCH_TYPE = (
    "struct<template:int, label:string, confidence:double, start:bigint, end:bigint>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id, n_words, matches, labels, score`` for each row, without a shuffle.

    ``matches`` has one entry per template and matching start position, including overlaps. Each
    holds the template's index, label and confidence, and the zero-based word range of the longest
    match. ``labels`` are distinct and sorted. ``score`` is the highest confidence, or 0.

    Null and empty texts have no words or matches, and long texts are not truncated. Duplicate rows
    and rows with a null id each produce an output row. Other columns are ignored, and empty input
    returns an empty result.
    """
    automata = [TokenAutomaton(template.markup) for template in templates]

    def scan_text(text: str) -> tuple[int, list[tuple]]:
        words = tokenize_words(text)
        unique_words = set(words)
        return len(words), [
            (index, templates[index].label, templates[index].confidence, start, end)
            for index, automaton in enumerate(automata)
            if automaton.mandatory <= unique_words
            for start, end in automaton.matches(words)
        ]

    scan_result = map_text(
        scan_text, f"struct<n_words:bigint, matches:array<{_MATCH_TYPE}>>"
    )
    scanned = docs.select("doc_id", scan_result.alias("found")).select(
        "doc_id", "found.*"
    )
    return scanned.withColumns(
        {
            "labels": array_sort(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.confidence"), lit(0.0)),
        }
    )


def tokenize_words(text: str) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


class TokenAutomaton:
    """A linear NFA over words, with epsilon transitions that skip optional parts.

    The active states are stored as a bitmask, so all paths advance in parallel without
    backtracking.
    """

    def __init__(self, markup: str):
        self.mandatory: set[bytes] = set()
        self._takes: dict[bytes, int] = {}
        self._takes_any = 0
        self._shortcuts: dict[int, int] = defaultdict(int)
        self._last = 1
        open_regions: list[int] = []
        for index, part in enumerate(_TAG.split(markup)):
            if index % 2 == 0:
                self._add_words(tokenize_words(part), mandatory=not open_regions)
            elif part.startswith("beginOptional"):
                open_regions.append(self._last)
            elif part == "endOptional" and open_regions:
                self._shortcuts[open_regions.pop()] |= self._last
            elif part.startswith("var"):
                bounds = _WORD_COUNTS.search(part)
                min_words, max_words = (
                    map(int, bounds.groups()) if bounds else _DEFAULT_WORD_COUNTS
                )
                self._add_wildcards(min_words, max_words)
            else:
                raise ValueError(f"Unexpected <<{part}>> in a license template")
        if open_regions or not self.mandatory:
            raise ValueError(
                "A license template needs mandatory words and closed optional regions"
            )
        self._forks = sum(self._shortcuts)

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for the longest match at each matching start position."""
        initial_states = self._with_shortcuts(1)
        for start in range(len(words)):
            states = initial_states
            position = start
            end = None
            while states and position < len(words):
                transition_mask = self._takes.get(words[position], 0) | self._takes_any
                states = self._with_shortcuts((states & transition_mask) << 1)
                position += 1
                if states & self._last:
                    end = position
            if end is not None:
                yield start, end

    def _add_words(self, words: list[bytes], mandatory: bool) -> None:
        for word in words:
            self._takes[word] = self._takes.get(word, 0) | self._last
            self._last <<= 1
        if mandatory:
            self.mandatory.update(words)

    def _add_wildcards(self, min_words: int, max_words: int) -> None:
        for n_skipped in range(1, max_words - min_words + 1):
            self._shortcuts[self._last] |= self._last << n_skipped
        self._takes_any |= self._last * ((1 << max_words) - 1)
        self._last <<= max_words

    def _with_shortcuts(self, states: int) -> int:
        visited = 0
        while pending := states & self._forks & ~visited:
            state = pending & -pending
            states |= self._shortcuts[state]
            visited |= state
        return states
