import itertools
import random
import re
from collections import defaultdict

import pytest

from claimbook.llm import queries
from claimbook.llm.decontamination import OverlapRule, flag_contamination, find_overlaps
from tests.llm import corpora
from tests.support import assert_same_rows, make_df

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_overlaps(texts, items):
    """Find overlaps by brute force over all windows and alignments of each document-item pair."""
    for (doc_id, text), (item_id, item) in itertools.product(
        enumerate(texts), enumerate(items)
    ):
        doc_words, item_words = (
            re.findall(r"[^\W_]+", (s or "").upper()) for s in (text, item)
        )
        matches_by_offset = defaultdict(list)
        for (i, doc_word), (j, item_word) in itertools.product(
            enumerate(doc_words), enumerate(item_words)
        ):
            if doc_word == item_word:
                matches_by_offset[i - j].append(i)
        windows = [
            [p for p in positions if 0 <= p - start < 13]
            for positions in matches_by_offset.values()
            for start in positions
        ]
        if hits := [
            window for window in windows if len(window) >= min(11, len(item_words))
        ]:
            yield doc_id, item_id, min(map(min, hits)), max(map(max, hits)), max(
                map(len, hits)
            )


def replace_words(words, positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(words)
    )


def test_overlaps_match_brute_force_reference(spark, as_at_scale):
    rng = random.Random(0)
    items = [
        corpora.make_unique_text(n, length)
        for n, length in enumerate([7, 8, 10, 12, 13, 20, 40])
    ]
    texts = []
    for n in range(150):
        item = rng.choice(items)[rng.choice([0, 0, 2]) :]
        passage = replace_words(
            item, rng.sample(range(len(item)), rng.randint(0, len(item) // 4))
        )
        prefix, suffix = (
            corpora.make_unique_text(f"{n}{side}", rng.choice([0, 1, 9]))
            for side in "ab"
        )
        texts.append(
            " ".join([*prefix, rng.choice([passage, passage.upper() + "!!"]), *suffix])
        )
    items = [" ".join(item) for item in items]
    expected = list(reference_overlaps(texts, items))
    assert 40 < len(expected) < 120
    overlaps = find_overlaps(
        corpora.make_documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, enumerate(items)),
    )
    assert_same_rows(overlaps, expected)


def test_flags_overlaps_with_any_two_substitutions_but_not_three(spark):
    item = corpora.make_unique_text(0, 13)
    cases = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    docs = corpora.make_documents(
        spark, [replace_words(item, positions) for positions in cases]
    )
    result = flag_contamination(
        docs, make_df(spark, ITEMS_SCHEMA, [(1, " ".join(item))])
    ).drop("overlaps")
    assert_same_rows(
        result, [(n, len(positions) == 2) for n, positions in enumerate(cases)]
    )


def test_short_items_require_full_match(spark):
    items = [corpora.make_unique_text(n, n + 1) for n in range(7)]
    full_quotes = [" ".join(["as", "in", *item]) for item in items]
    partial_quotes = [
        " ".join(part) for item in items for part in (item[1:], item[:-1])
    ]
    benchmark = make_df(
        spark, ITEMS_SCHEMA, enumerate([*map(" ".join, items), "", "?!"])
    )
    overlaps = find_overlaps(
        corpora.make_documents(spark, full_quotes + partial_quotes), benchmark
    )
    assert_same_rows(overlaps, [(n, n, 2, 2 + n, n + 1) for n in range(7)])


def test_shared_passage_matches_every_item_containing_it(spark):
    shared_words = corpora.make_unique_text("shared", 60)
    items = [
        " ".join([*corpora.make_unique_text(n, 5), *shared_words]) for n in (0, 0, 1)
    ]
    texts = [" ".join(shared_words[20:35]), items[0]]
    expected = list(reference_overlaps(texts, items))
    assert len(expected) == 6
    overlaps = find_overlaps(
        corpora.make_documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, enumerate(items)),
    )
    assert_same_rows(overlaps, expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask avoids"):
        OverlapRule(masks=("1111111",))


def test_query_reports_items_at_end_of_long_text(spark, tmp_path):
    first, second = (" ".join(corpora.make_unique_text(n, 15)) for n in range(2))
    items = {
        "item_id": [4, 7, 9, 10, None],
        "text": [first, second, first, None, "la " * 20],
    }
    corpora.write_tables(tmp_path, benchmark=items)
    texts = [f"{'word ' * 50_000}{second}\n{first}", *corpora.EDGE_CASE_TEXTS]
    assert_same_rows(
        queries.benchmark_overlap(spark, corpora.write_documents(tmp_path, texts)),
        [(0, True, 3, "4,7,9"), *((n, False, 0, "") for n in range(1, len(texts)))],
    )


def test_handles_noisy_and_empty_input(spark):
    passage = " ".join(corpora.make_unique_text(0, 15))
    docs = corpora.make_noisy_documents(spark, ["clean", passage])
    items = corpora.with_conflicting_columns(
        make_df(spark, ITEMS_SCHEMA, [(3, passage), (3, passage)])
    )
    assert_same_rows(
        flag_contamination(docs, items), [(0, False, []), (1, True, [(3, 0, 14, 13)])]
    )
    assert_same_rows(
        flag_contamination(docs, items.limit(0)), [(0, False, []), (1, False, [])]
    )
    assert flag_contamination(corpora.make_documents(spark, []), items).isEmpty()
