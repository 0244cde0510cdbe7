"""Test corpus builders, edge-case data, and reference implementations shared by operator tests."""

import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    " two  WORDS ",
    "ÀÉİ Straße ſ K \x1c\x85 漢字 😀﻿\x00 end",
    "x" * 200_000,
    "la " * 40_000,
    "7" * 50_000,
    "1 " * 2_000,
)

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "score spans row cleaned block shard tokens seed place fingerprint component_id training "
    "verdict toxic found ids n_rows count start term node label_ _salt a.b"
).split()


def make_documents(spark, texts):
    """Build a ``doc_id, text`` DataFrame from a dict, or from a list using its indices as ids."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, DOCUMENTS_SCHEMA, list(rows))


def make_noisy_documents(spark, texts):
    """Like :func:`make_documents`, plus duplicate ids, a null id and conflicting column names."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    max_id = max(texts)
    noise_rows = [(max_id, texts[max_id]), (max_id, None), (None, texts[max_id])]
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [*texts.items(), *noise_rows])
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_unique_text(seed, n_words):
    """Return a deterministic list of random words that differs for each seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyzé", k=rng.randint(3, 7)))
        for _ in range(n_words)
    ]


def write_tables(folder, **tables):
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def write_documents(folder, texts):
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return write_tables(folder, documents=columns)


def index_by_id(df):
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id has several rows"
    return rows_by_id


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def find_min_reachable_nodes(nodes, edges):
    component_ids = {node: node for node in nodes}
    edges = list(edges)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def format_spans(spans, kinds):
    sorted_spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted_spans)
