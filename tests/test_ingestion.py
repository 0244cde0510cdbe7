"""Tests that compare the ingestion queries with pure-Python reference readers."""

import hashlib
from collections import defaultdict
from datetime import datetime

import pytest

from claimbook.plans import ingestion, registry, streams
from claimbook.schemas import COMPANY_ATTRIBUTES, COMPANY_COLUMNS
from tests import plain
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def chosen(tables):
    return plain.select_archives(tables["raw_archives"])


@pytest.fixture(scope="module")
def published(tables):
    records = plain.iter_registry_records(tables["registry_files"])
    return plain.companies(record[2:] for record in records)


def test_decode_files(spark, data_dir, tables):
    decoded_files = (
        (file["path"], *plain.decode_content(file["content"]))
        for file in tables["registry_files"]
    )
    expected = [
        (path, encoding, text, len(text)) for path, encoding, text in decoded_files
    ]
    assert_same_rows(ingestion.decode_files(spark, data_dir), expected)


def test_resolve_registry_columns(spark, data_dir, tables):
    expected = []
    for file in tables["registry_files"]:
        headers = plain.match_registry_headers(plain.parse_csv_file(file["content"])[0])
        expected.append((file["path"], *headers, all(headers[:3])))
    assert_same_rows(ingestion.resolve_registry_columns(spark, data_dir), expected)


def test_registry_scan(spark, data_dir, tables):
    expected = plain.iter_registry_records(tables["registry_files"])
    assert_same_rows(ingestion.registry_scan(spark, data_dir), expected)


def test_load_registry(spark, data_dir, published):
    expected = [(key, *attributes) for key, attributes in published.items()]
    assert_same_rows(ingestion.load_registry(spark, data_dir), expected)


def test_registry_changes(spark, data_dir, tables, published):
    rows = sorted(tables["registry_rows"], key=lambda row: row["line_no"])
    previous = plain.companies(
        [row[column] for column in COMPANY_COLUMNS] for row in rows
    )
    added = published.keys() - previous
    removed = previous.keys() - published
    expected = [(key, "added", None, None, published[key][1]) for key in added]
    expected += [(key, "removed", None, previous[key][1], None) for key in removed]
    for key in previous.keys() & published.keys():
        old, new = previous[key], published[key]
        changed_fields = [
            c for c, a, b in zip(COMPANY_ATTRIBUTES, old, new, strict=True) if a != b
        ]
        if changed_fields:
            expected.append((key, "changed", ",".join(changed_fields), old[1], new[1]))
    assert_same_rows(registry.registry_changes(spark, data_dir), expected)


def test_archive_scan(spark, data_dir, chosen):
    expected = [
        (path.split("/")[0], path, len(content)) for path, content in chosen.items()
    ]
    assert_same_rows(ingestion.archive_scan(spark, data_dir), expected)


def test_archive_members(spark, data_dir, chosen):
    expected = []
    for path, content in chosen.items():
        members = plain.read_csv_members(content)
        if members is None:
            expected.append((path, None, None, None, True))
        for name, data in (members or {}).items():
            expected.append(
                (path, name, len(data), hashlib.sha256(data).hexdigest(), False)
            )
    assert_same_rows(ingestion.archive_members(spark, data_dir), expected)


def test_scan_ledger_files(spark, data_dir, chosen):
    assert_same_rows(
        ingestion.scan_ledger_files(spark, data_dir), plain.iter_ledger_records(chosen)
    )


def test_ledger_header_drift(spark, data_dir, chosen):
    paths_by_layout = defaultdict(list)
    for path, content in chosen.items():
        for data in (plain.read_csv_members(content) or {}).values():
            headers = tuple(plain.parse_csv_file(data)[0])
            paths_by_layout[
                plain.parse_period(path)[0], headers, plain.decode_content(data)[0]
            ].append(path)
    required = set(plain.LEDGER_HEADERS)
    expected = [
        (
            quarter,
            ";".join(headers),
            encoding,
            len(paths),
            min(paths),
            required <= set(headers),
        )
        for (quarter, headers, encoding), paths in paths_by_layout.items()
    ]
    assert_same_rows(ingestion.ledger_header_drift(spark, data_dir), expected)


def test_ingest_report(spark, data_dir, chosen):
    expected = []
    for path, content in chosen.items():
        members = plain.read_csv_members(content)
        if not members:
            expected.append(
                (path, None, "bad_archive" if members is None else "no_csv", 0, 0, 0)
            )
        for name, data in (members or {}).items():
            headers, records = plain.parse_csv_file(data)
            if set(plain.LEDGER_HEADERS) <= set(headers):
                n_claims = sum(
                    plain.is_claim(record["DESCRICAO"]) for record in records if record
                )
                expected.append(
                    (path, name, "ok", len(records), records.count(None), n_claims)
                )
            else:
                expected.append((path, name, "missing_column", 0, 0, 0))
    assert_same_rows(ingestion.ingest_report(spark, data_dir), expected)


def test_consolidate_archives(spark, data_dir, chosen, published):
    default_attributes = ("N/A", "N/A", "ND", "ND")
    expected = [
        (key, *published.get(key, default_attributes), *rest)
        for _, _, _, key, *rest in plain.claims(chosen)
    ]
    assert_same_rows(ingestion.consolidate_archives(spark, data_dir), expected)


def test_resume_consolidation(spark, data_dir, tables, chosen):
    initial_files = [
        file
        for file in tables["raw_archives"]
        if file["landed_at"] < datetime(2025, 8, 1)
    ]
    first_run_archives = plain.select_archives(initial_files)
    amounts_by_path = defaultdict(list)
    for path, *_, amount, _ in plain.claims(chosen):
        amounts_by_path[path].append(amount)
    expected = [
        (
            path.split("/")[0],
            path,
            len(amounts),
            float(sum(amounts)),
            1 if path in first_run_archives else 2,
        )
        for path, amounts in amounts_by_path.items()
    ]
    assert_same_rows(ingestion.resume_consolidation(spark, data_dir), expected)


def test_stream_archives(spark, data_dir, tables):
    expected = plain.claims(plain.archives(tables["raw_archives"]))
    assert_same_rows(streams.stream_archives(spark, data_dir), expected)
