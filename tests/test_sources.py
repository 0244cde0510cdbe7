import io
import random
import zipfile
from types import SimpleNamespace
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook import storage
from claimbook.operators import ingestion
from claimbook.sources import archives, files, unpacking
from tests import plain
from tests.odd_rows import EDGE_CASE_CSV, HEADER, VALID_ARCHIVE
from tests.support import (
    assert_same_rows,
    make_df,
    get_shuffled_columns,
    write_tree,
    make_zip,
)

FILES_SCHEMA = "path string, content binary"


def test_writes_and_lists_files_with_special_names(spark, tmp_path):
    paths = ["top.csv", "_old/.a.zip", "a b/ç%20:[1].gz", "a b/deeper/x"]
    root = files.write_files(
        make_df(spark, FILES_SCHEMA, [(p, b"abc") for p in paths]), f"{tmp_path}/z one"
    )
    listing_df = files.list_files(spark, root)
    assert_same_rows(listing_df.select("path", "n_bytes"), [(p, 3) for p in paths])


def test_unsafe_paths_stay_under_root_and_round_trip(spark, tmp_path):
    paths = [
        "../outside",
        "/root",
        "a//b",
        "a",
        "a/b",
        "n" * 300,
        "\0",
        ".renamed/x",
        "s.partial",
    ]
    files_df = make_df(
        spark, FILES_SCHEMA, [(path, f"{i}\n".encode()) for i, path in enumerate(paths)]
    )
    listing_df = files.list_files(
        spark, files.write_files(files_df, f"{tmp_path}/zone")
    )
    headers_df = unpacking.read_csv_blocks(listing_df).selectExpr(
        "path", "int(string(header))"
    )
    assert_same_rows(headers_df, [(path, i) for i, path in enumerate(paths)])
    assert all(
        tmp_path / "zone" in path.parents
        for path in tmp_path.rglob("*")
        if path.is_file()
    )


@pytest.mark.parametrize("read", [archives.ledger_scan, archives.header_layouts])
def test_small_archives_are_selected_and_read_without_shuffling_content(
    spark, read, as_at_scale, capsys
):
    files_df = make_df(
        spark, FILES_SCHEMA, [("a/1.zip", VALID_ARCHIVE), ("a/2.zip", VALID_ARCHIVE)]
    )
    result_df = read(archives.get_first_archive_per_folder(files_df))
    assert not get_shuffled_columns(result_df, capsys) & {"content", "body"}
    assert result_df.count() == 1


def test_archive_selection_uses_lookup_above_path_filter_limit(
    spark, monkeypatch, configure, capsys
):
    monkeypatch.setattr(files, "_MOST_PATHS_IN_FILTER", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    selected_df = archives.get_first_archive_per_folder(
        make_df(spark, FILES_SCHEMA, [(f"a/{n}.zip", VALID_ARCHIVE) for n in range(4)])
    )
    assert not get_shuffled_columns(selected_df, capsys)
    assert_same_rows(selected_df.select("path"), [("a/0.zip",)])


def test_oversized_record_is_reported_without_affecting_other_files(spark, monkeypatch):
    monkeypatch.setattr(unpacking, "BLOCK_BYTES", 100)
    monkeypatch.setattr(unpacking, "LONGEST_RECORD_BYTES", 1000)
    # Simulate corruption: an unterminated quote after a long but correctly quoted record.
    malformed_csv = (
        f'{HEADER}1;"Eventos{" " * 900}";1\n2;"Eventos;2\n' + "3;Eventos;3\n" * 500
    )
    content = make_zip({"a.csv": malformed_csv, "b.csv": HEADER + "4;Eventos;4\n"})
    records_df = archives.read_ledger_records(
        make_df(spark, FILES_SCHEMA, [("f/a.zip", content)])
    )
    report_df = ingestion.build_ingest_report(
        ingestion.count_records_per_file(ingestion.filter_relevant_records(records_df))
    )
    error = "Not read from record 2 on, which exceeds 1000 bytes"
    assert_same_rows(
        report_df.select("member", "status", "error", "kept_rows"),
        [("a.csv", "endless_record", error, 1), ("b.csv", "ok", None, 1)],
    )


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        files.list_files(spark, f"{tmp_path}/nowhere")


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('aé;"\r\n', max_size=40), st.integers(3, 9))
def test_blocks_split_on_record_boundaries_and_track_offsets(csv_text, block_bytes):
    with mock.patch.object(unpacking, "BLOCK_BYTES", block_bytes):
        blocks = list(
            unpacking._split_into_blocks(
                io.BytesIO(csv_text.encode()), {"encoding": "UTF-8"}
            )
        )
    records = []
    for block in blocks:
        assert block["records_before"] == len(records)
        records += plain.parse_csv_records(block["body"].decode())
    header = plain.parse_csv_records((blocks[0]["header"] or b"").decode())
    assert header + records == plain.parse_csv_records(csv_text)


def test_large_archive_is_streamed_and_parsed_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(unpacking, "BLOCK_BYTES", 500)
    monkeypatch.setattr(unpacking, "LARGE_FILE_BYTES", 1000)
    monkeypatch.setattr(files, "_READ_BUFFER_BYTES", 1000)
    # The only invalid UTF-8 byte is in the last record and forces Latin-1 for the whole file.
    lines = "".join(f'{n};"Eventos\né";{n}\n' for n in range(2000))
    large_csv = (HEADER + lines).encode() + b"1;\xe9;1"
    contents = {
        "2025_1T2025/large.zip": make_zip({"a.csv": large_csv, "b.csv": EDGE_CASE_CSV}),
        "_2T2025/small.zip": VALID_ARCHIVE,
    }
    selected_df = archives.get_first_archive_per_folder(
        files.list_files(spark, write_tree(tmp_path, contents))
    )
    records = (
        archives.ledger_scan(selected_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert_same_rows(
        [record[:-1] for record in records], plain.iter_ledger_records(contents)
    )
    assert len({record.task for record in records if "large" in record.path}) > 1


@pytest.mark.parametrize(
    "compression",
    [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA],
)
def test_corrupt_archive_never_crashes_reader_or_alters_records(compression):
    body = b"\n" + b"1;Eventos;2\n" * 20
    rng = random.Random(0)
    valid_zip = make_zip({"a.csv": HEADER.strip().encode() + body}, compression)
    for offset in [*range(len(valid_zip))] * 5:
        # Simulate corruption by overwriting one byte.
        corrupt_zip = valid_zip[:offset] + rng.randbytes(1) + valid_zip[offset + 1 :]
        file = {"path": "f/a.zip", "content": corrupt_zip}
        (row,) = unpacking._read_archive(file, unpacking._split_into_blocks)
        assert row.get("body") in (None, body)


def test_storage_failure_is_not_treated_as_corruption():
    source = mock.Mock(
        **{"size.return_value": 100, "read_at.side_effect": OSError("timed out")}
    )
    with pytest.raises(files.StorageError):
        zipfile.ZipFile(io.BufferedReader(files._StoredFile(source)))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_work_paths_use_configured_checkpoint_dir():
    context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert storage.generate_work_path(session, "facts").startswith(
        "hdfs:///shared/facts-"
    )
    context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
