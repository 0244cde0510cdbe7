"""Tests for batch job outputs, failure recovery and idempotency."""

import uuid
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, concat, lit, raise_error

from claimbook import schemas
from claimbook.jobs import consolidation, end_to_end, summary
from claimbook.jobs import warehouse as jobs
from claimbook.jobs.claim_store import ClaimStore
from claimbook.operators.ledger import extract_claims
from claimbook.operators.reports import ReportOptions, quarter_totals, top_growth
from claimbook.operators.star import select_consolidated_columns
from claimbook.sinks.handover import csv_export, read_staged_csv
from claimbook.sinks.versioned import KeyedTable
from claimbook.sinks.warehouse import (
    COMPANIES_TABLE,
    FACTS_TABLE,
    Warehouse,
    read_facts,
    replace_periods,
)
from claimbook.sources.files import list_files
from claimbook.storage import save_table
from tests import small_market
from tests.support import (
    assert_same_rows,
    make_df,
    get_last_plan,
    make_ledger_df,
    get_plan,
    make_staged_df,
    write_tree,
    make_zip,
)

STOP_MESSAGE = "stopped by the test"


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def read_csv_folder(folder):
    """Concatenate a folder's CSV files in filename order under a single header."""
    parts = [
        part.read_text().partition("\n") for part in sorted(Path(folder).glob("*.csv"))
    ]
    return parts[0][0] + "\n" + "".join(body for _, _, body in parts)


def test_pipeline_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, database
):
    (raw_zone, registry), output = (
        small_market.write_inputs(tmp_path),
        tmp_path / "output",
    )

    def run():
        return end_to_end.run_pipeline(spark, raw_zone, registry, str(output), database)

    failure_patch = mock.patch.object(
        end_to_end, "load_claims", side_effect=RuntimeError(STOP_MESSAGE)
    )
    with failure_patch, pytest.raises(RuntimeError, match=STOP_MESSAGE):
        run()
    exported_files = {*output.glob("*/*.csv")}
    assert_same_rows(run(), small_market.REPORT_LINES)
    assert {*output.glob("*/*.csv")} == exported_files

    assert read_csv_folder(output / "summary") == small_market.SUMMARY_CSV
    consolidated_lines = read_csv_folder(output / "consolidated").splitlines()
    assert consolidated_lines[0] == ";".join(schemas.CONSOLIDATED_COLUMNS).upper()
    assert "999;N/A;N/A;ND;ND;1T2025;2025;3000.000000;EVENTOS" in consolidated_lines
    expected_counts = {
        "registry": 6,
        "operadoras": 6,
        "despesas": 14,
        "despesas_agregadas": 4,
    }
    assert_same_rows(
        spark.read.parquet(f"{output}/row_counts"), expected_counts.items()
    )
    assert spark.read.parquet(f"{output}/coverage").first().asDict() == {
        "unmatched": 2,
        "total": 14,
    }
    assert spark.read.parquet(f"{output}/registry/load_report").first().n_companies == 6
    assert_same_rows(
        spark.read.parquet(f"{output}/validation_report"), small_market.TAX_STATUSES
    )
    assert (
        spark.read.parquet(f"{output}/registry/unusable_files").first().path
        == "notes.csv"
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/file_report").select("kept_rows", "error"),
        [
            *((kept_rows, None) for kept_rows in (5, 5, 4)),
            (0, "The header lacks DESCRICAO, VL_SALDO_FINAL"),
            (0, "BadZipFile: File is not a zip file"),
        ],
    )

    write_tree(
        raw_zone,
        {"2025_4T2025/a.zip": make_zip({"a.csv": small_market.THIRD_QUARTER_CSV})},
    )
    assert ("top_states", 1, "SP", None, 19500.0) in run().collect()


def test_consolidate_without_claims_overwrites_export_with_header_only(spark, tmp_path):
    write_tree(tmp_path / "output", {"consolidated/part-0.csv": b"OLD\nrow\n"})
    files_df = list_files(
        spark, write_tree(tmp_path / "raw", {"2025_1T2025/a.zip": make_zip({})})
    )
    consolidation.consolidate(
        files_df, make_df(spark, schemas.COMPANIES_SCHEMA, []), f"{tmp_path}/output"
    )
    header = ";".join(schemas.CONSOLIDATED_COLUMNS).upper()
    assert read_csv_folder(tmp_path / "output/consolidated") == f"{header}\n"


def test_malformed_records_are_quarantined_and_archive_members_extracted(
    spark, tmp_path
):
    files_df = make_df(
        spark, "path string, content binary", small_market.ARCHIVES.items()
    )
    consolidation.inspect_archives(files_df, str(tmp_path))
    malformed_record = (
        "2025_2T2025/a.zip",
        "a.csv",
        6,
        "505;EVENTOS;1,00;one field too many",
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").collect() == [malformed_record]
    consolidation.unpack_archives(files_df, str(tmp_path))
    assert (
        tmp_path / "files/2025_1T2025/a.zip/a.csv"
    ).read_text() == small_market.FIRST_QUARTER_CSV


def test_claim_store_recovers_from_failure_and_skips_processed_archives(
    spark, tmp_path
):
    raw_zone, _ = small_market.write_inputs(tmp_path)
    failing_store = ClaimStore(spark, f"{tmp_path}/store")
    failure_patch = mock.patch.object(
        failing_store._journal, "write", side_effect=RuntimeError(STOP_MESSAGE)
    )
    with failure_patch, pytest.raises(RuntimeError, match=STOP_MESSAGE):
        failing_store.update(list_files(spark, raw_zone), run=1)

    store = ClaimStore(spark, f"{tmp_path}/store")
    assert store.claims().count() == 0
    assert store.update(list_files(spark, raw_zone), store.next_run(), n_steps=2) == 4
    assert [row.folder for row in store.archives().filter("failed").collect()] == [
        "2025_4T2025"
    ]

    # Truncate the processed archives so the test fails if any of them is read again.
    write_tree(raw_zone, dict.fromkeys(small_market.ARCHIVES, b""))
    write_tree(
        raw_zone,
        {"2025_1T2025/0.zip": make_zip({"a.csv": small_market.THIRD_QUARTER_CSV})},
    )
    files_df = list_files(spark, raw_zone)
    assert [store.update(files_df, store.next_run()) for _ in range(2)] == [1, 0]
    assert_same_rows(
        store.claims().groupBy("path", "loaded_in").count(),
        [
            ("2025_1T2025/0.zip", 2, 4),
            ("2025_2T2025/a.zip", 1, 5),
            ("2025_3T2025/a.zip", 1, 4),
        ],
    )


def test_csv_round_trip_preserves_special_characters_and_extreme_amounts(
    spark, tmp_path
):
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        "\\",
        'a\\"b',
        '"',
        '";"',
        "#x",
        "\0a",
        "007",
        "😀" * 9000,
    ]
    amounts = [
        Decimal("0.000001"),
        Decimal("-999999999999999999.999999"),
        Decimal(0),
        None,
    ] * 3
    schema = "a string, amount decimal(24,6), z string"
    rows = [*zip(texts, amounts, texts, strict=True)]
    csv_export(
        make_df(spark, schema, [*rows, (None, None, None), ("N/A", None, "")]),
        str(tmp_path),
    )
    assert_same_rows(
        read_staged_csv(spark, str(tmp_path), schema), rows + [(None, None, None)] * 2
    )
    assert ";0.000001;" in read_csv_folder(
        tmp_path
    ) and ";0.000000;" in read_csv_folder(tmp_path)


@pytest.mark.parametrize("n_copies", [1, 20])
def test_read_staged_csv_resolves_columns_from_each_file_header(
    spark, tmp_path, n_copies
):
    layouts = {
        "plain": b"ANO;AMOUNT\n2021;1\n",
        "turned [1] 50%": b'\xef\xbb\xbf amount ;"ANO"\r\n2;2022\r\n',
        "wider": b"LINHA;ANO;AMOUNT;ANO\n9;2023;3;0\n",
        "empty": b"",
    }
    files = {
        f"{name}{n}.csv": content
        for name, content in layouts.items()
        for n in range(n_copies)
    }
    result_df = read_staged_csv(
        spark, write_tree(tmp_path, files), "ano int, amount double"
    )
    assert_same_rows(result_df, [(2021, 1.0), (2022, 2.0), (2023, 3.0)] * n_copies)


def test_csv_validation_summarizes_both_valid_and_invalid_rows(spark, tmp_path):
    # Synthetic tax IDs.
    rows = [
        {"cnpj": "11.222.333/0001-81", "valor_despesa": 1},
        {"cnpj": "123", "valor_despesa": 3},
        {"cnpj": "123", "reg_ans": None},
        {"cnpj": "N/A", "razao_social": "N/A"},
    ]
    csv_export(
        select_consolidated_columns(make_staged_df(spark, rows), "line_no"),
        f"{tmp_path}/in",
    )
    assert_same_rows(
        summary.validate_consolidated_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out"),
        [
            ("ALFA", "SP", "valid", True, 1, 1, 1.0),
            ("ALFA", "SP", "bad_format", True, 2, 1, 3.0),
            (None, "SP", "missing", False, 1, 1, 0.0),
        ],
    )
    assert read_csv_folder(tmp_path / "out/summary").splitlines()[1:] == [
        "ALFA;SP;4.00;2.00;1.41;2"
    ]
    report_df = spark.read.parquet(f"{tmp_path}/out/validation_report")
    assert_same_rows(
        report_df, [("valid", 1, 1), ("bad_format", 2, 1), ("missing", 1, 1)]
    )


@pytest.mark.parametrize("content", [b"SUM;ANO\n1;2\n", b"ANO;AMOUNT\n2025;1,5\n"])
def test_read_staged_csv_raises_on_missing_column_or_invalid_value(
    spark, tmp_path, content
):
    folder = write_tree(tmp_path, {"a.csv": content})
    with pytest.raises(Exception, match="a.csv lacks AMOUNT|Unreadable AMOUNT"):
        read_staged_csv(spark, folder, "ano int, amount double").collect()


@pytest.mark.parametrize("write", [csv_export, save_table])
@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_writers_only_overwrite_previous_output(spark, tmp_path, write, target):
    write_tree(tmp_path, {"notes.txt": b"keep"})
    with pytest.raises(FileExistsError, match="no earlier output"):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_bytes() == b"keep"


@pytest.mark.parametrize("write", [csv_export, save_table, replace_periods])
@pytest.mark.parametrize(
    "foreign", ["thesis.txt", "part-one.txt", "a=b", "ano=1/thesis.txt"]
)
def test_writers_refuse_to_overwrite_directory_with_unrelated_file(
    spark, tmp_path, write, foreign
):
    contents = {"part-00000.parquet": b"old", "_SUCCESS": b"", foreign: b"keep"}
    with pytest.raises(FileExistsError, match="no earlier output"):
        write(make_df(spark, schemas.FACTS_SCHEMA, []), write_tree(tmp_path, contents))
    assert {name: (tmp_path / name).read_bytes() for name in contents} == contents


def test_summary_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Hand-over not found"):
        summary.summarize_expenses(spark, f"{tmp_path}/absent", f"{tmp_path}/summary")


def test_summary_files_are_sorted_by_unrounded_total(spark, tmp_path, as_at_scale):
    totals = {
        "E": "123456789012.5",
        "D": "1.004",
        "A": "1.001",
        "B": "1.001",
        "F": None,
        "C": "-1",
    }
    rows = [
        {"razao_social": name, "valor_despesa": totals[name]} for name in sorted(totals)
    ]
    csv_export(
        select_consolidated_columns(make_staged_df(spark, rows)), f"{tmp_path}/in"
    )
    summary.summarize_expenses(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    lines = read_csv_folder(tmp_path / "out").splitlines()[1:]
    assert [line[0] for line in lines] == [*totals]
    assert lines[0] == "E;SP;123456789012.50;123456789012.50;0.00;1"
    assert lines[4] == "F;SP;0.00;;0.00;0"


def test_summary_batch_is_applied_exactly_once_after_failure(spark, tmp_path):
    first_df, second_df = (
        make_staged_df(spark, [{"valor_despesa": amount}]) for amount in (1, 3)
    )
    store = summary.SummaryStore(spark, str(tmp_path))
    assert store.add_batch("first", first_df)
    with pytest.raises(Exception, match=STOP_MESSAGE):
        store.add_batch(
            "second",
            second_df.repartition(2).withColumn("uf", raise_error(STOP_MESSAGE)),
        )
    batches = [("second", second_df), ("second", second_df), ("first", first_df)]
    assert [store.add_batch(*batch) for batch in batches] == [True, False, False]
    assert store.summary().collect() == [("ALFA", "SP", 4.0, 2.0, 1.41, 2, "updated")]


def test_load_overwrites_only_tables_whose_inputs_exist(
    spark, tmp_path, database, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    header = ";".join(schemas.CONSOLIDATED_COLUMNS).upper()
    staged_files = {
        "old/a.csv": f"{header}\n9;;OLD;SP;;4T2019;2019;5;x\n",
        "new/part-100000.csv": f"{header}\n01;3;THIRD;SP;;1T2025;2025;1;x\n",
        "new/part-99999.csv": (
            f"{header}\r\n01;007;N/A;SP;;N/A;avulso;2;x\r\n01;2;B;;;1T2025;2025;4;x\r\n"
        ),
        "summary.csv": small_market.SUMMARY_CSV,
    }
    write_tree(tmp_path, {path: text.encode() for path, text in staged_files.items()})
    warehouse = Warehouse(spark, database)
    jobs.load_tables(warehouse, f"{tmp_path}/old", f"{tmp_path}/summary.csv")
    jobs.load_tables(warehouse, f"{tmp_path}/new", f"{tmp_path}/absent")
    jobs.load_tables(warehouse, f"{tmp_path}/absent", f"{tmp_path}/absent")
    assert warehouse.read(COMPANIES_TABLE).collect() == [
        ("01", "007", None, "SP", None)
    ]
    assert_same_rows(
        jobs.compute_table_totals(warehouse),
        [
            ("operadoras", 1, 1, None),
            ("despesas", 3, 1, 7.0),
            ("despesas_agregadas", 4, 4, 22250.0),
        ],
    )


def test_growth_report_prunes_partitions_to_two_quarters(
    spark, tmp_path, database, capsys
):
    warehouse = Warehouse(spark, database, f"{tmp_path}/it's here")
    warehouse.create_tables()
    amounts_by_quarter = {"1T2025": 2000, "2T2025": 1, "3º/25": 3000}
    rows = [
        ("1", quarter, 2025, amount, "x")
        for quarter, amount in amounts_by_quarter.items()
    ]
    warehouse.replace(FACTS_TABLE, make_df(spark, schemas.FACTS_SCHEMA, rows))
    facts_df = warehouse.read_quarters("1T2025", "3º/25")
    report_df = top_growth(
        quarter_totals(facts_df),
        warehouse.read(COMPANIES_TABLE),
        ReportOptions(end="3º/25"),
    )
    plan = get_plan(report_df, capsys).splitlines()
    assert any("PartitionFilters" in line and "IN (1T2025," in line for line in plan)
    assert facts_df.count() == 2 and report_df.first().crescimento_pct == 50


def test_replace_quarters_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    table_path = f"{tmp_path}/facts"
    initial_rows = [
        ("1", "1T", 2024, 1, "x"),
        ("1", "1T", 2025, 2, "x"),
        ("1", None, None, 3, "x"),
    ]
    batch_df = make_df(
        spark,
        schemas.FACTS_SCHEMA,
        [("2", "1T", 2025, 20, "y"), ("2", None, None, 30, "y")],
    )
    jobs.replace_quarters(
        make_df(spark, schemas.FACTS_SCHEMA, initial_rows), table_path
    )
    untouched_files = {*Path(table_path).glob("ano=2024/*/*")}

    with pytest.raises(Exception, match=STOP_MESSAGE):
        failing_expr = concat("descricao", raise_error(STOP_MESSAGE))
        jobs.replace_quarters(
            batch_df.repartition(2).withColumn("descricao", failing_expr), table_path
        )
    assert_same_rows(read_facts(spark, table_path), initial_rows)

    jobs.replace_quarters(batch_df, table_path)
    replaced = [(2025, "1T", "replaced", 1, 20.0), (None, None, "replaced", 1, 30.0)]
    assert_same_rows(
        jobs.replace_quarters(batch_df, table_path),
        [(2024, "1T", "kept", 1, 1.0), *replaced],
    )
    assert untouched_files and untouched_files == {
        *Path(table_path).glob("ano=2024/*/*")
    }


def test_uncommitted_upsert_leaves_existing_companies_intact(spark, tmp_path):
    existing_df = make_df(
        spark,
        schemas.COMPANIES_SCHEMA,
        [("1", "1", "A", "SP", "X"), ("2", "2", "B", "SP", "X")],
    )
    changes = [("2", None, "B", "SP", "X"), ("3", "3", "C", "RJ", "X")]
    batch_df = make_df(spark, schemas.COMPANIES_SCHEMA, changes)
    jobs.upsert_companies(existing_df, str(tmp_path))
    jobs.upsert_companies(batch_df.withColumn("uf", lit("half-written")), str(tmp_path))
    (tmp_path / "table_version=2/_SUCCESS").unlink()
    for outcomes in (
        ["retained", "updated", "inserted"],
        ["retained", "unchanged", "unchanged"],
    ):
        merged = sorted(jobs.upsert_companies(batch_df, str(tmp_path)).collect())
        assert [row.outcome for row in merged] == outcomes
        assert [(row.cnpj, row.uf) for row in merged] == [
            ("1", "SP"),
            (None, "SP"),
            ("3", "RJ"),
        ]


def test_rerun_overwrites_both_accepted_and_quarantined_claims(spark, tmp_path):
    claims_df = extract_claims(make_ledger_df(spark, [{"reg_ans": "1"}]))
    # Synthetic tax IDs.
    for tax_id, status, destination in (
        ("11222333000180", "bad_check_digit", "quarantine"),
        ("11222333000181", "valid", "accepted"),
    ):
        companies_df = make_df(
            spark, schemas.COMPANIES_SCHEMA, [{"reg_ans": "1", "cnpj": tax_id}]
        )
        jobs.quarantine_invalid_tax_ids(claims_df, companies_df, str(tmp_path))
        (partition_dir,) = tmp_path.glob("destination=*")
        assert partition_dir.name == f"destination={destination}"
        stored_df = spark.read.parquet(str(partition_dir))
        assert stored_df.select("row_id", "cnpj_status").collect() == [(1, status)]


def test_accepted_and_quarantined_claims_are_written_without_sorting(
    spark, tmp_path, as_at_scale
):
    # Synthetic tax ID.
    companies_df = make_df(
        spark, schemas.COMPANIES_SCHEMA, [{"reg_ans": "1", "cnpj": "11222333000181"}]
    )
    claims_df = extract_claims(
        make_ledger_df(spark, [{"reg_ans": key} for key in ("1", "2", None) * 20])
    )
    max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    stored_df = jobs.quarantine_invalid_tax_ids(claims_df, companies_df, str(tmp_path))
    plan = get_last_plan(spark)
    assert "WriteFiles" in plan and "ShuffledHashJoin" in plan and ") Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == max_writers
    assert_same_rows(
        stored_df.select("row_id", "destination"),
        [
            (row_id, "accepted" if row_id % 3 == 1 else "quarantine")
            for row_id in range(1, 61)
        ],
    )


def test_keyed_table_merges_across_snapshots_and_ignores_replays(spark, tmp_path):
    schema, expected = "name string, amount int", {}
    table = KeyedTable(spark, str(tmp_path), schema, ["name"], snapshot_every=2)
    assert table.read().collect() == []
    for batch_id, rows in enumerate(
        [{"a": 1, None: 1}, {"b": 2, "a": None}, {None: 3}]
    ):
        table.upsert(make_df(spark, schema, rows.items()), batch_id)
        table.upsert(make_df(spark, schema, [("replayed", 0)]), batch_id)
        expected |= rows
        assert_same_rows(table.read(), expected.items())


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path):
    schema = "name string, amount int"
    table = KeyedTable(spark, str(tmp_path), schema, ["name"], 1, bucket_by=col("name"))
    table.upsert(make_df(spark, schema, [("wanted", 1), ("other", 2)]), 0)
    # Corrupt the other bucket so the test fails if it is read.
    (other_bucket_file,) = (
        f
        for f in tmp_path.glob("snapshots/*/*/*.parquet")
        if b"other" in f.read_bytes()
    )
    other_bucket_file.write_bytes(b"damaged")
    assert table.read(among=make_df(spark, "name string", [("wanted",)])).collect() == [
        ("wanted", 1)
    ]
