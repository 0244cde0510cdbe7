"""Test warehouse load I/O and table state after a failed load, using synthetic claims."""

import pytest

from claimbook import schemas
from claimbook.jobs import warehouse as jobs
from claimbook.sinks.warehouse import (
    COMPANIES_TABLE,
    FACTS_TABLE,
    Warehouse,
    generate_work_database_name,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_last_plan,
    collect_stage_metrics,
    write_tree,
)

HEADER = ";".join(schemas.CONSOLIDATED_COLUMNS).upper()
CLAIM_LINE = "1;;ALFA;SP;;1T2025;2025;5;x"


@pytest.fixture
def warehouse(spark, tmp_path):
    empty_warehouse = Warehouse(
        spark, generate_work_database_name(), f"{tmp_path}/warehouse"
    )
    empty_warehouse.create_tables()
    return empty_warehouse


@pytest.fixture(params=["small files", "huge files"])
def any_file_size(request, monkeypatch):
    if request.param == "huge files":
        monkeypatch.setitem(vars(jobs), "_MOST_CSV_BYTES_PER_TASK", 0)


def load(warehouse, input_dir, **files):
    contents = {
        f"{name}.csv": "\n".join([HEADER, *lines]).encode()
        for name, lines in files.items()
    }
    jobs.load_tables(warehouse, write_tree(input_dir, contents), f"{input_dir}-absent")


@pytest.mark.parametrize("n_years", [1, 9])
def test_multi_period_fact_write_has_no_sort_in_plan(spark, warehouse, n_years):
    periods = [
        (None, None),
        ("3º/25", 2025),
        *((f"1T{y}", y) for y in range(2000, 2000 + n_years)),
    ]
    rows = [(key, *period, 1, "x") for key in ("1", "1", None) for period in periods]
    warehouse.replace(FACTS_TABLE, make_df(spark, schemas.FACTS_SCHEMA, rows))
    assert "Sort" not in get_last_plan(spark)
    assert_same_rows(warehouse.read(FACTS_TABLE), rows)


def test_load_does_not_materialize_intermediate_claims(spark, warehouse, tmp_path):
    claims = [CLAIM_LINE] * 100
    stages = collect_stage_metrics(
        spark, lambda: load(warehouse, tmp_path / "in", a=claims)
    )
    assert [stage.inputRecords() for stage in stages].count(len(claims)) == 2
    assert [stage.outputRecords() for stage in stages].count(len(claims)) == 1


def test_large_file_is_parsed_once_without_shuffle_write(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setitem(vars(jobs), "_MOST_CSV_BYTES_PER_TASK", 200_000)
    stages = collect_stage_metrics(
        spark, lambda: load(warehouse, tmp_path / "in", a=[], b=[CLAIM_LINE] * 10_000)
    )
    (parse_stage,) = (stage for stage in stages if stage.inputBytes() > 200_000)
    assert parse_stage.shuffleWriteRecords() == 0


def test_load_handles_null_keys_duplicates_and_empty_files(
    warehouse, tmp_path, any_file_size
):
    first_file_lines = ["N/A;01;FIRST;;;;;;", CLAIM_LINE, CLAIM_LINE]
    second_file_lines = [
        ";02;LATER;RJ;;1T;avulso;-1;y",
        "1;;BETA;RJ;;1T2025;2025;NaN;x",
    ]
    load(warehouse, tmp_path / "odd", a=[], b=first_file_lines, c=second_file_lines)
    assert_same_rows(
        warehouse.read(COMPANIES_TABLE),
        [(None, "01", "FIRST", None, None), ("1", None, "ALFA", "SP", None)],
    )
    assert_same_rows(
        warehouse.read(FACTS_TABLE),
        [
            (None, None, None, None, None),
            (None, "1T", None, -1, "y"),
            *(("1", "1T2025", 2025, amount, "x") for amount in (5, 5, None)),
        ],
    )
    load(warehouse, tmp_path / "empty", a=[])
    assert (
        warehouse.read(COMPANIES_TABLE).isEmpty()
        and warehouse.read(FACTS_TABLE).isEmpty()
    )


# Deliberately malformed records.
@pytest.mark.parametrize(
    "damaged", ["2;;B;RJ;;1T2025;2025;1,5;x", "2;;B;RJ;", f"{CLAIM_LINE};more"]
)
def test_malformed_input_leaves_both_tables_unchanged(
    warehouse, tmp_path, configure, any_file_size, damaged
):
    # With AQE disabled, an overwrite truncates the target table before reading any input.
    configure({"spark.sql.adaptive.enabled": "false"})
    load(warehouse, tmp_path / "old", a=[CLAIM_LINE])
    with pytest.raises(Exception, match="Unreadable VALOR_DESPESA|MALFORMED_RECORD"):
        load(warehouse, tmp_path / "new", a=["2;;B;RJ;;1T2025;2025;1;x", damaged])
    assert warehouse.read(COMPANIES_TABLE).collect() == [
        ("1", None, "ALFA", "SP", None)
    ]
    assert warehouse.read(FACTS_TABLE).collect() == [("1", "1T2025", 2025, 5, "x")]
