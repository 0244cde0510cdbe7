import re
import shlex
import uuid

import pytest

from claimbook import cli
from claimbook.jobs.claim_store import ClaimStore
from claimbook.operators.star import select_consolidated_columns
from claimbook.sinks.handover import csv_export
from tests import small_market
from tests.support import assert_same_rows, make_ledger_df, make_staged_df, write_tree


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        cli.main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


def test_runs_pipeline_stages_individually(run, tmp_path):
    raw_zone, registry = small_market.write_inputs(tmp_path)
    handover_args = (
        f"--consolidated {tmp_path}/out/consolidated --summary {tmp_path}/summary"
    )

    def make_new_database_args():
        return f"--database test_{uuid.uuid4().hex} --location {tmp_path}/warehouse"

    run(
        f"consolidate --raw-zone {raw_zone} --registry {registry} --output {tmp_path}/out"
    )
    output = run(f"summarize {handover_args}")
    assert "1914.85" in output and "|bad_check_digit|3 " in output
    assert (tmp_path / "summary_validation_report/_SUCCESS").exists()
    assert "30750.0" in run(
        f"load-warehouse {handover_args} {make_new_database_args()}"
    )
    assert "R$ 12,500.00" in run(f"report top_states {make_new_database_args()}")
    growth_report = run(
        f"report top_growth {make_new_database_args()} --end 2T2025 --min-base 10 --rows 2"
    )
    assert (
        "|50.0" in growth_report
        and "|-100.0" in growth_report
        and "BETA" not in growth_report
    )


def test_run_all_and_validate_handover_print_validation_report(run, tmp_path):
    raw_zone, registry = small_market.write_inputs(tmp_path)
    input_args = f"--raw-zone {raw_zone} --registry {registry} --database test_{uuid.uuid4().hex}"
    output = run(f"run-all {input_args} --output {tmp_path}/out")
    assert "|bad_check_digit|3 " in output and "top_growth" in output
    output = run(
        f"validate-handover --consolidated {tmp_path}/out/consolidated --output {tmp_path}/v"
    )
    assert "|bad_check_digit|3 " in output and "GAMA" in output and "ALFA" not in output


def test_summarize_ranks_top_five_by_unrounded_total(run, spark, tmp_path):
    rows = [
        {"razao_social": f"NAME{n}", "valor_despesa": f"1.000{n}"} for n in range(6)
    ]
    csv_export(
        select_consolidated_columns(make_staged_df(spark, rows)), f"{tmp_path}/in"
    )
    output = run(f"summarize --consolidated {tmp_path}/in --summary {tmp_path}/out")
    assert re.findall(r"NAME(\d)", output) == [*"54321"]


def test_retry_failed_extracts_redownloaded_archive(run, spark, tmp_path):
    raw_zone, _ = small_market.write_inputs(tmp_path)
    run(f"extract --raw-zone {raw_zone} --store {tmp_path}/store")
    write_tree(
        raw_zone, {"2025_4T2025/a.zip": small_market.ARCHIVES["2025_3T2025/a.zip"]}
    )
    run(f"extract --raw-zone {raw_zone} --store {tmp_path}/store --retry-failed")
    claims = ClaimStore(spark, f"{tmp_path}/store").claims()
    assert_same_rows(claims.groupBy("loaded_in").count(), [(1, 14), (2, 4)])


def test_stream_is_enriched_from_loaded_registry(run, spark, tmp_path):
    _, registry = small_market.write_inputs(tmp_path)
    input_batch = make_ledger_df(
        spark, [{"reg_ans": "0303", "vl_saldo_final": "1.234,5"}]
    )
    input_batch.write.parquet(f"{tmp_path}/in")
    run(f"load-registry --registry {registry} --output {tmp_path}/registry")
    path_args = (
        f"--input {tmp_path}/in --folder {tmp_path}/job --companies {tmp_path}/registry"
    )
    assert "|RJ |1234.5" in run(f"stream states {path_args}")


def test_discover_respects_year_and_archive_limits(run, spark, data_dir, tmp_path):
    input_args = (
        f"--pages {data_dir}/listing_pages.parquet --landed {tmp_path}/nothing-yet"
    )
    run(f"discover {input_args} --output {tmp_path}/plan --years 1 --archives 2")
    archive_counts = (
        spark.read.parquet(f"{tmp_path}/plan/archives")
        .groupBy("root_url", "ano")
        .count()
    )
    roots = [row.root_url for row in archive_counts.filter("count <= 2").collect()]
    assert len(roots) == len(set(roots)) == archive_counts.count() > 0
    assert spark.read.parquet(f"{tmp_path}/plan/registry_fetch_list").count() > 0


def test_named_query_writes_parquet_output(run, spark, data_dir, tmp_path):
    run(f"query top_states --tables {data_dir} --rows 2 --output {tmp_path}")
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("place"), [(1,), (2,)])


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="Hand-over not found"):
        run(f"summarize --consolidated {tmp_path}/absent --summary {tmp_path}/summary")
