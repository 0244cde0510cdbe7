"""Test that streaming jobs restarted mid-run produce the same output as an uninterrupted run."""

import os
import time
from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimbook import schemas
from claimbook.sinks.versioned import VersionedTable
from claimbook.streaming import claims, totals
from claimbook.streaming.sources import replay_table, read_table_stream
from tests import plain, small_market
from tests.support import assert_same_rows, make_df, make_ledger_df, write_tree

STOP_MESSAGE = "stopped by the test"
ON_TIME = datetime(2025, 6, 29, 23, 59)
OVERDUE = datetime(2025, 6, 30)

# The refiling arrives first, the original filing spans two batches, and one claim is duplicated.
BATCHES = [
    [{"row_id": 1, "reg_ans": "01", "vl_saldo_final": "10,0", "landed_at": OVERDUE}],
    [
        {"row_id": 2, "reg_ans": "1", "vl_saldo_final": "3", "landed_at": ON_TIME},
        {"row_id": 3, "reg_ans": None, "vl_saldo_final": "5", "landed_at": OVERDUE},
    ],
    [
        {"row_id": 4, "reg_ans": " 1", "vl_saldo_final": "3.00", "landed_at": ON_TIME},
        {"row_id": 5, "reg_ans": "1", "descricao": "Receita", "landed_at": ON_TIME},
    ],
]
COMPANY = ("1", "2", "ALFA", "SP", None)
EXPECTED = {
    claims.distinct_claims: [
        (key, "1T2025", None, "Eventos", amount)
        for key, amount in (("1", 10), ("1", 3), (None, 5))
    ],
    totals.quarter_totals: [
        ("1", "1T2025", 16.0, 3, OVERDUE),
        (None, "1T2025", 5.0, 1, OVERDUE),
    ],
    totals.daily_intake: [
        (date(2025, 6, 29), 3, 2, 6.0, 0),
        (date(2025, 6, 30), 2, 2, 15.0, 2),
    ],
    totals.refilings: [("1", "1T2025", 2, 10.0, 6.0, 4.0)],
}


def stop_and_resume(build_job):
    """Fail the second batch between table write and checkpoint commit, then resume the job."""
    original_write = VersionedTable.write

    def write_then_fail(table, rows, version):
        original_write(table, rows, version)
        if version == 1:
            raise RuntimeError(STOP_MESSAGE)

    write_patch = mock.patch.object(VersionedTable, "write", write_then_fail)
    with write_patch, pytest.raises(StreamingQueryException, match=STOP_MESSAGE):
        build_job().catch_up()
    job = build_job()
    job.catch_up()
    return job


def backdate(path):
    os.utime(path, (time.time() - 400 * 24 * 3600,) * 2)


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("arrivals"))
    for batch in BATCHES:
        make_ledger_df(spark, batch).coalesce(1).write.parquet(input_dir, mode="append")
    return read_table_stream(spark, input_dir, "ledger_rows", files_per_batch=1)


@pytest.mark.parametrize("build", EXPECTED, ids=lambda build: build.__name__)
def test_stateful_jobs_resume_from_checkpoint(build, ledger, tmp_path):
    assert_same_rows(
        stop_and_resume(lambda: build(ledger, str(tmp_path))).table(), EXPECTED[build]
    )


def test_state_report_resumes_and_counts_distinct_companies(spark, ledger, tmp_path):
    companies_df = make_df(spark, schemas.COMPANIES_SCHEMA, [COMPANY])
    job = stop_and_resume(
        lambda: totals.state_report(ledger, companies_df, str(tmp_path))
    )
    assert_same_rows(job.table(), [("SP", 16.0, 1, 16 / 3, 16.0)])


def test_consolidation_resumes_and_reports_coverage_per_batch(spark, ledger, tmp_path):
    companies_df = make_df(spark, schemas.COMPANIES_SCHEMA, [COMPANY])
    job = stop_and_resume(
        lambda: claims.consolidated_claims(ledger, companies_df, str(tmp_path))
    )
    states_df = job.table().select("row_id", "uf")
    assert_same_rows(states_df, [(1, "SP"), (2, "SP"), (3, "ND"), (4, "SP")])
    coverage_df = job.table("coverage").select("batch_id", "unmatched", "total")
    assert_same_rows(coverage_df, [(0, 0, 1), (1, 1, 2), (2, 0, 1)])


def test_late_registry_record_does_not_overwrite_newer_record(spark, tmp_path):
    for record in (
        (1, "1", "1", "A", "SP", "X"),
        (9, "01", "N/A", "B", "RJ", "X"),
        (5, "1", "3", "C", "MG", "Y"),
    ):
        df = make_df(spark, schemas.INPUT_SCHEMAS["registry_rows"], [record])
        df.write.parquet(f"{tmp_path}/lines", mode="append")
    stream_df = read_table_stream(
        spark, f"{tmp_path}/lines", "registry_rows", files_per_batch=1
    )
    job = stop_and_resume(
        lambda: totals.build_current_companies_job(stream_df, f"{tmp_path}/job")
    )
    assert job.table().collect() == [("1", None, "B", "RJ", "X", 9)]


def test_new_archives_are_ingested_exactly_once(spark, tmp_path):
    raw_zone, _ = small_market.write_inputs(tmp_path)
    job = stop_and_resume(
        lambda: claims.build_archive_claims_job(spark, raw_zone, f"{tmp_path}/job", 2)
    )
    paths = ["2025_1T2025/second.ZIP", "_2T2025/a.zip", "x/_a.zip", "x/.a.zip"]
    new_archives = dict.fromkeys(paths, small_market.ARCHIVES["2025_1T2025/a.zip"])
    write_tree(raw_zone, new_archives)
    backdate(f"{raw_zone}/{paths[0]}")
    job.catch_up()
    assert_same_rows(job.catch_up(), plain.claims(small_market.ARCHIVES | new_archives))
    assert_same_rows(
        job.table("problems").drop("error"),
        [
            ("2025_3T2025/a.zip", "fields.csv", "missing_column"),
            ("2025_4T2025/a.zip", None, "bad_archive"),
        ],
    )


def test_running_job_discovers_new_archives(spark, tmp_path):
    raw_zone, _ = small_market.write_inputs(tmp_path)
    job = claims.build_archive_claims_job(spark, raw_zone, f"{tmp_path}/job")
    original_write = VersionedTable.write
    new_archives = {"late/a.zip": small_market.ARCHIVES["2025_1T2025/a.zip"]}

    def write_then_add_archives(table, rows, version):
        original_write(table, rows, version)
        write_tree(raw_zone, new_archives)
        if version == 1:
            raise RuntimeError(STOP_MESSAGE)

    write_patch = mock.patch.object(VersionedTable, "write", write_then_add_archives)
    with write_patch, pytest.raises(StreamingQueryException, match=STOP_MESSAGE):
        job.keep_up(seconds=1)
    assert_same_rows(job.table(), plain.claims(small_market.ARCHIVES | new_archives))


def test_backdated_files_are_counted_once_and_state_store_uses_rocksdb(spark, tmp_path):
    def run_and_collect_totals():
        stream_df = read_table_stream(
            spark, f"{tmp_path}/in", "ledger_rows", files_per_batch=5
        )
        return (
            totals.quarter_totals(stream_df, f"{tmp_path}/job")
            .catch_up()
            .select("total")
            .collect()
        )

    make_ledger_df(spark, BATCHES[0]).write.parquet(f"{tmp_path}/in")
    assert run_and_collect_totals() == [(10.0,)]
    pq.write_table(
        make_ledger_df(spark, BATCHES[2]).toArrow(), tmp_path / "in/late.parquet"
    )
    backdate(tmp_path / "in/late.parquet")
    assert run_and_collect_totals() == run_and_collect_totals() == [(13.0,)]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert "RocksDB" in (tmp_path / "job/checkpoint/offsets/0").read_text()


def test_rejects_existing_tables_without_checkpoint(ledger, tmp_path):
    write_tree(tmp_path, {"claims/table_version=0/_SUCCESS": b""})
    with pytest.raises(FileExistsError, match="checkpoint"):
        claims.distinct_claims(ledger, str(tmp_path))


def test_replay_table_emits_all_rows_in_multiple_batches(spark, data_dir, tables):
    batch_sizes = []
    writer = replay_table(spark, data_dir, "registry_rows").writeStream.trigger(
        availableNow=True
    )
    writer.foreachBatch(
        lambda df, _: batch_sizes.append(df.count())
    ).start().awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(tables["registry_rows"])
