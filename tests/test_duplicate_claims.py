"""Tests for duplicate detection on synthetic claims, including its shuffle volume."""

from datetime import datetime, timedelta

import pytest

from claimbook.operators.ledger import extract_claims
from claimbook.operators.quality import duplicate_claims
from tests.support import (
    LANDED_AT,
    assert_same_rows,
    get_last_plan,
    make_ledger_df,
    collect_stage_metrics,
)

JULY = datetime(2025, 7, 1)


def make_claims_df(spark, rows):
    fields = (
        "reg_ans",
        "landed_at",
        "cd_conta_contabil",
        "vl_saldo_final",
        "descricao",
        "folder",
    )
    return extract_claims(
        make_ledger_df(spark, [dict(zip(fields, r, strict=False)) for r in rows])
    )


def count_shuffled_rows(spark, claims_df):
    stages = collect_stage_metrics(spark, lambda: duplicate_claims(claims_df).collect())
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_each_claim_is_shuffled_once(spark, as_at_scale):
    rows = [("1", LANDED_AT, "41", str(amount)) for amount in range(200)]
    assert count_shuffled_rows(spark, make_claims_df(spark, rows)) == len(rows)


def test_duplicates_are_partially_aggregated_before_shuffle(spark, as_at_scale):
    claims_df = make_claims_df(
        spark, [("1", LANDED_AT + timedelta(n % 50), "41", "2") for n in range(900)]
    )
    assert count_shuffled_rows(spark, claims_df) <= claims_df.rdd.getNumPartitions()
    assert duplicate_claims(claims_df).collect() == [
        (1, "1", "1T2025", 900, 50, 1798.0)
    ]


def test_uses_sort_aggregate_and_preserves_session_config(spark):
    config_key = "spark.sql.execution.useObjectHashAggregateExec"
    duplicate_claims(make_claims_df(spark, [("1", LANDED_AT)]))
    assert "SortAggregate" in get_last_plan(
        spark
    ) and "HashAggregate" not in get_last_plan(spark)
    assert spark.conf.get(config_key) == "true"


@pytest.mark.parametrize(
    ("times", "n_deliveries"),
    [
        ([None, None], 1),
        ([None, JULY, None], 2),
        ([LANDED_AT, None, JULY, LANDED_AT], 3),
    ],
)
def test_null_timestamps_count_as_one_delivery(spark, times, n_deliveries):
    duplicates_df = duplicate_claims(
        make_claims_df(spark, [("1", time, "41", "3") for time in times])
    )
    assert duplicates_df.collect() == [
        (1, "1", "1T2025", len(times), n_deliveries, 3 * (len(times) - 1))
    ]


def test_matching_is_null_safe_and_counts_duplicate_row_ids(spark, as_at_scale):
    rows = [
        (None, LANDED_AT, None, None, "Eventos", None),
        ("N/A", JULY, "", "unreadable", " Eventos", "2025"),
        ("000", LANDED_AT, None, None, "Eventos", None),
        ("1", LANDED_AT, "41", "-1,5"),
        ("1", LANDED_AT, "41 ", "-1,5"),
        ("1", LANDED_AT, "41", "-1,5", None),
    ]
    claims_df = make_claims_df(spark, rows)
    assert duplicate_claims(claims_df).collect() == [(1, None, "N/A", 2, 2, 0.0)]
    assert_same_rows(
        duplicate_claims(claims_df.union(claims_df)),
        [
            (1, None, "N/A", 4, 2, 0.0),
            (3, "", "N/A", 2, 1, 0.0),
            (4, "1", "1T2025", 2, 1, -1.5),
            (5, "1", "1T2025", 2, 1, -1.5),
        ],
    )
    assert duplicate_claims(make_claims_df(spark, [])).collect() == []
