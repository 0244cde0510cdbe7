"""Tests for subtotal accounts, using synthetic filings below and above the per-task row limit."""

import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from claimbook.operators import accounts, filings
from claimbook.operators.ledger import clean_ledger
from tests.support import LANDED_AT, assert_same_rows, make_ledger_df, get_plan

JULY = datetime(2025, 7, 1)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setitem(vars(filings), "_ROWS_PER_TASK", 40)


def make_clean_ledger_df(spark, rows):
    columns = (
        "reg_ans",
        "landed_at",
        "cd_conta_contabil",
        "vl_saldo_final",
        "descricao",
    )
    return clean_ledger(
        make_ledger_df(spark, [dict(zip(columns, row, strict=False)) for row in rows])
    )


def count_accounts_per_partition(ledger):
    totals = filings.compute_account_totals(ledger, col("valor_despesa"))
    return Counter(
        row.task for row in totals.withColumn("task", spark_partition_id()).collect()
    )


@pytest.mark.parametrize("n_filings", [100, 400])
def test_partition_size_stays_bounded_as_filing_count_grows(
    spark, small_tasks, n_filings
):
    rows = [
        (f"1{key}", LANDED_AT, code, "1")
        for key in range(n_filings)
        for code in ("41", "411")
    ]
    partition_sizes = count_accounts_per_partition(make_clean_ledger_df(spark, rows))
    assert partition_sizes.total() == len(rows) and max(partition_sizes.values()) <= 80


def test_detects_subtotals_in_small_and_large_filings(spark, small_tasks):
    rng = random.Random(0)
    filing_sizes = {
        ("1", LANDED_AT): 300,
        ("1", JULY): 40,
        ("2", None): 41,
        ("3", None): 25,
        ("4", JULY): 1,
    }
    codes_by_filing = {
        filing: [
            "".join(rng.choices("14.é𝟜", k=rng.randint(0, 4))) for _ in range(size)
        ]
        for filing, size in filing_sizes.items()
    }
    rows = [
        (*filing, code, "2")
        for filing, codes in codes_by_filing.items()
        for code in codes
    ]

    def is_leaf(code, codes):
        return not any(
            code and other != code and other.startswith(code) for other in codes
        )

    expected = [
        (key, "1T2025", landed_at, code, 2 * n_rows, n_rows, is_leaf(code, codes))
        for (key, landed_at), codes in codes_by_filing.items()
        for code, n_rows in Counter(codes).items()
    ]
    totals = filings.compute_account_totals(
        make_clean_ledger_df(spark, rows), col("valor_despesa")
    )
    assert_same_rows(totals, expected)


def test_loss_ratios_use_latest_filing_regardless_of_size(spark, small_tasks):
    amounts = {"31": "9", "311": "10", "41": "8", "46": "7", "4611": "1"}
    repeats = {
        ("1", LANDED_AT): 20,
        ("1", JULY): 1,
        ("2", LANDED_AT): 1,
        ("2", JULY): 20,
    }
    rows = [
        (*filing, *entry)
        for filing, n in repeats.items()
        for entry in [*amounts.items()] * n
    ]
    assert_same_rows(
        accounts.loss_ratios(make_clean_ledger_df(spark, rows)),
        [
            ("1", "1T2025", 10.0, 8.0, 1.0, 0.8, 0.9, 0.8),
            ("2", "1T2025", 200.0, 160.0, 20.0, 0.8, 0.9, 0.8),
        ],
    )
    assert accounts.loss_ratios(make_clean_ledger_df(spark, [])).collect() == []


def test_leaf_totals_do_not_explode_prefixes_for_small_filings(spark, capsys):
    rows = [
        ("1", LANDED_AT, "41", "5"),
        ("1", LANDED_AT, "41101", "3"),
        ("1", JULY, "41", "2"),
    ]
    totals = filings.leaf_account_totals(make_clean_ledger_df(spark, rows))
    assert "Generate" not in get_plan(totals, capsys)
    assert totals.collect() == [("1", "1T2025", 10.0, 5.0, 1)]


def test_leaf_totals_combine_multi_partition_and_small_filings(
    spark, small_tasks, as_at_scale
):
    large_filing = [
        ("1", LANDED_AT, code, "1")
        for code in ("4", "4", None, *map(str, range(4000, 4400)))
    ]
    small_filing = [
        ("1", JULY, "4", "7"),
        ("1", JULY, "40", "9", "Receita"),
        ("1", JULY, "5", "2"),
    ]
    ledger = make_clean_ledger_df(spark, large_filing + small_filing)
    assert max(count_accounts_per_partition(ledger).values()) <= 150
    assert filings.leaf_account_totals(ledger).collect() == [
        ("1", "1T2025", 412.0, 403.0, 3)
    ]
