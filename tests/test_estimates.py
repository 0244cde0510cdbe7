"""Tests that approximate aggregations and samples stay within their error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from math import ceil, sqrt
from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from claimbook.operators import estimates
from claimbook.operators.joins import BROADCAST_BYTES_SETTING
from claimbook.plans import inputs, market
from claimbook.plans.quality import EXPENSES_BY_DESCRIPTION_SQL
from tests import plain
from tests.support import assert_same_rows, get_plan, make_staged_df


def group_values(tables, keys, column):
    groups = defaultdict(list)
    for row in tables["staged_claims"]:
        if row[column] is not None:
            groups[tuple(plain.value(row[key]) for key in keys)].append(row[column])
    return {group: sorted(values) for group, values in groups.items()}


def test_approx_company_counts_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir, tables
):
    companies = defaultdict(set)
    for (state, year), keys in group_values(tables, ("uf", "ano"), "reg_ans").items():
        if state not in (None, "ND") and year is not None:
            for group in ((state, year), (state, None), (None, year), (None, None)):
                companies[group].update(filter(plain.value, keys))
    result = market.approx_state_companies(spark, data_dir).collect()
    assert {(row.uf, row.ano) for row in result} == companies.keys()
    for state, year, estimate in result:
        assert estimate == pytest.approx(len(companies[state, year]), rel=0.05, abs=2)


def test_high_cardinality_sketches_are_bounded_and_ignore_duplicates_and_order(spark):
    claims_df = spark.range(400_000).selectExpr(
        "string(id % 200001) reg_ans", "'SP' uf", "id % 2 ano"
    )
    sketches_df = estimates.build_company_sketches(claims_df)
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] <= 128 * 1024
    grand_total = (
        estimates.estimate_distinct_companies(sketches_df)
        .filter("uf IS NULL AND ano IS NULL")
        .first()
    )
    assert grand_total.n_companies == pytest.approx(200_001, rel=0.05)
    dup_sketches_df = estimates.build_company_sketches(
        claims_df.union(claims_df).repartition(7)
    )
    assert_same_rows(
        estimates.estimate_distinct_companies(dup_sketches_df),
        estimates.estimate_distinct_companies(sketches_df),
    )


def test_quantiles_are_input_values_within_rank_error(spark, data_dir, tables):
    groups = group_values(tables, ("modalidade", "trimestre"), "valor_despesa")
    result = market.approx_expense_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        amounts = groups[row[:2]]
        tolerance = 0.002 * row.n_rows + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_rows
                <= max_rank + tolerance
            )


def test_quantiles_preserve_precision_of_large_decimals(spark):
    large = Decimal("123456789012345678.123456")
    small = Decimal("0.1")
    claims_df = make_staged_df(
        spark, [{"valor_despesa": amount} for amount in (small, small, large)]
    )
    assert estimates.estimate_expense_quantiles(claims_df).collect() == [
        (None, "1T2022", 3, small, large, large)
    ]


def test_frequent_descriptions(spark, data_dir, duck):
    exact_counts = {
        row[0]: row[2] for row in duck.sql(EXPENSES_BY_DESCRIPTION_SQL).fetchall()
    }
    del exact_counts[None]
    n_total = sum(exact_counts.values())
    result = market.frequent_descriptions(spark, data_dir).collect()
    assert {text for text, n in exact_counts.items() if n >= 0.005 * n_total} <= {
        row.wording for row in result
    }
    for description, n_rows, is_claim in result:
        assert (
            exact_counts[description] >= 0.004 * n_total
            and abs(n_rows - exact_counts[description]) <= 0.001 * n_total
        )
        assert is_claim == plain.is_claim(description)


def test_frequent_descriptions_when_cardinality_exceeds_sketch_capacity(spark):
    description_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    ledger_df = spark.range(200_000, numPartitions=4).selectExpr(
        f"{description_expr} AS descricao"
    )
    ((description, n_rows, _),) = estimates.find_frequent_descriptions(
        ledger_df
    ).collect()
    assert description == "IN" and n_rows == pytest.approx(1000, abs=200)


def test_sketches_are_merged_in_two_levels(spark, as_at_scale, capsys):
    ledger_df = spark.range(2, numPartitions=4).selectExpr("'a' AS descricao")
    result_df = estimates.find_frequent_descriptions(ledger_df)
    plan = get_plan(result_df, capsys)
    assert plan.count(") Exchange") == 2 and "partial_approx_top_k_combine" in plan
    assert result_df.collect() == [("A", 2, False)]
    assert (
        estimates.find_frequent_descriptions(ledger_df.filter("id < 0")).collect() == []
    )


def test_audit_sample_prefilters_rows_before_shuffle(
    spark, data_dir, configure, capsys
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "1", BROADCAST_BYTES_SETTING: "200000"}
    )
    tree, _, details = get_plan(market.audit_sample(spark, data_dir), capsys).partition(
        "\n\n"
    )
    assert " Exchange" not in tree[tree.index("BroadcastHashJoin") :]
    assert re.search(r"Join condition: \(lot#\w+ <= last_lot#", details)


def test_audit_sample_has_exact_stratum_sizes_and_no_bias(spark, data_dir, tables):
    strata = group_values(tables, ("uf", "trimestre"), "line_no")
    sample = market.audit_sample(spark, data_dir).collect()
    sizes = Counter((row.uf, row.trimestre) for row in sample)
    assert sizes == {
        stratum: ceil(len(line_numbers) / 100)
        for stratum, line_numbers in strata.items()
    }
    assert sum(row.weight for row in sample) == pytest.approx(
        len(tables["staged_claims"])
    )
    relative_ranks = [
        (line_numbers.index(row.line_no) + 0.5) / len(line_numbers)
        for row in sample
        for line_numbers in [strata[row.uf, row.trimestre]]
    ]
    assert mean(relative_ranks) == pytest.approx(0.5, abs=2 / sqrt(len(sample)))


def test_audit_sample_selects_lowest_hashes_regardless_of_partitioning(
    spark, data_dir, as_at_scale
):
    claims_df = inputs.read_staged(spark, data_dir)
    expected_df = claims_df.selectExpr(
        "line_no",
        "row_number() OVER (PARTITION BY uf, trimestre ORDER BY xxhash64(line_no, 7) >>> 1)"
        " <= ceil(count(*) OVER (PARTITION BY uf, trimestre) / 10) AS wins",
    ).filter("wins")
    sample_df = estimates.draw_audit_sample(claims_df.repartition(7), one_in=10, seed=7)
    assert_same_rows(sample_df.select("line_no"), expected_df.select("line_no"))
