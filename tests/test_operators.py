import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from claimbook import schemas
from claimbook.operators import components, joins, names, ordering, reports
from claimbook.operators.joins import (
    LookupTable,
    compute_group_totals,
    join_groups,
    lookup,
)
from claimbook.operators.reports import ReportOptions
from claimbook.plans import market, registry
from claimbook.plans import reports as report_plans
from tests import plain
from tests.support import assert_same_rows, make_df, get_plan

TOTALS_SCHEMA = "reg_ans string, trimestre string, total decimal(34,6), n_rows bigint"


def make_totals_df(spark, rows):
    return make_df(spark, TOTALS_SCHEMA, [(*row, 1) for row in rows])


def make_companies_df(spark, keys, company_names):
    rows = [
        {"reg_ans": key, "razao_social": name}
        for key, name in zip(keys, company_names, strict=True)
    ]
    return make_df(spark, schemas.COMPANIES_SCHEMA, rows)


@pytest.fixture
def skewed(spark):
    """Return facts with one hot key in half the rows, and a lookup table missing some keys."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 5 > 0, col("id"))
    return spark.range(600, numPartitions=10).select(key.alias("key")), spark.range(
        300
    ).toDF("key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(skewed, as_at_scale, how):
    facts_df = skewed[0]
    lookup_df = skewed[1].withColumn("double", col("key") * 2)
    assert_same_rows(
        lookup(facts_df, lookup_df, ["key"], how), facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("limit", "method"), [(10_000, "ShuffledHashJoin"), (10, "SortMergeJoin")]
)
def test_unique_lookup_uses_hash_join_only_for_small_partitions(
    skewed, as_at_scale, capsys, monkeypatch, limit, method
):
    monkeypatch.setattr(joins, "_HASHED_BYTES_PER_PARTITION", limit)
    facts_df = skewed[0]
    lookup_df = skewed[1].withColumn("double", col("key") * 2)
    joined_df = LookupTable(lookup_df, ["key"], unique=True).attach_to(facts_df, "left")
    assert method in get_plan(joined_df, capsys)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", "left"))


def test_salted_lookup_spreads_hot_key_across_partitions(skewed, as_at_scale):
    joined_rows = lookup(*skewed, ["key"]).select("key", spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for key, partition_id in joined_rows if key == 0
    )
    assert rows_per_partition.total() == 300 and max(rows_per_partition.values()) <= 150


@pytest.mark.parametrize("with_totals", [False, True])
def test_hot_key_is_split_from_single_input_partition(spark, as_at_scale, with_totals):
    facts_df = spark.range(3000, numPartitions=1).withColumn("key", lit(0))
    totals_df = compute_group_totals(facts_df, ["key"], F.max("id").alias("last"))
    joined_df = (join_groups if with_totals else lookup)(facts_df, totals_df, ["key"])
    rows_per_partition = Counter(
        joined_df.select("n_rows", "last", spark_partition_id()).collect()
    )
    assert {row[:2] for row in rows_per_partition} == {(3000, 2999)}
    assert (
        rows_per_partition.total() == 3000 and max(rows_per_partition.values()) <= 1500
    )


def test_small_lookup_is_broadcast_without_shuffling_facts(skewed, capsys, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    plan = get_plan(lookup(*skewed, ["key"]), capsys)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_running_sums_span_range_partitions_and_reset_per_group(spark, as_at_scale):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + ["a", "z", None]), n, rng.randint(-9, 9))
        for n in range(300)
    ]
    df = make_df(spark, "name string, n int, amount int", rng.sample(rows, len(rows)))
    sums_df = ordering.with_running_sums(df, [desc("n")], ["name"], spent=col("amount"))
    result = sums_df.select("name", "n", "spent.*", spark_partition_id()).collect()

    def sum_amounts(name, min_n):
        return sum(
            amount for row_name, n, amount in rows if row_name == name and n >= min_n
        )

    expected = [
        (name, n, sum_amounts(name, n), sum_amounts(name, 0)) for name, n, _ in rows
    ]
    assert_same_rows([row[:-1] for row in result], expected)
    assert len({row[-1] for row in result if row.name == "hot"}) > 1


def test_growth_ranking_determines_ties_after_rounding(spark):
    start_end_totals = {
        "10": (100_000, 150_001),
        "9": (100_000, 150_004),
        "8": (2000, 1000),
        "at the threshold": (1000, 9000),
        "no end": (5000, None),
        None: (2000, 9000),
    }
    rows = [
        (key, quarter, total)
        for key, totals in start_end_totals.items()
        for quarter, total in zip(("1T2025", "3T2025"), totals, strict=True)
        if total
    ]
    totals_df = make_totals_df(spark, rows)
    companies_df = make_companies_df(spark, ["9"], ["N"])
    ranked_df = reports.top_growth(totals_df, companies_df).drop(
        "valor_inicial", "valor_final"
    )
    assert ranked_df.collect() == [
        (1, "10", None, 50.0),
        (2, "9", "N", 50.0),
        (3, "8", None, -50.0),
    ]
    reversed_options = ReportOptions(
        start="3T2025", end="1T2025", min_base=10, n_rows=1
    )
    (top_row,) = reports.top_growth(totals_df, companies_df, reversed_options).collect()
    assert top_row == (1, "8", None, 1000.0, 2000.0, 100.0)


def test_total_equal_to_mean_is_not_above_market(spark):
    amounts = {None: "0.3", "1": "0.2", "2": "0.1"}
    rows = [
        (key, quarter, total)
        for key, total in amounts.items()
        for quarter in ("1T", "3T", None)
    ]
    above_market_df = reports.consistent_companies(make_totals_df(spark, rows))
    assert_same_rows(above_market_df, [(None, 2, 2, 0.2)])
    assert reports.consistent_count(make_totals_df(spark, [])).collect() == [(0,)]


def test_reports_prune_columns_and_avoid_python_udfs(spark, data_dir, capsys):
    plan = get_plan(report_plans.top_growth(spark, data_dir), capsys)
    assert (
        "struct<folder:string,reg_ans:string,descricao:string,vl_saldo_final:string>"
        in plan
    )
    assert plan.count("ledger_rows.parquet") == 1
    assert (
        "partial_sum" in plan
        and "TakeOrderedAndProject" in plan
        and "Python" not in plan
    )


def test_state_leaders_applies_window_limit_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 5, Partial" in get_plan(
        market.state_leaders(spark, data_dir), capsys
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 164), 64)
    edges = [*itertools.pairwise(chain), *((50, leaf) for leaf in range(10, 90))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    nodes_by_root = {100: range(101, 164), 10: range(11, 90), 1: (2, 3)}
    assert_same_rows(
        components.connected_components(make_df(spark, "node int, parent int", edges)),
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )


@pytest.mark.parametrize(("threshold", "bucket_size"), [(0.8, 2), (0.5, 10)])
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, monkeypatch, threshold, bucket_size
):
    monkeypatch.setattr(names, "_COMPANIES_PER_TILE", 4)
    rng = random.Random(0)
    company_names = [
        "".join(rng.choices("ABC", k=rng.randint(2, 30))) for _ in range(250)
    ]
    company_names += [
        "ABAB",
        "BABA",
        "AAA",
        "AAAA",
        *["ABCABCCBA"] * 15,
        *["ABCABCCBAA"] * 9,
    ]
    keys = [str(i) for i in range(len(company_names))]
    trigrams = [
        {name[i : i + 3] for i in range(len(name) - 2)} for name in company_names
    ]
    expected = [
        (*sorted((key_a, key_b)), len(a & b) / len(a | b))
        for (key_a, a), (key_b, b) in itertools.combinations(
            zip(keys, trigrams, strict=True), 2
        )
        if a and b and len(a & b) / len(a | b) >= threshold
    ]
    companies_df = make_companies_df(spark, keys, company_names)
    assert_same_rows(
        names.find_similar_company_names(companies_df, threshold, bucket_size), expected
    )


def test_repair_company_names(spark, data_dir, tables):
    def repair_mojibake(name, n_repairs=0):
        try:
            decoded = name.encode("latin-1").decode()
        except UnicodeError:
            return name, n_repairs
        return (
            (name, n_repairs)
            if decoded == name
            else repair_mojibake(decoded, n_repairs + 1)
        )

    counts = Counter(
        plain.value(row["razao_social"]) for row in tables["staged_claims"]
    )
    expected = [
        (name, *repair_mojibake(name), n_rows)
        for name, n_rows in counts.items()
        if name
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(registry.repair_company_names(spark, data_dir), expected)
