"""Tests that compare fitted models with brute-force solutions or evaluate them on held-out rows."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from claimbook import schemas
from claimbook.models import (
    anomalies,
    claim_classifier,
    company_type,
    forecast,
    market_level,
    segments,
    wordings,
)
from claimbook.operators.ledger import clean_ledger
from claimbook.operators.trends import compute_calendar_totals
from claimbook.plans import inputs, models
from claimbook.sources.tables import read_table
from tests import odd_rows, plain
from tests.support import (
    assert_same_rows,
    make_df,
    make_ledger_df,
    get_shuffled_columns,
    make_staged_df,
)


@pytest.fixture(scope="module")
def totals(duck):
    return duck.sql(f"WITH {inputs.STAGED_TOTALS_CTE} SELECT * FROM totals").fetchall()


def make_calendar_totals_df(spark, rows):
    columns = ("reg_ans", "trimestre", "valor_despesa")
    return compute_calendar_totals(
        make_staged_df(spark, [dict(zip(columns, r, strict=True)) for r in rows])
    )


def test_clipped_market_average(spark, data_dir, totals):
    expected = []
    for quarter in {row[1] for row in totals}:
        iterations = [
            [
                Fraction(total)
                for _, row_quarter, _, total in totals
                if row_quarter == quarter
            ]
        ]
        while len(iterations[-1]) > 1:
            mean, variance = statistics.mean(iterations[-1]), statistics.variance(
                iterations[-1]
            )
            inliers = [
                total for total in iterations[-1] if (total - mean) ** 2 <= 9 * variance
            ]
            if inliers == iterations[-1]:
                break
            iterations.append(inliers)
        raw_stats, clipped_stats = (
            (len(values), float(statistics.mean(values)))
            for values in (iterations[0], iterations[-1])
        )
        expected.append((quarter, *raw_stats, *clipped_stats, len(iterations) - 1))
    assert_same_rows(models.clipped_market_average(spark, data_dir), expected)


def test_market_index_matches_full_least_squares_fit(spark, data_dir, totals):
    eligible_rows = [row for row in totals if row[3] > 1000]
    labels = [
        label
        for _, label in sorted(
            {(quarter, label) for _, label, quarter, _ in eligible_rows}
        )
    ]
    effects = [*labels[1:], *{row[0] for row in eligible_rows}]
    design_matrix = np.array(
        [[effect in row[:2] for effect in effects] for row in eligible_rows], float
    )
    coefficients = np.linalg.lstsq(
        design_matrix, np.log([float(row[3]) for row in eligible_rows])
    )[0]
    counts = Counter(row[1] for row in eligible_rows)
    expected = [
        (label, counts[label], float(100 * np.exp(effect)))
        for label, effect in zip(labels, [0, *coefficients], strict=False)
    ]
    assert_same_rows(models.market_index(spark, data_dir), expected)


def test_market_index_links_quarters_transitively_and_is_null_when_disconnected(spark):
    rows = [("a", "1T2020", 2000), ("a", "3T2020", 4000), ("b", "3T2020", 9000)]
    rows += [("b", "2T2020", 6750), ("c", "4T2020", 5000), ("c", "1T2021", 6000)]
    rows += [("a", "4T2020", 1000)]
    assert (
        market_level.fit_market_index(make_calendar_totals_df(spark, [])).collect()
        == []
    )
    linked_quarters = [("1T2020", 1, 100.0), ("2T2020", 1, 150.0), ("3T2020", 2, 200.0)]
    assert_same_rows(
        market_level.fit_market_index(make_calendar_totals_df(spark, rows)),
        [*linked_quarters, ("4T2020", 1, None), ("1T2021", 1, None)],
    )


def test_forecast_beats_baseline_without_target_leakage(
    spark, data_dir, totals, tmp_path
):
    result_df = models.forecast_expenses(spark, data_dir, output=str(tmp_path))
    actuals = {(key, quarter): float(total) for key, quarter, _, total in totals}
    expected = [
        (key, total, actuals.get((key, "1T2023")))
        for (key, quarter), total in actuals.items()
        if quarter == "1T2022" and (key, "4T2022") in actuals
    ]
    assert_same_rows(result_df.drop("forecast"), expected)
    assert np.isfinite([row.forecast for row in result_df.collect()]).all()
    metrics = spark.read.parquet(f"{tmp_path}/report").first()
    assert metrics.forecast_error < 0.85 * metrics.baseline_error

    history_df = inputs.read_staged_totals(spark, data_dir).filter(
        "trimestre != '1T2023'"
    )
    history_only_forecast_df = forecast.forecast_expenses(history_df, "1T2023")
    assert_same_rows(history_only_forecast_df.drop("actual"), result_df.drop("actual"))


def test_forecast_falls_back_to_baseline_without_training_history(spark):
    history_df = make_calendar_totals_df(
        spark, [("a", "1T2022", 10), ("a", "4T2022", 0), ("b", "4T2022", 5)]
    )
    assert forecast.forecast_expenses(history_df, "1T2023").collect() == [
        ("a", 10.0, None, 10.0)
    ]


def test_forecast_learns_strong_seasonality_from_few_examples(spark):
    rows = [
        (key, f"{quarter}T{year}", size * (5 if quarter == 1 else quarter))
        for size, key in enumerate("abcde", 1)
        for year in (2021, 2022)
        for quarter in (1, 2, 3, 4)
    ]
    result_df = forecast.forecast_expenses(
        make_calendar_totals_df(spark, rows), "1T2023", history_quarters=4
    )
    for row in result_df.collect():
        assert row.forecast == pytest.approx(row.baseline, rel=0.01)


def test_small_dataset_produces_fitted_forecast_and_peer_z_scores(spark, sample_root):
    sample_dir = str(sample_root / "sf0.001")
    assert all(
        row.forecast != row.baseline
        for row in models.forecast_expenses(spark, sample_dir).collect()
    )
    filings = models.anomalous_filings(spark, sample_dir).collect()
    assert all(row.peer_z is not None for row in filings if row.total)


def test_classifier_beats_keyword_baseline_on_held_out_rows(
    spark, data_dir, tables, tmp_path
):
    net_votes = Counter()
    for annotation in tables["claim_labels"]:
        net_votes[annotation["row_id"]] += {True: 1, False: -1, None: 0}[
            annotation["is_claim"]
        ]
    descriptions = {row["row_id"]: row["descricao"] for row in tables["ledger_rows"]}
    result = models.classify_claims(spark, data_dir, str(tmp_path)).collect()
    probabilities = defaultdict(set)
    assert sorted(row.row_id for row in result) == sorted(descriptions)
    for row in result:
        assert row.label == (
            net_votes[row.row_id] > 0 if net_votes[row.row_id] else None
        )
        assert row.held_out == (row.label is not None and row.row_id % 5 == 0)
        assert row.keyword_match == plain.is_claim(descriptions[row.row_id])
        assert 0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        probabilities[descriptions[row.row_id]].add(row.probability)
    assert all(len(values) == 1 for values in probabilities.values())
    held_out = [row for row in result if row.held_out]
    model_accuracy = statistics.mean(row.predicted == row.label for row in held_out)
    keyword_accuracy = statistics.mean(
        row.keyword_match == row.label for row in held_out
    )
    assert model_accuracy > 0.93 > keyword_accuracy
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        [(len(held_out), model_accuracy, keyword_accuracy)],
    )


def test_classifier_converges_and_does_not_shuffle_descriptions(
    spark, data_dir, monkeypatch, capsys
):
    original_fit, losses = LogisticRegression.fit, []

    def fit_and_record_losses(estimator, training_df):
        model = original_fit(estimator, training_df)
        losses.extend(model.summary.objectiveHistory)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_record_losses)
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("ledger_rows", "claim_labels")
    )
    shuffled_columns = get_shuffled_columns(
        claim_classifier.classify_claims(*input_dfs), capsys
    )
    assert not shuffled_columns & {"descricao", "description"}
    assert losses[-1] == pytest.approx(losses[-2], rel=1e-6)


def test_single_class_labels_override_keyword_match(spark):
    ledger_df = make_ledger_df(spark, [{"descricao": "Eventos"}] * 3)
    labels_df = make_df(
        spark, schemas.INPUT_SCHEMAS["claim_labels"], [(1, False), (2, False)]
    )
    scored_df = claim_classifier.classify_claims(ledger_df, labels_df).select(
        "probability", "predicted"
    )
    assert_same_rows(scored_df, [(0.25, False)] * 3)


def test_classifier_does_not_train_on_held_out_rows(spark):
    ledger_df = make_ledger_df(
        spark, [{"descricao": "Eventos"}] * 5 + [{"descricao": "Receita"}] * 5
    )
    labels_df = make_df(
        spark, schemas.INPUT_SCHEMAS["claim_labels"], [(5, False), (10, True)]
    )
    scored_df = claim_classifier.classify_claims(ledger_df, labels_df)
    assert all(row.predicted == row.keyword_match for row in scored_df.collect())
    assert claim_classifier.held_out_accuracy(scored_df).first() == (2, 0.0, 0.0)


def test_segments_are_compact_and_ordered_by_company_size(
    spark, data_dir, totals, tmp_path
):
    positive_totals = defaultdict(list)
    for key, _, _, total in (row for row in totals if row[3] > 0):
        positive_totals[key].append(float(total))
    expected = [
        (
            key,
            float(np.log(np.mean(values))),
            float(np.std(values, ddof=1) / np.mean(values)),
        )
        for key, values in positive_totals.items()
        if len(values) >= 4
    ]
    result = models.segment_companies(spark, data_dir, str(tmp_path)).collect()
    segment_sizes = [
        row[:2] for row in spark.read.parquet(f"{tmp_path}/report").collect()
    ]
    assert_same_rows(segment_sizes, Counter(row[3] for row in result).items())
    assert_same_rows([row[:3] for row in result], expected)

    points, assignments = np.array([row[1:3] for row in result]), np.array(
        [row[3] for row in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(assignments) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[assignments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert ((points - centroids[assignments]) ** 2).sum() <= (points**2).sum() / 2
    assert (np.diff(centroids[:, 0]) > 0).all()


@pytest.mark.parametrize("keys", ["", "a", "ab"])
def test_segmentation_handles_few_or_identical_companies(spark, keys):
    rows = [(key, f"{quarter}T2020", 1) for key in keys for quarter in (1, 2, 3, 4)]
    result_df = segments.segment_companies(make_calendar_totals_df(spark, rows))
    assert_same_rows(result_df, [(key, 0.0, 0.0, 0) for key in keys])


def test_company_type_model_beats_majority_class_baseline(spark, sample_root, tmp_path):
    predictions_df = models.infer_company_type(
        spark, str(sample_root / "sf0.1"), str(tmp_path)
    )
    rows = predictions_df.collect()
    class_counts = Counter(
        row.known_type for row in rows if row.known_type and not row.held_out
    )
    assert {row.predicted_type for row in rows} <= class_counts.keys()
    assert all(
        row.held_out == bool(row.known_type and row.reg_ans[-1] in "05") for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    model_accuracy = statistics.mean(
        row.predicted_type == row.known_type for row in held_out
    )
    baseline_accuracy = statistics.mean(
        row.known_type == class_counts.most_common(1)[0][0] for row in held_out
    )
    assert model_accuracy > baseline_accuracy + 0.4
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        [(len(held_out), model_accuracy, baseline_accuracy)],
    )


@pytest.mark.parametrize(
    ("known", "predicted"), [("ND", None), ("Cooperativa", "Cooperativa")]
)
def test_company_type_model_handles_zero_or_one_training_label(spark, known, predicted):
    rows = [{"reg_ans": "1"}, {"reg_ans": "2", "descricao": None}, {"reg_ans": "00"}]
    companies_df = make_df(
        spark, schemas.COMPANIES_SCHEMA, [{"reg_ans": "1", "modalidade": known}]
    )
    result_df = company_type.infer_company_type(
        clean_ledger(make_ledger_df(spark, rows)), companies_df
    )
    assert_same_rows(
        result_df, [("1", predicted, False, predicted), ("2", None, False, predicted)]
    )


def test_rare_account_can_determine_company_type(spark):
    rare_accounts = {"1": "71", "2": "72", "3": "71", "4": "72"}
    rows = [
        {"reg_ans": key, "cd_conta_contabil": code}
        for key in rare_accounts
        for code in ["4"] * 99 + [rare_accounts[key]]
    ]
    labeled_companies = [
        {"reg_ans": "1", "modalidade": "A"},
        {"reg_ans": "2", "modalidade": "B"},
    ]
    companies_df = make_df(spark, schemas.COMPANIES_SCHEMA, labeled_companies)
    result_df = company_type.infer_company_type(
        clean_ledger(make_ledger_df(spark, rows)), companies_df
    )
    assert_same_rows(
        result_df.select("reg_ans", "predicted_type"),
        zip(rare_accounts, "ABAB", strict=True),
    )


def test_injected_anomalies_rank_first_and_market_shift_is_not_flagged(spark):
    # Synthetic filings: steadily growing year-to-date balances, all tripled in the last quarter.
    rng, rows = random.Random(0), []
    anomaly_factors = {("3", 3): 1000, ("7", 2): 0}
    for key in map(str, range(1, 31)):
        size = rng.uniform(1e5, 1e7)
        for quarter in (1, 2, 3, 4):
            balance = size * quarter * (3 if quarter == 4 else 1)
            claim_amount = (
                balance
                * rng.uniform(0.95, 1.05)
                * anomaly_factors.get((key, quarter), 1)
            )
            filing = {"reg_ans": key, "folder": f"2024_{quarter}T2024"}
            rows.append({**filing, "vl_saldo_final": f"{claim_amount:.2f}"})
            if key != "11":
                rows.append(
                    {
                        **filing,
                        "descricao": "Receita",
                        "vl_saldo_final": f"{balance:.2f}",
                    }
                )
    ledger_df = clean_ledger(make_ledger_df(spark, rows))
    companies_df = make_df(spark, schemas.COMPANIES_SCHEMA, [])
    ranked = sorted(anomalies.rank_anomalous_filings(ledger_df, companies_df).collect())
    assert {(row.reg_ans, row.trimestre, row.reason) for row in ranked[:2]} == {
        ("3", "3T2024", "above_own_past"),
        ("7", "2T2024", "below_own_past"),
    }
    assert {row.reg_ans for row in ranked if row.score > 3} == {"3", "7", "11"}
    assert {row.reason for row in ranked if row.reg_ans == "11"} == {"above_peers"}


def test_filings_that_failed_audit_rank_first(spark, sample_root):
    sample_dir = sample_root / "sf0.1"
    audits = (
        spark.read.parquet(f"{sample_dir}/filing_audits.parquet")
        .orderBy("audit_id")
        .collect()
    )
    failed_audit = {
        (
            plain.normalize_key(audit.reg_ans),
            audit.trimestre,
            audit.landed_at,
        ): audit.finding
        != "clean"
        for audit in audits
        if plain.value(audit.finding)
    }
    ranked = sorted(models.anomalous_filings(spark, str(sample_dir)).collect())
    outcomes = [failed_audit[row[1:4]] for row in ranked if row[1:4] in failed_audit]
    assert statistics.mean(outcomes[: sum(outcomes)]) > 2 / 3


def test_every_filing_is_ranked_once(spark, data_dir, tables):
    filings = {
        (
            plain.normalize_key(row["reg_ans"]),
            plain.parse_period(row["folder"])[0],
            row["landed_at"],
        )
        for row in tables["ledger_rows"]
    }
    ranked = sorted(models.anomalous_filings(spark, data_dir).collect())
    assert_same_rows(
        [row[1:4] for row in ranked], [f for f in filings if f[0] and f[1] != "N/A"]
    )
    assert [row.place for row in ranked] == [*range(1, len(ranked) + 1)]
    assert (np.diff([row.score for row in ranked]) <= 0).all()


def test_description_variants_map_to_same_category(spark):
    # Synthetic descriptions with deliberate typos and mojibake.
    network = "EVENTOS AVISADOS PELA REDE"
    refunds = "SINISTROS PAGOS POR REEMBOLSO"
    canonical = {
        "Eventos avisados pela rede - próteses": f"{network} - PROTESES",
        "Sinistros pagos por reembolso - exames": f"{refunds} - EXAMES",
    }
    variants = {
        "EVT. AVISADOS PELA REDE - exmes": f"{network} - EXAMES",
        "Eventos avisadospela rede -prÃ³teses; ver nota": f"{network} - PROTESES",
        "sin. pagos  por reembolso - contrato 123": refunds,
        "nota " * 2000 + "sinistros pagos por reembolso exames": f"{refunds} - EXAMES",
        "Festa de fim de ano": None,
    }
    rows = [
        {"reg_ans": str(key), "descricao": text}
        for key in range(200)
        for text in canonical
    ]
    claims_df = make_staged_df(
        spark, rows + [{"descricao": text} for text in [*variants] * 50]
    )
    result_df = wordings.harmonize_descriptions(claims_df).select(
        "descricao", "category", "harmonized"
    )
    expected = [
        (text, harmonized and harmonized.split(" - ")[0], harmonized)
        for text, harmonized in (canonical | variants).items()
    ]
    assert_same_rows(result_df, expected)


def test_sample_claims_map_to_six_categories_despite_edge_case_rows(
    spark, data_dir, tables
):
    result = models.harmonize_descriptions(spark, data_dir).collect()
    description_counts = Counter(
        filter(plain.value, (row["descricao"] for row in tables["staged_claims"]))
    )
    assert {row.descricao: row.n_rows for row in result} == description_counts
    categories = {
        row.category for row in result if row.descricao not in odd_rows.DESCRIPTIONS
    }
    assert len(categories) == 6 and None not in categories
