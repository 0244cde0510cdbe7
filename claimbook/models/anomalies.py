"""Anomaly scoring of claim expenses, used to rank filings for audit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    desc,
    greatest,
    hypot,
    lit,
    percentile,
    percentile_approx,
    signum,
    sqrt,
    struct,
    when,
)

from claimbook.functions.money import safe_divide, sum_or_zero
from claimbook.functions.periods import quarter_index, quarter_of_year
from claimbook.operators.filings import COMPANY_QUARTER, FILING, filter_filing_rows
from claimbook.operators.joins import lookup
from claimbook.operators.ledger import normalize_amounts
from claimbook.operators.ordering import get_last_per_key, with_running_sums
from claimbook.schemas import NOT_DETERMINED
from claimbook.storage import checkpoint

# Prior weights, in filings, for shrinking quarter and company type baselines to the parent group's.
_GLOBAL_PRIOR_WEIGHT = 1
_MARKET_PRIOR_WEIGHT = 10
# Materiality threshold: differences far below it aren't anomalous, however large the ratio.
_MATERIAL_AMOUNT = 10_000
# Lower bound on the peer spread, so a low-variance group doesn't amplify negligible differences.
_MIN_SPREAD = {"jump": 0.2, "claim_share": 0.1}
_IQR_PER_STDDEV = 1.349
# A drop in claims usually means a partial filing, so it has lower audit priority than an increase.
_SHORTFALL_WEIGHT = 0.5


def rank_anomalous_filings(
    ledger: DataFrame, companies: DataFrame, history_quarters: int | None = None
) -> DataFrame:
    """Rank the filings in a cleaned ledger by ``score``, with the most anomalous at ``place`` 1.

    The score combines two robust z-scores, computed within each company type and quarter:

    - ``history_z``: the deviation of the claim ``total`` from ``expected_total``, which is
      projected from the company's median run rate. It counts only to the extent that the quarter's
      own movement confirms it, so a filing that just carries an error forward or corrects it isn't
      penalised. Market-wide shifts cancel out. Null if there is no second quarter to compare with.
    - ``peer_z``: claims as a share of all the filing's balances. Null if all balances are 0.

    Baselines of smaller peer groups are shrunk more towards the market baseline. The run rate uses
    all of a company's filed quarters, or a window of ``history_quarters`` on either side.
    ``reason`` identifies the stronger signal and its direction.
    """
    claim_amount = when(col("is_claim"), col("valor_despesa"))
    filings = checkpoint(
        normalize_amounts(filter_filing_rows(ledger), "vl_saldo_inicial", "opening")
        .groupBy(*FILING)
        .agg(
            count(claim_amount).alias("n_claims"),
            sum_or_zero(claim_amount).cast("double").alias("total"),
            sum_or_zero(claim_amount - col("opening")).cast("double").alias("movement"),
            safe_divide(sum_or_zero(claim_amount), F.sum(F.abs("valor_despesa"))).alias(
                "claim_share"
            ),
        )
    )
    features = checkpoint(
        filings.join(
            _estimate_expected_totals(filings, history_quarters),
            list(COMPANY_QUARTER),
            "left",
        )
        .join(
            companies.select("reg_ans", "razao_social", "modalidade"), "reg_ans", "left"
        )
        .fillna({"modalidade": NOT_DETERMINED})
        .withColumn("jump", _confirmed_jump())
    )
    history_z, peer_z = (coalesce(z, lit(0.0)) for z in ("history_z", "peer_z"))
    reason = (
        when(history_z > F.abs(peer_z), "above_own_past")
        .when(-history_z > F.abs(peer_z), "below_own_past")
        .when(peer_z > 0, "above_peers")
        .when(peer_z < 0, "below_peers")
    )
    scored = (
        lookup(features, _compute_peer_baselines(features), ["modalidade", "trimestre"])
        .withColumns({"history_z": _z_score("jump"), "peer_z": _z_score("claim_share")})
        .select(
            *FILING,
            "razao_social",
            "modalidade",
            "n_claims",
            "total",
            "expected_total",
            "history_z",
            "peer_z",
            hypot(greatest(history_z, -history_z * _SHORTFALL_WEIGHT), peer_z).alias(
                "score"
            ),
            reason.alias("reason"),
        )
    )
    ranked = with_running_sums(scored, [desc("score"), *FILING], filings=lit(1))
    return ranked.select(col("filings.so_far").alias("place"), *scored.columns)


def _estimate_expected_totals(
    filings: DataFrame, history_quarters: int | None
) -> DataFrame:
    """Project totals from each company's median run rate, using the latest filing per quarter."""
    quarters_elapsed = quarter_of_year(col("quarter"))
    window = Window.partitionBy("reg_ans")
    if history_quarters:
        window = window.orderBy("quarter").rowsBetween(
            -history_quarters, history_quarters
        )

    def windowed_median(value: Column) -> Column:
        return when(count("*").over(window) > 1, percentile(value, 0.5).over(window))

    return (
        get_last_per_key(filings, COMPANY_QUARTER, "landed_at")
        .withColumn("quarter", quarter_index(col("trimestre")))
        .dropna(subset="quarter")
        .select(
            *COMPANY_QUARTER,
            (windowed_median(col("total") / quarters_elapsed) * quarters_elapsed).alias(
                "expected_total"
            ),
            windowed_median(col("movement")).alias("expected_movement"),
        )
    )


def _confirmed_jump() -> Column:
    """Return the geometric mean of the total and movement deviations, or 0 if the signs differ."""
    total_deviation, movement_deviation = (
        _signed_log_scale(col(name)) - _signed_log_scale(col(f"expected_{name}"))
        for name in ("total", "movement")
    )
    sign = (signum(total_deviation) + signum(movement_deviation)) / 2
    return sign * sqrt(F.abs(total_deviation * movement_deviation))


def _signed_log_scale(amount: Column) -> Column:
    """Apply an asinh transform: logarithmic for large amounts, defined for zero and negatives."""
    return asinh(amount / _MATERIAL_AMOUNT)


def _compute_peer_baselines(features: DataFrame) -> DataFrame:
    """Shrink quarterly baselines towards the global one, and each type's towards its quarter's."""

    def compute_baselines(*keys: str) -> DataFrame:
        return features.groupBy(*keys).agg(
            struct(*map(_aggregate_baseline, _MIN_SPREAD)).alias("norms")
        )

    market_baseline = _shrink_towards(
        col("norms"), compute_baselines().scalar(), _GLOBAL_PRIOR_WEIGHT
    )
    markets = compute_baselines("trimestre").select(
        "trimestre", market_baseline.alias("market")
    )
    peer_baseline = _shrink_towards(col("norms"), col("market"), _MARKET_PRIOR_WEIGHT)
    peers = compute_baselines("modalidade", "trimestre").join(markets, "trimestre")
    return peers.select("modalidade", "trimestre", peer_baseline.alias("norms"))


def _aggregate_baseline(signal: str) -> Column:
    """Aggregate a signal's median, IQR-based spread and non-null count."""
    quartiles = percentile_approx(signal, [0.25, 0.5, 0.75])
    spread = (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV
    fields = (
        quartiles[1].alias("centre"),
        spread.alias("spread"),
        count(signal).alias("n"),
    )
    return struct(*fields).alias(signal)


def _shrink_towards(
    baseline: Column, parent_baseline: Column, prior_weight: int
) -> Column:
    def shrink(signal: str, stat: str) -> Column:
        n = baseline[signal]["n"]
        prior = parent_baseline[signal][stat]
        return coalesce(
            (n * baseline[signal][stat] + prior_weight * prior) / (n + prior_weight),
            prior,
        ).alias(stat)

    fields = (
        struct(shrink(s, "centre"), shrink(s, "spread")).alias(s) for s in _MIN_SPREAD
    )
    return struct(*fields)


def _z_score(signal: str) -> Column:
    baseline = col("norms")[signal]
    spread = greatest(baseline["spread"], lit(_MIN_SPREAD[signal]))
    return (col(signal) - baseline["centre"]) / spread
