"""Consistency of the recovered spending measures and road survey shares."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.operators.imputation import impute_budget_identity
from civicsift.operators.joins import impute_ratio_from_lookup
from civicsift.operators.keys import smallest_row_per_key
from civicsift.plans.clean import ROAD_SCORE_WEIGHTS, ROAD_SHARES, type_spending

# Allowed gap of the variance identity (money) and the utilisation identity (percent).
VARIANCE_TOLERANCE = Decimal("0.01")
UTILISATION_TOLERANCE = Decimal("0.05")

MEASURES = ["budget_GBP", "actual_spend_GBP", "variance_GBP", "pct_budget_utilised", "spend_per_capita_GBP"]


def spend_identity_consistency(spending: DataFrame) -> DataFrame:
    """Returns whose recovered measures break V = A - B or P = 100 A / B."""
    b, a, v, p = (F.col(c) for c in ("budget_GBP", "actual_spend_GBP", "variance_GBP", "pct_budget_utilised"))
    rows = spending.filter(b.isNotNull() & a.isNotNull() & v.isNotNull() & p.isNotNull())
    var_gap = a - b - v
    util_gap = p - F.try_divide(F.lit(Decimal(100)) * a, b)
    broken = F.array(
        F.when(F.abs(var_gap) > F.lit(VARIANCE_TOLERANCE),
               F.struct(F.lit("variance").alias("rule"), var_gap.cast("double").alias("gap"))),
        F.when((b != 0) & (F.abs(util_gap) > F.lit(UTILISATION_TOLERANCE)),
               F.struct(F.lit("utilisation").alias("rule"), util_gap.cast("double").alias("gap"))),
    )
    return rows.select("spend_id", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("b")).select(
        "spend_id", "b.rule", "b.gap"
    )


def imputation_coverage(raw_spending: DataFrame, councils: DataFrame) -> DataFrame:
    """Observed, filled and still-missing counts per spending measure.

    Observed values are kept beside the filled ones in the same projection,
    then one row per spend id is counted in a single aggregate.
    """
    typed = type_spending(raw_spending)
    kept = typed.withColumns({f"_obs_{m}": F.col(m) for m in MEASURES})
    filled = impute_budget_identity(
        kept, "budget_GBP", "actual_spend_GBP", "variance_GBP", "pct_budget_utilised", keep_candidates=True
    )
    joined = impute_ratio_from_lookup(
        filled, councils, F.col("council_id"), "council_id", "spend_per_capita_GBP",
        F.col("_actual_candidate"), "population_2021", row_id=F.col("spend_id"),
    )
    per_id = smallest_row_per_key(
        joined.select("spend_id", *MEASURES, *[f"_obs_{m}" for m in MEASURES]), "spend_id"
    )
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for m in MEASURES:
        obs, out = F.col(f"_obs_{m}"), F.col(m)
        aggs += [
            F.count(F.when(obs.isNotNull(), 1)).alias(f"{m}__obs"),
            F.count(F.when(obs.isNull() & out.isNotNull(), 1)).alias(f"{m}__filled"),
            F.count(F.when(out.isNull(), 1)).alias(f"{m}__missing"),
        ]
    wide = per_id.agg(*aggs)
    stack = ", ".join(f"'{m}', `{m}__obs`, `{m}__filled`, `{m}__missing`" for m in MEASURES)
    return wide.select(F.expr(f"stack({len(MEASURES)}, {stack}) as (measure, observed, filled, still_missing)")) \
        .select("measure", *[F.col(c).cast("bigint") for c in ("observed", "filled", "still_missing")])


def survey_share_repair_report(roads: DataFrame) -> DataFrame:
    """How far bad surveys' shares miss 100 and their rescaled score."""
    bad = roads.filter(F.col("survey_quality_flag") == "Bad Survey Input")
    total = F.col(ROAD_SHARES[0])
    for c in ROAD_SHARES[1:]:
        total = total + F.col(c)
    weighted = None
    for c, w in ROAD_SCORE_WEIGHTS.items():
        if w == 0:
            continue
        term = F.lit(w) * F.col(c)
        weighted = term if weighted is None else weighted + term
    rescaled = F.round(F.try_divide(weighted, total), 3).try_cast("decimal(10,3)")
    return bad.select(
        "record_id", total.cast("decimal(13,2)").alias("share_total"),
        F.col("avg_condition_score").alias("score"), rescaled.alias("rescaled_score"),
    )
