"""Generic operators on hand-written rows, one case per branch."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from civicsift.operators import (
    audit_whitespace,
    dedupe_keep_best,
    derive_end_dates,
    find_duplicate_keys,
    find_orphans,
    find_violations,
    flag_composition,
    flag_duration_gap,
    flag_foreign_key,
    flag_range,
    flag_rules,
    impute_budget_identity,
    impute_weighted_score,
    rank_duplicates,
    reconcile_durations,
)

MEASURES = "b decimal(18,2), a decimal(18,2), v decimal(18,2), p decimal(10,1)"


def _fill(spark, rows, keep=False):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"i int, {MEASURES}")
    out = impute_budget_identity(df, "b", "a", "v", "p", keep_candidates=keep).orderBy("i")
    cols = ["b", "a", "v", "p"] + (["_actual_candidate"] if keep else [])
    return [tuple(r) for r in out.select(*cols).collect()]


def test_budget_identity_any_two_recover_all(spark):
    full = (D("1000.00"), D("1100.00"), D("100.00"), D("110.0"))
    rows = []
    for mask in range(16):
        if bin(mask).count("1") >= 2:
            rows.append(tuple(v if mask >> k & 1 else None for k, v in enumerate(full)))
    assert all(r == full for r in _fill(spark, rows))


def test_budget_identity_one_or_none_unchanged(spark):
    full = (D("1000.00"), D("1100.00"), D("100.00"), D("110.0"))
    rows = [tuple(v if k == j else None for k, v in enumerate(full)) for j in range(4)] + [(None,) * 4]
    assert _fill(spark, rows) == rows


def test_budget_identity_zero_divisors(spark):
    rows = [
        (None, None, D("0.00"), D("100.0")),
        (None, D("0.00"), None, D("0.0")),
        (D("0.00"), D("50.00"), None, None),
        (None, D("50.00"), D("50.00"), None),
    ]
    got = _fill(spark, rows)
    assert got[0] == rows[0]
    assert got[1] == rows[1]
    assert got[2] == (D("0.00"), D("50.00"), D("50.00"), None)
    assert got[3] == (D("0.00"), D("50.00"), D("50.00"), None)


def test_budget_identity_keeps_recomputed_actual(spark):
    got = _fill(spark, [(D("1000.00"), D("1200.00"), D("100.00"), None)], keep=True)
    assert got == [(D("1000.00"), D("1200.00"), D("100.00"), D("120.0"), D("1100.00"))]


def test_weighted_score_and_composition(spark):
    df = spark.createDataFrame(
        [(1, D("50"), D("30"), D("15"), D("5"), None), (2, D("50"), D("30"), D("15"), D("10"), None),
         (3, D("50"), D("30"), D("15"), None, None), (4, D("50"), D("30"), D("15"), D("5"), D("0.12345"))],
        "i int, g decimal(10,2), s decimal(10,2), p decimal(10,2), vp decimal(10,2), score decimal(10,5)",
    )
    df = flag_composition(df, ["g", "s", "p", "vp"], 100, "flag")
    df = impute_weighted_score(df, "score", {"g": D("1.0"), "s": D("0.6"), "p": D("0.25"), "vp": D("0")})
    got = [tuple(r) for r in df.orderBy("i").select("score", "flag").collect()]
    assert got == [(D("0.718"), "Good"), (D("0.718"), "Bad Survey Input"), (None, "Incomplete Data"),
                   (D("0.123"), "Good")]


def test_reconcile_durations_reads_input_row(spark):
    df = spark.createDataFrame([(1, 12, None, 3), (2, 12, 20, None), (3, 12, 20, 3), (4, None, 20, 3)],
                               "i int, p int, a int, d int")
    got = [tuple(r) for r in reconcile_durations(df, "p", "a", "d").orderBy("i").select("p", "a", "d").collect()]
    assert got == [(12, 15, 3), (12, 20, 8), (12, 15, 8), (None, 20, 3)]


def test_derive_end_dates_clamps_month_end(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 31), 1), (dt.date(2021, 2, 28), 1), (None, 1), (dt.date(2021, 1, 1), None)],
                               "s date, m int")
    got = [r[0] for r in derive_end_dates(df, "s", {"e": "m"}).select("e").collect()]
    assert got == [dt.date(2021, 2, 28), dt.date(2021, 3, 28), None, None]


def test_flag_range_missing_means_raw_null(spark):
    df = spark.createDataFrame([("1",), ("100",), ("0",), ("n/a",), (None,)], "raw string")
    df = df.withColumn("v", F.when(F.col("raw").rlike("^[0-9]+$"), F.col("raw").cast("int")))
    got = [r[0] for r in flag_range(df, "v", 1, 100, "f", raw="raw").select("f").collect()]
    assert got == ["Valid", "Valid", "Invalid", "Invalid", "Missing"]
    got = [r[0] for r in flag_range(df, "v", 0, 100, "f", labels=("Valid", "Unknown", "Invalid")).select("f").collect()]
    assert got == ["Valid", "Valid", "Valid", "Unknown", "Unknown"]


def test_flag_duration_gap(spark):
    s, e = dt.date(2021, 1, 31), dt.date(2021, 2, 1)
    df = spark.createDataFrame([(s, e, 2), (s, e, 3), (s, e, 5), (s, e, None), (None, e, 1), (e, s, 1)],
                               "s date, e date, m int")
    got = [r[0] for r in flag_duration_gap(df, "s", "e", "m").select("duration_diff_flag").collect()]
    assert got == ["Acceptable", "Review Recommended", "Date Error", "Date Error", "Missing Date", "Impossible Date"]


def test_flag_rules_first_match_wins(spark):
    df = spark.createDataFrame([("planning", 5, dt.date(2021, 1, 1)), (None, 5, None), ("completed", None, None)],
                               "st string, dur int, end date")
    rules = [((F.col("st") == "planning") & F.col("dur").isNotNull(), "dur"),
             ((F.col("st") == "planning") & F.col("end").isNotNull(), "end"),
             ((F.col("st") == "completed") & F.col("end").isNull(), "incomplete")]
    got = [r[0] for r in flag_rules(df, rules, "Valid", "f").select("f").collect()]
    assert got == ["dur", "Valid", "incomplete"]


def test_audit_whitespace_sides(spark):
    df = spark.createDataFrame([("1", "a "), ("2", " a"), ("3", "a"), ("4", None), ("5", "a ")], "k string, n string")
    assert [r[0] for r in audit_whitespace(df, "k", "n", "leading").select("k").collect()] == ["2"]
    both = audit_whitespace(df, "k", "n", "both").orderBy("k").collect()
    assert [(r.k, r.n, r.raw_length, r.trimmed_length, r.spaces_removed) for r in both] == [
        ("1", "a", 2, 1, 1), ("2", "a", 2, 1, 1),
    ]


def test_find_violations_skips_null_predicates(spark):
    df = spark.createDataFrame([("p1", 5), ("p2", None), ("p3", 150)], "id string, pct int")
    rules = [("low", F.col("pct") < 10), ("high", F.col("pct") > 100)]
    got = sorted(tuple(r) for r in find_violations(df, "id", rules).collect())
    assert got == [("p1", "low"), ("p3", "high")]


def test_null_keys_in_duplicates_dedupe_and_ranking(spark):
    df = spark.createDataFrame([(None, "x"), (None, "y"), ("k", "z")], "k string, v string")
    dups = [tuple(r) for r in find_duplicate_keys(df, ["k"]).collect()]
    assert dups == [(None, 2)]
    assert rank_duplicates(df, "k", [F.col("v")]).count() == 0
    kept = dedupe_keep_best(df, F.col("k"), [F.asc("v")]).orderBy("v").collect()
    assert [(r.k, r.v) for r in kept] == [(None, "x"), ("k", "z")]


def test_orphans_equal_broken_flags(spark):
    child = spark.createDataFrame([("c1", "a"), ("c2", "b"), ("c3", None), ("c4", "a")], "id string, fk string")
    parent = spark.createDataFrame([("a",), ("a",), ("z",)], "pk string")
    orphans = sorted(r.id for r in find_orphans(child, F.col("fk"), parent, "pk").collect())
    flagged = flag_foreign_key(child, F.col("fk"), parent, "pk", "f")
    assert flagged.count() == child.count()
    broken = sorted(r.id for r in flagged.filter(F.col("f") == "Invalid - Broken FK").collect())
    assert orphans == broken == ["c2", "c3"]


def test_spread_join_equals_plain_join_and_splits_a_hot_key(spark):
    from civicsift.operators.joins import LOOKUP_SPREAD, spread_left_join

    fact = spark.range(2000).select(
        F.col("id").alias("rid"), F.when(F.col("id") % 10 < 8, "hot").when(F.col("id") % 10 == 8, F.col("id").cast("string")).alias("k"))
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("8", 3), (None, 4)], "dk string, v int")
    spread = spread_left_join(fact, dim, F.col("k"), "dk", F.col("rid"))
    plain = fact.join(dim, F.col("k") == F.col("dk"), "left")
    assert spread.columns == plain.columns
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    tasks = fact.where("k = 'hot'").groupBy(F.pmod(F.xxhash64("rid"), F.lit(LOOKUP_SPREAD))).count().collect()
    assert len(tasks) == LOOKUP_SPREAD and max(r["count"] for r in tasks) < 200

def test_council_dedupe_quirks(spark):
    from civicsift.plans.clean import clean_local_authorities
    from civicsift.sources.tables import raw_schema

    def row(cid, name, pop, year):
        return (cid, name, "RG01", "London", "England", pop, "10.0", "Urban", "1", "5", year)

    # Made-up council rows.  Same id and year: '99,000' sorts after '100,000' as
    # text, so it wins.  An id with a leading space is a separate council; a
    # trailing space is not.  NULL ids collapse to one row.
    rows = [
        row("LA1", "A Council", "100,000", "1990"), row("LA1 ", "A Council", "99,000", "1990"),
        row(" LA2", "B Council", "5", "1990"), row("LA2", "B Council", "6", "1980"),
        row(None, "C Council", "1", "1970"), row(None, "D Council", "2", "1970"),
        row("LA3", "LEICESTER CITY COUNCIL  ", "n/a", "TBC"), row("LA4", " LEICESTER CITY COUNCIL", "7", "2000"),
    ]
    out = clean_local_authorities(spark.createDataFrame(rows, raw_schema("local_authorities")))
    got = sorted(((r.council_id, r.council_name, r.population_2021, r.year_established) for r in out.collect()),
                 key=repr)
    assert got == sorted([
        ("LA1", "A Council", 99000, 1990),
        ("LA2", "B Council", 5, 1990),
        ("LA2", "B Council", 6, 1980),
        (None, "D Council", 2, 1970),
        ("LA3", "Leicester City Council", None, None),
        ("LA4", " LEICESTER CITY COUNCIL", 7, 2000),
    ], key=repr)


def test_spending_per_capita_uses_recomputed_actual(spark):
    from civicsift.plans.clean import clean_infrastructure_spending
    from civicsift.sources.tables import raw_schema

    # Made-up spending returns and councils.
    def ret(sid, cid, b, a, v, s, p):
        return (sid, cid, "X Council", "London", "2021", "Roads", b, a, v, s, p, "Grant")

    spend = spark.createDataFrame([
        ret("S1", "LA1", "1000", "1200", "100", None, None),
        ret("S2", "LA2", "1000", "1100", None, None, None),
        ret("S3", "LA3", "1000", "1100", None, None, None),
        ret("S4", "LA9", "1000", "1100", None, None, None),
        ret("S5", None, "£1,000", "1100", "£100", "12.5", None),
    ], raw_schema("infrastructure_spending"))
    councils = spark.createDataFrame([("LA1", 100), ("LA2", None), ("LA3", 0)], "council_id string, population_2021 int")
    out = {r.spend_id: r for r in clean_infrastructure_spending(spend, councils).collect()}
    assert out["S1"].actual_spend_GBP == D("1200.00")
    assert out["S1"].pct_budget_utilised == D("120.0")
    assert out["S1"].spend_per_capita_GBP == D("11.00")
    assert out["S2"].spend_per_capita_GBP is None
    assert out["S3"].spend_per_capita_GBP is None
    assert out["S4"].spend_per_capita_GBP is None and out["S4"].variance_GBP == D("100.00")
    assert out["S5"].variance_GBP == D("100.00") and out["S5"].spend_per_capita_GBP == D("12.50")
    assert out["S5"].council_id is None


def test_rank_in_order_splits_a_hot_key_and_matches_row_number(spark):
    from pyspark.sql import Window

    from civicsift.operators.keys import rank_in_order

    # Made-up rows: key "hot" holds most rows, with exact repeats; other keys are small.
    rows = [("hot", i % 700, f"v{i % 13}") for i in range(4000)] + [(f"k{i % 50}", i, "x") for i in range(300)]
    df = spark.createDataFrame(rows, "k string, a int, b string").repartition(6)
    order = [F.col("a").desc(), F.col("b").asc()]
    got = rank_in_order(df, "k", order)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    key = ["k", "a", "b", "rn"]
    assert sorted(map(tuple, got.select(key).collect())) == sorted(map(tuple, want.select(key).collect()))
