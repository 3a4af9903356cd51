"""Properties over generated rows: deduplication gives one row per key under
any partitioning, the budget fill never changes an observed value, and flags
never change the row count."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicsift.operators import flag_composition, flag_range, impute_budget_identity
from civicsift.plans.clean import clean_local_authorities
from civicsift.sources.tables import raw_schema

ids = st.sampled_from(["LA1", "LA1 ", " LA1", "LA2", None])
text = st.sampled_from(["1990", "2000", "99,000", "100,000", "n/a", "", None, " 7 "])


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(ids, text, text), min_size=1, max_size=12), parts=st.integers(1, 4))
def test_dedupe_one_row_per_key_any_partitioning(spark, rows, parts):
    full = [(cid, "Name", "RG01", "London", "England", pop, "1.0", "Urban", "1", "5", year)
            for cid, pop, year in rows]
    df = spark.createDataFrame(full, raw_schema("local_authorities")).repartition(parts)
    out = clean_local_authorities(df)
    raw_keys = {None if c is None else c.rstrip(" ") for c, _, _ in rows}
    assert out.count() == len(raw_keys)
    baseline = sorted(map(tuple, clean_local_authorities(spark.createDataFrame(full, raw_schema("local_authorities"))
                                                           .coalesce(1)).collect()), key=repr)
    assert sorted(map(tuple, out.collect()), key=repr) == baseline


money = st.one_of(st.none(), st.decimals(min_value=-10_000, max_value=10_000, places=2, allow_nan=False))
pct = st.one_of(st.none(), st.decimals(min_value=0, max_value=200, places=1, allow_nan=False))


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(st.tuples(money, money, money, pct), min_size=1, max_size=20))
def test_budget_fill_keeps_observed_values(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                               "i int, b decimal(18,2), a decimal(18,2), v decimal(18,2), p decimal(10,1)")
    out = {r.i: r for r in impute_budget_identity(df, "b", "a", "v", "p").collect()}
    assert len(out) == len(rows)
    for i, (b, a, v, p) in enumerate(rows):
        for observed, col in ((b, "b"), (a, "a"), (v, "v"), (p, "p")):
            if observed is not None:
                assert getattr(out[i], col) == Decimal(observed)


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 120)), money), min_size=0, max_size=15))
def test_flags_keep_row_count(spark, rows):
    df = spark.createDataFrame(rows, "x int, m decimal(18,2)")
    assert flag_range(df, "x", 0, 100, "f").count() == len(rows)
    assert flag_composition(df.withColumn("y", F.col("m")), ["m", "y"], 100, "g").count() == len(rows)
