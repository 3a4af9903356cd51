"""Link repairs, recovered gaps, monthly statuses and inequality against
independent DuckDB SQL, and the rules behind them on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from civicsift import jobs
from civicsift.plans import inequality, inequality_sql, linkage, linkage_sql, updates_sql
from tests.compare import assert_same_rows

CASES = {
    "repair_council_links": linkage_sql.REPAIR_COUNCIL_LINKS_SQL,
    "recover_council_gaps": linkage_sql.RECOVER_COUNCIL_GAPS_SQL,
    "regional_inequality_decomposition": inequality_sql.REGIONAL_INEQUALITY_DECOMPOSITION_SQL,
    "project_status_by_month": updates_sql.PROJECT_STATUS_BY_MONTH_SQL,
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, data_root, odd_folder, name, which):
    folder = odd_folder if which == "odd" else f"{data_root}/{which}"
    assert_same_rows(getattr(jobs, name)(spark, folder), folder, CASES[name])


def test_relinked_rows_keep_their_first_id(spark):
    councils = spark.createDataFrame(
        [("LA1", "Ash Council", "London"), ("LA2", "Elm  Council", "London"), ("LA3", "elm council", "London")],
        "council_id string, council_name string, region_name string")
    rows = [("a", None, "ASH council ", "London"), ("b", "LA9", "Ash Council", "London"), ("c", None, "Elm Council", "London"),
            ("d", "LA2", "Ash Council", "London"), ("e", "LA9", None, "London"), ("a", None, "ASH council ", "London")]
    child = spark.createDataFrame(rows, "id string, council_id string, council_name string, region_name string")
    links = linkage.broken_links(child, councils)
    relinked = linkage.relink(child, links)
    assert relinked.columns == [*child.columns, "original_council_id"]
    got = sorted((r.id, r.council_id, r.original_council_id) for r in relinked.collect() if r.id != "c" and r.id != "e")
    assert got == [("a", "LA1", None), ("a", "LA1", None), ("b", "LA1", "LA9"), ("d", "LA2", "LA2")]
    assert {r.id: r.council_id for r in relinked.collect() if r.id in "ce"} == {"c": None, "e": "LA9"}


def test_relinked_tables_are_written_whole(spark, odd_folder):
    links = jobs.repair_council_links(spark, odd_folder).where("repaired_council_id IS NOT NULL")
    repaired = {r.source_table: r.n for r in links.groupBy("source_table").agg(F.sum("rows").alias("n")).collect()}
    assert repaired
    for table in ("road_conditions", "deprivation_score", "projects_register"):
        written = spark.table(f"clean.{table}_relinked")
        assert written.count() == jobs.raw(spark, odd_folder, table).count()
        changed = written.where("council_id IS DISTINCT FROM original_council_id").count()
        assert changed == repaired.get(table, 0)


def test_drivers_that_made_the_spend_are_found(spark):
    pick = random.Random(4)
    places = ["London", "North East", "Wales"]
    councils, years, scores = [], [], []
    # Made-up councils: spend follows the region and half as much the deprivation score, and nothing else.
    for i in range(600):
        region, score = pick.choice(places), pick.uniform(0, 100)
        level = {"London": 2.0, "North East": 0.0, "Wales": -2.0}[region] + 0.02 * score + pick.gauss(0, 0.1)
        population = pick.randint(1000, 100_000)
        councils.append((str(i), pick.choice(["Urban ", "rural", None])))
        years.append((str(i), region, 2020, population * 2.718281828**level, population))
        scores.append((str(i), score))
    got = inequality.spend_inequality_drivers(
        spark.createDataFrame(years, "council_id string, region_name string, spend_year int, actual double, population int"),
        spark.createDataFrame(councils, "council_id string, urban_rural_classification string"),
        spark.createDataFrame(scores, "council_id string, overall_imd_score double"),
    )
    rows = {r.driver: r for r in got.collect()}
    assert sum(r.explained_share for r in rows.values()) == pytest.approx(1)
    assert rows["region"].explained_share > 0.75 and 0.05 < rows["deprivation"].explained_share < 0.2
    assert max(rows[d].explained_share for d in ("rurality", "population", "unexplained")) < 0.02
    assert rows["region"].held_out_error < 0.15 < 1 < rows["region"].mean_error


def test_no_councils_give_no_drivers(spark):
    years = spark.createDataFrame([], "council_id string, region_name string, spend_year int, actual double, population int")
    councils = spark.createDataFrame([], "council_id string, urban_rural_classification string")
    scores = spark.createDataFrame([], "council_id string, overall_imd_score double")
    assert inequality.spend_inequality_drivers(years, councils, scores).count() == 0
    assert inequality.regional_decomposition(years).count() == 0
