"""The table cleaning plans against independent DuckDB SQL at sf0.01."""

from __future__ import annotations

import pytest

from civicsift.plans import clean, clean_sql
from civicsift.sources.tables import read_raw_table
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root, odd_folder):
    return odd_folder if request.param == "odd" else f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, folder):
    return lambda t: read_raw_table(spark, folder, t)


def test_clean_region(raw, folder):
    assert_same_rows(clean.clean_region(raw("regions")), folder, clean_sql.CLEAN_REGION_SQL)


def test_clean_local_authorities(raw, folder):
    assert_same_rows(clean.clean_local_authorities(raw("local_authorities")), folder,
                     clean_sql.CLEAN_LOCAL_AUTHORITIES_SQL)


def test_clean_deprivation_score(raw, folder):
    assert_same_rows(clean.clean_deprivation_score(raw("deprivation_score")), folder,
                     clean_sql.CLEAN_DEPRIVATION_SCORE_SQL)


def test_clean_road_conditions(raw, folder):
    assert_same_rows(clean.clean_road_conditions(raw("road_conditions")), folder,
                     clean_sql.CLEAN_ROAD_CONDITIONS_SQL)


def test_stage_projects(raw, folder):
    assert_same_rows(clean.stage_projects(raw("projects_register")), folder, clean_sql.STAGE_PROJECTS_SQL)


def test_clean_projects_register(raw, folder):
    councils = clean.clean_local_authorities(raw("local_authorities"))
    got = clean.clean_projects_register(clean.stage_projects(raw("projects_register")), councils)
    assert_same_rows(got, folder, clean_sql.CLEAN_PROJECTS_REGISTER_SQL)


def test_clean_infrastructure_spending(raw, folder):
    councils = clean.clean_local_authorities(raw("local_authorities"))
    got = clean.clean_infrastructure_spending(raw("infrastructure_spending"), councils)
    assert_same_rows(got, folder, clean_sql.CLEAN_INFRASTRUCTURE_SPENDING_SQL)
