"""Data-quality reports over the raw tables.

Multi-table reports scan each table once, pruned to the columns they need,
aggregate per table (partial aggregation before the shuffle), and union the
small per-table results.  Per-column counts are computed as conditional
counts in one aggregate per table and turned into rows with ``stack``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicsift.functions.dates import date_style, read_date
from civicsift.functions.numbers import (
    decimal_read,
    money_read,
    plain_money_read,
    whole_number,
    whole_number_no_commas,
)
from civicsift.functions.text import region_is_known, region_rule, status_rule
from civicsift.operators.audits import audit_whitespace
from civicsift.operators.keys import exact_duplicate_summary, find_duplicate_keys, rank_duplicates
from civicsift.operators.preview import preview
from civicsift.plans.clean import DOMAIN_SCORES, ROAD_SHARES, council_keep_order
from civicsift.sources.tables import RAW_COLUMNS, TEXT_TABLES, raw_schema


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _stack(df: DataFrame, keep: list[str], entries: list[tuple[str, list[str]]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per entry: (label, *value columns)."""
    parts = []
    for label, cols in entries:
        parts.append(f"'{label}'")
        parts.extend(f"`{c}`" for c in cols)
    expr = f"stack({len(entries)}, {', '.join(parts)}) as ({', '.join(names)})"
    return df.select(*keep, F.expr(expr))


# ---------------------------------------------------------------- councils

def preview_raw_councils(raw: DataFrame, n: int = 10) -> DataFrame:
    return preview(raw, n, [F.asc_nulls_last(c) for c in raw.columns])


def council_duplicate_keys(raw: DataFrame) -> DataFrame:
    return find_duplicate_keys(raw, ["council_id"])


def council_duplicate_rows_ranked(raw: DataFrame) -> DataFrame:
    ranked = rank_duplicates(raw, "council_id", council_keep_order(raw))
    return ranked.select(*raw.columns, F.col("rn").cast("int"))


def council_name_padding_audit(raw: DataFrame, side: str = "both") -> DataFrame:
    return audit_whitespace(raw, "council_id", "council_name", side=side)


# ---------------------------------------------------------------- repeated keys

def spending_duplicate_ids(raw: DataFrame) -> DataFrame:
    return find_duplicate_keys(raw, [F.col("column1").alias("spend_id")])


def road_duplicate_records(raw: DataFrame) -> DataFrame:
    return find_duplicate_keys(raw, [F.trim("record_id").alias("record_id")])


def duplicates_with_distinct_rows(raw: DataFrame, key: str) -> DataFrame:
    """Trimmed keys on more than one row, with the number of distinct raw rows.

    Rows are first collapsed to distinct rows with their counts, then counted
    per key: both steps aggregate map-side, so a hot key never moves more than
    one partial row per task.
    """
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct.groupBy(F.trim(F.col(key)).alias(key)).agg(
        F.sum("_n").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    )
    return per_key.filter(F.col("occurrences") > 1)


def deprivation_duplicate_councils(raw: DataFrame) -> DataFrame:
    return duplicates_with_distinct_rows(raw, "council_id")


def project_duplicate_ids(raw: DataFrame) -> DataFrame:
    return duplicates_with_distinct_rows(raw, "project_id")


# ---------------------------------------------------------------- value styles

REGION_TABLES = [
    "local_authorities", "infrastructure_spending", "road_conditions", "deprivation_score",
    "projects_register",
]


def region_alias_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    per_table = [
        tables[t].groupBy(F.col("region_name").alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("source_table"), "raw_value", "rows")
        for t in REGION_TABLES
    ]
    return _union(per_table).select(
        "source_table",
        "raw_value",
        region_rule("raw_value").alias("canonical"),
        region_is_known("raw_value").alias("known"),
        F.col("rows").cast("bigint"),
    )


DATE_COLUMNS = {
    "road_conditions": ["survey_date"],
    "projects_register": ["start_date", "planned_end_date", "actual_end_date"],
    "project_updates": ["actual_end_date"],
}


def date_format_mix(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for table, cols in DATE_COLUMNS.items():
        styled = tables[table].select(
            F.explode(F.array(*[
                F.struct(F.lit(f"{table}.{c}").alias("source_column"), date_style(c).alias("style"))
                for c in cols
            ])).alias("s")
        ).select("s.*")
        frames.append(styled.groupBy("source_column", "style").agg(F.count(F.lit(1)).alias("rows")))
    return _union(frames).select("source_column", F.col("style").cast("int"), F.col("rows").cast("bigint"))


MONEY_COLUMNS = {
    "infrastructure_spending": ["budget_GBP", "actual_spend_GBP", "variance_GBP", "spend_per_capita_GBP"],
    "road_conditions": ["maintenance_backlog_GBP"],
    "projects_register": ["budget_GBP", "actual_cost_GBP", "cost_variance_GBP"],
    "project_updates": ["actual_cost_GBP"],
}


def money_format_mix(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for table, cols in MONEY_COLUMNS.items():
        aggs = []
        for c in cols:
            plain = plain_money_read(c).isNotNull()
            money = money_read(c).isNotNull()
            aggs += [
                F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
                F.count(F.when(plain, 1)).alias(f"{c}__plain"),
                F.count(F.when(~plain & money, 1)).alias(f"{c}__symbol"),
                F.count(F.when(F.col(c).isNotNull() & ~money, 1)).alias(f"{c}__bad"),
            ]
        wide = tables[table].agg(*aggs)
        frames.append(_stack(
            wide, [],
            [(f"{table}.{c}", [f"{c}__null", f"{c}__plain", f"{c}__symbol", f"{c}__bad"]) for c in cols],
            ["source_column", "null_rows", "plain_rows", "symbol_rows", "unreadable_rows"],
        ))
    return _union(frames).select(
        "source_column", *[F.col(c).cast("bigint") for c in
                           ("null_rows", "plain_rows", "symbol_rows", "unreadable_rows")]
    )


def status_label_report(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.col("status").alias("raw_value")).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "raw_value", status_rule("raw_value").alias("canonical"), "rows"
    )


# ---------------------------------------------------------------- conversions

def _int(c: str) -> Column:
    return whole_number(c)


def _int_commas(c: str) -> Column:
    return whole_number_no_commas(c)


def _dec(p: int, s: int):
    def read(c: str) -> Column:
        return decimal_read(c, p, s)

    read.precision_scale = (p, s)
    return read


# How each cleaning job converts each raw column that feeds a typed output.
CONVERSIONS: dict[str, dict[str, object]] = {
    "regions": {
        "total_population_2021": _int_commas, "area_sq_km": _int_commas,
        "num_local_authorities": _int, "gdp_per_capita_GBP": _int_commas,
    },
    "local_authorities": {
        "population_2021": _int_commas, "area_sq_km": _dec(10, 1), "imd_rank": _int,
        "year_established": _int,
    },
    "infrastructure_spending": {
        "spend_year": _int, "budget_GBP": money_read, "actual_spend_GBP": money_read,
        "variance_GBP": _dec(18, 2), "spend_per_capita_GBP": _dec(10, 2),
        "pct_budget_utilised": _dec(10, 1),
    },
    "road_conditions": {
        "survey_year": _int, "total_road_length_km": _dec(10, 2),
        **{c: _dec(10, 2) for c in ROAD_SHARES},
        "avg_condition_score": _dec(10, 3), "maintenance_backlog_GBP": plain_money_read,
        "survey_date": read_date,
    },
    "deprivation_score": {
        "reference_year": _int, "overall_imd_score": _dec(5, 2), "overall_imd_rank": _int,
        "income_deprivation": _dec(10, 2), **{c: _dec(5, 2) for c in DOMAIN_SCORES[1:]},
    },
    "projects_register": {
        "start_date": read_date, "planned_end_date": read_date, "actual_end_date": read_date,
        "budget_GBP": money_read, "actual_cost_GBP": money_read, "cost_variance_GBP": _dec(18, 2),
        "planned_duration_months": _int, "actual_duration_months": _int, "delay_months": _int,
        "pct_complete": _int,
    },
}


def cast_failure_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-NULL raw values that convert to NULL, per table and column.

    Failures are gathered into an array per row and only they are exploded,
    then counted with a partial aggregate.
    """
    frames = []
    for table, convs in CONVERSIONS.items():
        failed = F.array(*[
            F.when(F.col(c).isNotNull() & conv(c).isNull(),
                   F.struct(F.lit(c).alias("source_column"), F.col(c).alias("raw_value")))
            for c, conv in convs.items()
        ])
        rows = tables[table].select(F.explode(F.filter(failed, lambda x: x.isNotNull())).alias("f"))
        frames.append(
            rows.groupBy("f.source_column", "f.raw_value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("source_table"), "source_column", "raw_value", "rows")
        )
    return _union(frames).select("source_table", "source_column", "raw_value", F.col("rows").cast("bigint"))


# ---------------------------------------------------------------- per-column profiles

OTHER_SPACE = "^[\\t\\n\\r\\u00a0]|[\\t\\n\\r\\u00a0]$"


def whitespace_audit_all_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for table in TEXT_TABLES:
        cols = RAW_COLUMNS[table]
        aggs = []
        for c in cols:
            v = F.col(c)
            aggs += [
                F.count(F.when(v.startswith(" "), 1)).alias(f"{c}__lead"),
                F.count(F.when(v.endswith(" "), 1)).alias(f"{c}__trail"),
                F.count(F.when(v.rlike(OTHER_SPACE), 1)).alias(f"{c}__other"),
            ]
        wide = tables[table].agg(*aggs)
        frames.append(_stack(
            wide, [], [(c, [f"{c}__lead", f"{c}__trail", f"{c}__other"]) for c in cols],
            ["source_column", "leading_rows", "trailing_rows", "other_space_rows"],
        ).select(F.lit(table).alias("source_table"), "*"))
    return _union(frames).select(
        "source_table", "source_column",
        *[F.col(c).cast("bigint") for c in ("leading_rows", "trailing_rows", "other_space_rows")],
    )


PROFILE_TABLES = TEXT_TABLES + ["project_updates"]


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = []
    for table in PROFILE_TABLES:
        df = tables[table]
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in df.columns:
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
            blank = F.count(F.when(F.trim(F.col(c)) == "", 1)) if c in text else F.lit(0).cast("bigint")
            aggs.append(blank.alias(f"{c}__blank"))
        wide = df.agg(*aggs)
        frames.append(_stack(
            wide, ["__rows"], [(c, [f"{c}__null", f"{c}__blank"]) for c in df.columns],
            ["source_column", "null_rows", "blank_rows"],
        ).select(F.lit(table).alias("source_table"), "source_column", F.col("__rows").alias("rows"),
                 "null_rows", "blank_rows"))
    return _union(frames).select(
        "source_table", "source_column", F.col("rows").cast("bigint"), F.col("null_rows").cast("bigint"),
        F.col("blank_rows").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("null_rows") / F.col("rows")).cast("double").alias("null_share"),
    )


def schema_problems(table: str, actual: T.StructType) -> list[tuple[str, int | None, str]]:
    """(column, 1-based position or None, status) for every column not 'ok'."""
    return [row for row in schema_status(table, actual) if row[2] != "ok"]


def schema_status(table: str, actual: T.StructType) -> list[tuple[str, int | None, str]]:
    expected = {f.name: f.dataType for f in raw_schema(table).fields}
    present = {f.name: (i + 1, f.dataType) for i, f in enumerate(actual.fields)}
    out = []
    for name in RAW_COLUMNS[table]:
        if name not in present:
            out.append((name, None, "missing"))
        else:
            pos, dtype = present[name]
            out.append((name, pos, "ok" if dtype == expected[name] else "wrong_type"))
    for name, (pos, _) in present.items():
        if name not in expected:
            out.append((name, pos, "unexpected"))
    return out


SCHEMA_CHECK_SCHEMA = "source_table string, column_name string, position int, status string"


def raw_schema_check(spark: SparkSession, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """Expected against stored columns and types of each raw table.

    The check reads only table metadata (the stored Parquet schemas), never
    the rows, so it is cheap enough to run before every cleaning job.
    """
    rows = [
        (table, name, pos, status)
        for table, schema in schemas.items()
        for name, pos, status in schema_status(table, schema)
    ]
    return spark.createDataFrame(rows, SCHEMA_CHECK_SCHEMA)


def exact_duplicate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union([
        exact_duplicate_summary(tables[t]).select(F.lit(t).alias("source_table"), "*")
        for t in PROFILE_TABLES
    ])


def flag_counts(df: DataFrame, table: str, flags: list[str]) -> DataFrame:
    """Label counts of several flag columns of one output, in one scan."""
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(f"{table}.{c}").alias("flag_column"), F.col(c).alias("label")) for c in flags
    ])).alias("f")).select("f.*")
    return exploded.groupBy("flag_column", "label").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def preview_cells(name: str, raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of a raw table in column order, one row per cell."""
    rows = preview(raw, n).groupBy().agg(F.sort_array(F.collect_list(F.struct(
        *[F.struct(F.col(c).isNull().alias("last"), F.col(c).alias("value")).alias(c) for c in raw.columns]
    ))).alias("rows"))
    placed = rows.select(F.posexplode("rows").alias("place", "row"))
    cells = F.array(*[F.struct(F.lit(c).alias("source_column"), F.col(f"row.{c}.value").alias("value")) for c in raw.columns])
    return placed.select(
        F.lit(name).alias("source_table"), (F.col("place") + 1).alias("position"), F.explode(cells).alias("cell")
    ).select("source_table", "position", "cell.*")
