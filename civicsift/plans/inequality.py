"""How unequally infrastructure spend per resident is spread, and what goes with it."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicsift.functions.text import CANONICAL_REGIONS

# Below this index all councils count as spending the same per resident.
NO_INEQUALITY = 1e-9


def regional_decomposition(council_years: DataFrame) -> DataFrame:
    """The Theil index of each year, split into inequality between regions and within them.

    ``council_years`` has ``region_name``, ``spend_year``, ``actual`` and
    ``population``.  With A and N the sums of spend a and population n, the index is
    sum(a ln(a/n)) / A - ln(A/N).  So sums per region are enough for both parts, and
    no task ever orders or holds the councils of a region.
    """
    actual, population = F.col("actual").cast("double"), F.col("population").cast("double")
    counted = council_years.where(F.col("actual") >= 0).select("region_name", "spend_year", actual.alias("a"), population.alias("n"))

    def term(a: str, n: str) -> Column:
        return F.when(F.col(a) > 0, F.col(a) * F.ln(F.col(a) / F.col(n))).otherwise(0.0)

    regions = counted.groupBy("spend_year", "region_name").agg(
        F.count(F.lit(1)).alias("councils"), F.sum("a").alias("a"), F.sum("n").alias("n"), F.sum(term("a", "n")).alias("terms")
    )
    years = regions.groupBy("spend_year").agg(
        F.sum("councils").alias("councils"), F.count(F.lit(1)).alias("regions"), F.sum("a").alias("a"), F.sum("n").alias("n"),
        F.sum("terms").alias("council_terms"), F.sum(term("a", "n")).alias("region_terms"),
    ).where(F.col("a") > 0)
    level = F.ln(F.col("a") / F.col("n"))
    parts = years.select(
        "spend_year", "councils", "regions",
        (F.col("council_terms") / F.col("a") - level).alias("total_inequality"),
        (F.col("region_terms") / F.col("a") - level).alias("between_regions"),
    )
    return parts.select(
        "*",
        (F.col("total_inequality") - F.col("between_regions")).alias("within_regions"),
        F.when(F.col("total_inequality") >= NO_INEQUALITY, F.col("between_regions") / F.col("total_inequality")).alias("between_share"),
    )


# ---------------------------------------------------------------- drivers

# The official rural-urban classes; other texts count as unclassified.
RURALITY = [
    "urban", "predominantly urban", "urban with significant rural", "predominantly rural", "rural",
]
UNEXPLAINED = "unexplained"
HELD_OUT_ONE_IN = 5


def council_predictors(council_years: DataFrame, councils: DataFrame, deprivation: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
    """One row for each council with a positive yearly spend per resident, its logarithm
    ``y`` and the numbers that may explain it; and the columns of each driver."""
    spend = council_years.groupBy("council_id", "region_name", "population").agg(
        (F.sum("actual").cast("double") / F.count(F.lit(1)) / F.first("population")).alias("per_resident")
    ).where("per_resident > 0")
    classes = councils.groupBy("council_id").agg(F.min(F.lower(F.trim("urban_rural_classification"))).alias("class"))
    score = F.col("overall_imd_score").cast("double")
    scores = deprivation.where(score.between(0, 100)).groupBy("council_id").agg(F.avg(score).alias("score"))
    rows = spend.join(classes, "council_id", "left").join(scores, "council_id", "left")
    regions = [*CANONICAL_REGIONS, "Wales", "Scotland"]
    columns = {
        "deprivation": [F.coalesce("score", F.lit(0.0)), F.col("score").isNotNull()],
        "rurality": [F.coalesce(F.col("class") == c, F.lit(False)) for c in RURALITY],
        "population": [F.ln("population")],
        "region": [F.col("region_name") == r for r in regions],
    }
    names = {driver: [f"{driver}_{i}" for i in range(len(found))] for driver, found in columns.items()}
    values = [c.cast("double").alias(n) for d in columns for c, n in zip(columns[d], names[d])]
    return rows.select("council_id", F.ln("per_resident").alias("y"), *values), names


def cross_products(rows: DataFrame, columns: list[str], held_out: Column) -> dict[bool, np.ndarray]:
    """Sums of the products of all pairs of columns, for held-out rows and the others, from one aggregate."""
    pairs = list(itertools.combinations_with_replacement(range(len(columns)), 2))
    sums = rows.groupBy(held_out.alias("held_out")).agg(
        F.array(*[F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs]).alias("sums")
    )
    found = {True: np.zeros((len(columns), len(columns))), False: np.zeros((len(columns), len(columns)))}
    for row in sums.collect():
        for (i, j), total in zip(pairs, row["sums"]):
            found[row["held_out"]][i, j] = found[row["held_out"]][j, i] = total
    return found


def fitted(products: np.ndarray, used: list[int]) -> np.ndarray:
    """Least-squares weights of the columns ``used`` for the last column."""
    weights = np.zeros(len(products) - 1)
    weights[used] = np.linalg.lstsq(products[np.ix_(used, used)], products[used, -1], rcond=1e-10)[0]
    return weights


def squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    """The summed squared error of these weights on the rows behind ``products``."""
    signed = np.append(weights, -1.0)
    return max(float(signed @ products @ signed), 0.0)


def spend_inequality_drivers(council_years: DataFrame, councils: DataFrame, deprivation: DataFrame) -> DataFrame:
    """How much of the differences in spend per resident each driver explains.

    A linear model explains the logarithm of a council's mean yearly spend per resident.  Drivers
    overlap (deprived councils are often urban), so a driver's ``explained_share`` is
    what it adds to the explained variance, averaged over all orders in which the
    drivers can be added.  The shares and the unexplained rest add up to one.

    ``held_out_error`` is the typical error (root mean square, in logarithms) for a
    fifth of the councils that the model was not fitted on, and ``mean_error`` that of
    guessing the mean; the drivers say something about other councils only if the
    first is smaller.  All fits come from one table of cross-products, whose size does
    not depend on the number of councils.  Without councils there are no rows.
    """
    rows, names = council_predictors(council_years, councils, deprivation)
    columns = ["one", *itertools.chain.from_iterable(names.values()), "y"]
    held_out = F.pmod(F.xxhash64("council_id"), F.lit(HELD_OUT_ONE_IN)) == 0
    products = cross_products(rows.withColumn("one", F.lit(1.0)), columns, held_out)
    every, schema = products[True] + products[False], (
        "driver string, councils long, explained_share double, held_out_error double, mean_error double"
    )
    spark = rows.sparkSession
    if not every[0, 0]:
        return spark.createDataFrame([], schema)

    places = {driver: [columns.index(c) for c in found] for driver, found in names.items()}
    error = {
        frozenset(chosen): squared_error(every, fitted(every, [0, *itertools.chain.from_iterable(places[d] for d in chosen)]))
        for size in range(len(places) + 1) for chosen in itertools.combinations(places, size)
    }
    total = error[frozenset()]
    orders = list(itertools.permutations(places))
    shares = dict.fromkeys(places, 0.0)
    for order in orders:
        for i, driver in enumerate(order):
            gain = error[frozenset(order[:i])] - error[frozenset(order[: i + 1])]
            shares[driver] += gain / total / len(orders) if total else 0.0
    shares[UNEXPLAINED] = 1.0 - sum(shares.values())

    test, train = products[True], products[False]
    full, mean = (fitted(train, used) for used in (list(range(len(columns) - 1)), [0]))
    errors = [math.sqrt(squared_error(test, w) / test[0, 0]) if test[0, 0] else None for w in (full, mean)]
    return spark.createDataFrame([(d, int(every[0, 0]), share, *errors) for d, share in shares.items()], schema)
