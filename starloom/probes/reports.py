"""Test count reports enriched with country and network reference data.

Tests are aggregated first, so lookups join to a few thousand rows instead of the full fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    explode,
    lit,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from starloom.functions.times import utc_date
from starloom.operators.frames import union_all
from starloom.probes import lookups


def counts_by_network(tests: DataFrame, lookup_lines: DataFrame) -> DataFrame:
    """Count tests per type, known country and network, adding names and the network's country."""
    countries = lookups.countries(lookup_lines, "alpha_2").select("alpha_2", "country")
    networks = (
        lookups.parse_networks(lookup_lines)
        .join(countries, "alpha_2", "left")
        .select(
            col("asn").alias("probe_asn"),
            "network",
            col("country").alias("network_country"),
        )
    )
    group_keys = ["test_type", "probe_cc", "probe_asn"]
    return (
        tests.groupBy(*group_keys)
        .agg(count("*").alias("tests"))
        .join(countries.withColumnRenamed("alpha_2", "probe_cc"), "probe_cc")
        .join(networks, "probe_asn", "left")
        .select(*group_keys, "country", "network", "network_country", "tests")
    )


def counts_with_population(
    tests: DataFrame, lookup_lines: DataFrame, years: range, k: int
) -> DataFrame:
    """Return yearly test counts and population for the top ``k`` countries by final-year population."""
    population = lookups.population(lookup_lines)
    top_countries = (
        lookups.countries(lookup_lines, "alpha_3")
        .join(population.filter(col("year") == years[-1]), "alpha_3")
        .orderBy(desc("population"), "alpha_3")
        .limit(k)
    )
    year = explode(lit(list(years))).alias("year")
    country_years = top_countries.select("alpha_3", "alpha_2", "country", year)
    return _with_test_counts(
        country_years.join(population, ["alpha_3", "year"], "left"), tests
    ).select(
        col("alpha_3").alias("iso_code_3"), "year", "country", "population", "tests"
    )


def fit_population_regression(
    tests: DataFrame, lookup_lines: DataFrame, years: range
) -> DataFrame:
    """Compute the yearly least-squares fit and correlation of country test counts on population.

    Undefined statistics are null. A year with no countries still produces a row.
    """
    population = lookups.population(lookup_lines).filter(col("year").isin(list(years)))
    country_years = lookups.countries(lookup_lines, "alpha_3").join(
        population, "alpha_3"
    )
    all_years = tests.sparkSession.range(years.start, years.stop, years.step, 1)
    observations = union_all(
        [
            _with_test_counts(country_years, tests).select(
                "year", "population", "tests"
            ),
            all_years.select(col("id").cast("int").alias("year")),
        ]
    )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    stddev_product = stddev_pop("population") * stddev_pop("tests")
    correlation = try_divide(covar_pop("population", "tests"), stddev_product)
    return observations.groupBy("year").agg(
        count("population").alias("countries"),
        when(has_variance("population"), regr_slope("tests", "population")).alias(
            "slope"
        ),
        when(has_variance("population"), regr_intercept("tests", "population")).alias(
            "intercept"
        ),
        when(has_variance("population") & has_variance("tests"), correlation).alias(
            "correlation"
        ),
    )


def _with_test_counts(country_years: DataFrame, tests: DataFrame) -> DataFrame:
    year = F.year(utc_date(col("measurement_start_time")))
    test_counts = tests.groupBy(
        col("probe_cc").alias("alpha_2"), year.alias("year")
    ).agg(count("*").alias("tests"))
    return country_years.join(test_counts, ["alpha_2", "year"], "left").fillna(
        0, "tests"
    )
