"""Build the measurement data lake in one job and derive the country-year panel from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from starloom.functions.times import utc_date
from starloom.probes import keys, lookups, star
from starloom.session import run_concurrently

# Development indicator codes: secure servers, internet use, armed forces, military
# spending and population.
INDICATORS = (
    "IT.NET.SECR.P6",
    "IT.NET.SECR",
    "IT.NET.USER.ZS",
    "MS.MIL.TOTL.P1",
    "MS.MIL.TOTL.TF.ZS",
    "MS.MIL.XPND.CN",
    "MS.MIL.XPND.GD.ZS",
    "MS.MIL.XPND.ZS",
    "SP.POP.TOTL",
)


def build_lake(lines: DataFrame, lookup_lines: DataFrame, lake_dir: str) -> None:
    """Overwrite the lake's ``key_lists``, ``star`` and ``indicators`` datasets concurrently."""
    run_concurrently(
        lines.sparkSession,
        lambda: keys.write_manifest(lines, f"{lake_dir}/key_lists"),
        lambda: star.build_star(lines, f"{lake_dir}/star"),
        lambda: lookups.write_indicators(lookup_lines, f"{lake_dir}/indicators"),
    )


def build_country_panel(
    lookup_lines: DataFrame, lake_dir: str, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Return one row per known country and year that has a stored test or indicator record.

    Test counts are pivoted by test type, and indicator values into columns like ``sp_pop_totl``.
    """
    spark = lookup_lines.sparkSession
    countries = lookups.countries(lookup_lines, "alpha_3").toDF(
        "country", "alpha_2", "iso_code_3"
    )
    year = F.year(utc_date(col("measurement_start_time"))).alias("year")
    test_counts = (
        star.read_star_table(spark, f"{lake_dir}/star", "tests")
        .groupBy(col("probe_cc").alias("alpha_2"), year)
        .agg(
            *[
                count_if(col("test_type") == name).alias(name)
                for name in keys.TEST_TYPES
            ]
        )
        .join(countries.drop("country"), "alpha_2")
    )
    pivot_conditions = {
        code.lower().replace(".", "_"): col("indicator") == code for code in indicators
    }
    indicator_values = (
        lookups.read_indicators(spark, f"{lake_dir}/indicators")
        .groupBy("iso_code_3", "year")
        .agg(
            *[
                F.max(when(condition, col("value"))).alias(name)
                for name, condition in pivot_conditions.items()
            ]
        )
    )
    panel = test_counts.join(indicator_values, ["iso_code_3", "year"], "full").fillna(
        0, keys.TEST_TYPES
    )
    enriched_panel = panel.join(countries.drop("alpha_2"), "iso_code_3")
    return enriched_panel.select(
        "iso_code_3", "year", "country", *keys.TEST_TYPES, *pivot_conditions
    )
