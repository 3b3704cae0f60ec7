"""Product reviews: CSV-to-Parquet conversion and a report of the top-rated titles."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, desc

from starloom.sources.csv_files import CsvFormat
from starloom.storage.lake import read_table, write_table

REVIEW_CSV = CsvFormat(header=False, keep_empty=True)
REVIEW_COLUMNS = (
    "product_id bigint, product_title string, review_date date, review_rating int"
)


def convert_to_columnar(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    columns: str = REVIEW_COLUMNS,
    compression: str = "zstd",
    multiline: bool = False,
) -> DataFrame:
    """Convert headerless review CSV files with the DDL schema ``columns`` to compressed Parquet.

    Set ``multiline`` only if values may contain line breaks, since it makes the files unsplittable.
    """
    df = replace(REVIEW_CSV, multiline=multiline).read(spark, source_dir, columns)
    write_table(df, table_dir, compression=compression)
    return read_table(spark, table_dir, columns)


def top_rated(reviews: DataFrame, year: int, k: int = 20) -> DataFrame:
    """Return the top ``k`` titles by average rating in a year. Break ties by ascending title."""
    return (
        reviews.filter(col("review_date").between(date(year, 1, 1), date(year, 12, 31)))
        .groupBy("product_title")
        .agg(avg("review_rating").alias("avg_rating"))
        .orderBy(desc("avg_rating"), "product_title")
        .limit(k)
    )
