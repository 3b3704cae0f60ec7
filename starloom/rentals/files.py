"""Read payment and film CSV exports, and write payments partitioned by month."""

from __future__ import annotations

import logging
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnull, lit, nullif

from starloom.functions.brace_lists import parse_brace_list
from starloom.functions.times import format_month
from starloom.months import MonthRange
from starloom.rentals.tables import PAYMENTS
from starloom.session import run_concurrently
from starloom.sources.csv_files import CsvFormat
from starloom.storage.files import Folder
from starloom.storage.lake import read_table, write_table

logger = logging.getLogger(__name__)

PAYMENT_CSV = CsvFormat(separator=";", multiline=False)
FILM_CSV = CsvFormat(header=False, keep_empty=True)


class PartitionedPayments(NamedTuple):
    """The input payments, split into rows stored in a monthly partition and rejected rows."""

    stored: DataFrame
    refused: DataFrame


def read_payment_csv(
    spark: SparkSession,
    path: str,
    schema_mode: Literal["declared", "inferred", "text"] = "declared",
) -> DataFrame:
    """Read semicolon-delimited payments. Only the declared schema reads exact decimal amounts."""
    if schema_mode == "declared":
        return PAYMENT_CSV.read(spark, path, PAYMENTS.columns)
    return PAYMENT_CSV.read_undeclared(
        spark, path, infer_types=schema_mode == "inferred"
    )


def load_film_features(
    spark: SparkSession, source: str | list[str], table_dir: str
) -> DataFrame:
    """Load film CSV files into a table, parsing brace-delimited feature lists into arrays."""
    raw_films = FILM_CSV.read(
        spark, source, "film_id bigint, title string, special_features string"
    )
    features = parse_brace_list(nullif("special_features", lit("")))
    films = raw_films.withColumn("special_features", features).withColumn(
        "feature_count", array_size("special_features")
    )
    write_table(films, table_dir)
    return read_table(spark, table_dir, films.schema)


def partition_payments(
    payments: DataFrame, months: MonthRange, output_dir: str
) -> PartitionedPayments:
    """Write monthly partitions to ``payments``; null or out-of-range dates go to ``refused``."""
    spark = payments.sparkSession
    in_range = months.covers(col("payment_date"))
    accepted = payments.filter(in_range).withColumn(
        "partition_month", format_month(col("payment_date"))
    )
    rejected = payments.filter(~in_range | isnull("payment_date"))
    run_concurrently(
        spark,
        lambda: write_table(accepted, f"{output_dir}/payments", ["partition_month"]),
        lambda: write_table(rejected, f"{output_dir}/refused"),
    )
    _add_empty_partitions(payments, months, f"{output_dir}/payments")
    rejected_table = read_table(spark, f"{output_dir}/refused", payments.schema)
    if rejected_count := rejected_table.count():
        logger.warning(
            "%d payments fit no partition; see %s/refused", rejected_count, output_dir
        )
    return PartitionedPayments(
        read_table(spark, f"{output_dir}/payments", accepted.schema), rejected_table
    )


def _add_empty_partitions(
    payments: DataFrame, months: MonthRange, table_dir: str
) -> None:
    """Write an empty partition for each month without payments, so its path is still readable."""
    existing_partitions = Folder(payments.sparkSession, table_dir).names()
    for partition in (f"partition_month={month}" for month in months):
        if partition not in existing_partitions:
            write_table(payments.limit(0), f"{table_dir}/{partition}")
