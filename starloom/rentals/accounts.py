"""Customer balances, reward eligibility, contact lists and record updates."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from starloom.functions.numbers import MONEY_TYPE, money_sum
from starloom.functions.text import full_name
from starloom.functions.times import timestamp_ntz_lit, whole_days_between
from starloom.months import Month, MonthRange
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup
from starloom.operators.merge import KeepLast, update_matching
from starloom.rentals.tables import RentalTables
from starloom.storage.keyed import KeyedTable

LATE_FEE_PER_DAY = Decimal("1.00")
REWARD_MONTHS_BACK = 3


def balances(tables: RentalTables, as_of: datetime) -> DataFrame:
    """Compute customer balances (rental fees + late fees - payments) through ``as_of``, inclusive.

    Late fees apply only to returned rentals, for each full day beyond the film's rental duration.
    """
    rental_terms = lookup(
        tables.inventory.select("inventory_id", "film_id"),
        tables.films.select("film_id", "rental_rate", "rental_duration"),
        ["film_id"],
    )
    rentals = tables.rentals.filter(col("rental_date") <= timestamp_ntz_lit(as_of))
    days_rented = whole_days_between(col("rental_date"), col("return_date"))
    days_late = greatest(days_rented - col("rental_duration"), lit(0))
    charges = lookup(rentals, rental_terms, ["inventory_id"]).select(
        "customer_id",
        col("rental_rate").alias("rental_fees"),
        (days_late * LATE_FEE_PER_DAY).cast(MONEY_TYPE).alias("late_fees"),
    )
    payments = tables.payments.filter(
        col("payment_date") <= timestamp_ntz_lit(as_of)
    ).select("customer_id", col("amount").alias("payments"))

    amount_columns = ["rental_fees", "late_fees", "payments"]
    ledger = union_all([charges, payments])
    totals = ledger.groupBy("customer_id").agg(
        *[F.sum(c).alias(c) for c in amount_columns]
    )
    accounts = tables.customers.join(totals, "customer_id", "left").select(
        "customer_id",
        *[coalesce(c, lit(0)).cast(MONEY_TYPE).alias(c) for c in amount_columns],
    )
    balance = col("rental_fees") + col("late_fees") - col("payments")
    return accounts.withColumn("balance", balance.cast(MONEY_TYPE))


def find_reward_customers(
    tables: RentalTables, report_date: date, min_purchases: int, min_amount: Decimal
) -> DataFrame:
    """Return customers exceeding both thresholds in the calendar month three months earlier."""
    if min_purchases <= 0 or min_amount <= 0:
        raise ValueError("both reward limits must be above zero")
    month = Month.of(report_date) - REWARD_MONTHS_BACK
    eligible_customers = (
        tables.payments.filter(MonthRange(month, month).covers(col("payment_date")))
        .groupBy("customer_id")
        .agg(count("*").alias("purchases"), money_sum("amount").alias("total_amount"))
        .filter((col("purchases") > min_purchases) & (col("total_amount") > min_amount))
    )
    contact_columns = ["customer_id", "store_id", "first_name", "last_name", "email"]
    return tables.customers.select(*contact_columns).join(
        eligible_customers, "customer_id"
    )


def customer_list(customers: DataFrame) -> DataFrame:
    """Return customer contact details, with ``notes`` set to "active" for active customers."""
    notes = when(col("activebool"), "active").otherwise("")
    return _select_contacts(customers, "customer", "customer_id", notes)


def staff_list(stores: DataFrame) -> DataFrame:
    """Return each store manager's contact details, including their home address."""
    managers = stores.dropna(subset="manager").select(
        "manager_staff_id", "store_id", "manager.*"
    )
    return _select_contacts(
        managers, "staff", "manager_staff_id", lit(None).cast("string")
    )


def customer_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the customer table. Upserts keep each customer's latest row by ``last_update``."""
    return KeyedTable(spark, path, KeepLast(["customer_id"], order=["last_update"]))


def update_customers(
    table: KeyedTable,
    target_customers: DataFrame,
    changes: Mapping[str, Column],
    updated_at: datetime,
) -> DataFrame:
    """Apply ``changes`` and set ``last_update`` for ``target_customers`` only; return the table."""
    assignments = {**changes, "last_update": timestamp_ntz_lit(updated_at)}
    table.rewrite(
        lambda existing: update_matching(
            existing, target_customers.select("customer_id"), assignments
        )
    )
    return table.read()


def _select_contacts(
    df: DataFrame, contact_type: str, id_column: str, notes: Column
) -> DataFrame:
    return df.select(
        lit(contact_type).alias("kind"),
        col(id_column).alias("id"),
        "store_id",
        full_name(col("first_name"), col("last_name")).alias("name"),
        "address",
        col("postal_code").alias("zip_code"),
        "phone",
        "city",
        "country",
        notes.alias("notes"),
    )
