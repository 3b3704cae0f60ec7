"""The rental chain's operational tables. All except payments are unique on their first column."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import InputTable

ADDRESS_COLUMNS = ["address", "address2", "district", "city", "country", "postal_code"]
_ADDRESS_FIELDS = ", ".join(f"{name} string" for name in [*ADDRESS_COLUMNS, "phone"])

PAYMENTS = InputTable(
    "film_payments",
    """
    payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint,
    amount decimal(5,2), payment_date timestamp_ntz
    """,
)
RENTALS = InputTable(
    "film_rentals",
    """
    rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint,
    return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz
    """,
)
INVENTORY = InputTable(
    "film_inventory",
    "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
)
FILMS = InputTable(
    "film_titles",
    """
    film_id bigint, title string, description string, release_year int, film_language string,
    original_language string, rental_duration int, rental_rate decimal(4,2), length int,
    replacement_cost decimal(5,2), rating string, special_features array<string>,
    categories array<string>,
    actors array<struct<actor_id bigint, first_name string, last_name string>>,
    last_update timestamp_ntz
    """,
)
CUSTOMERS = InputTable(
    "film_customers",
    f"""
    customer_id bigint, store_id bigint, first_name string, last_name string, email string,
    activebool boolean, create_date date, active int, {_ADDRESS_FIELDS}, last_update timestamp_ntz
    """,
)
STORES = InputTable(
    "film_stores",
    f"""
    store_id bigint, manager_staff_id bigint,
    manager struct<first_name string, last_name string, address string, city string,
                   country string, postal_code string, phone string>,
    {_ADDRESS_FIELDS}, last_update timestamp_ntz
    """,
)


@dataclass(frozen=True)
class RentalTables:
    """The six source tables, each loaded on access through ``load``."""

    load: Callable[[InputTable], DataFrame]

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> RentalTables:
        """Create an instance that reads the tables from ``data_dir``."""
        return cls(lambda table: table.read(spark, data_dir))

    @property
    def payments(self) -> DataFrame:
        return self.load(PAYMENTS)

    @property
    def rentals(self) -> DataFrame:
        return self.load(RENTALS)

    @property
    def inventory(self) -> DataFrame:
        return self.load(INVENTORY)

    @property
    def films(self) -> DataFrame:
        return self.load(FILMS)

    @property
    def customers(self) -> DataFrame:
        return self.load(CUSTOMERS)

    @property
    def stores(self) -> DataFrame:
        return self.load(STORES)
