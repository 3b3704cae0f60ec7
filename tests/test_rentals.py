from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from starloom.months import MonthRange
from starloom.operators.keys import find_orphan_keys, find_duplicate_keys
from starloom.rentals import (
    accounts,
    casts,
    files,
    queries,
    revenue,
    sql_functions,
    star,
)
from starloom.rentals.normalized import denormalize_tables
from starloom.rentals.sales import sales
from starloom.rentals.search import FilmSearchIndex
from starloom.rentals.tables import RentalTables
from tests.awkward_data import write_lines
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def tables(spark, awkward_dir) -> RentalTables:
    return RentalTables.in_folder(spark, awkward_dir)


def test_star_loads_or_rejects_every_payment(warehouse, tables):
    load_result = star.build_star(warehouse, tables, date(2017, 7, 15))

    reasons = [
        reason
        for (reason,) in collect_sorted_rows(load_result.refused.select("missing"))
    ]
    assert reasons == ["copy", "customer", "film", "rental", "store"]
    keys = [
        key for (key,) in collect_sorted_rows(load_result.sales.select("sales_key"))
    ]
    assert keys == list(range(1, tables.payments.count() - len(reasons) + 1))
    for name in ["date", "customer", "movie", "store"]:
        assert find_orphan_keys(
            load_result.sales, warehouse.read(f"dim_{name}"), [f"{name}_key"]
        ).isEmpty()
    store = warehouse.read("dim_store").filter("store_key = 1").first()
    assert (store.manager_last_name, store.start_date) == ("Bo", date(2017, 7, 15))
    assert collect_sorted_rows(
        star.read_sales_from_star(warehouse)
    ) == collect_sorted_rows(sales(tables))


def test_denormalizes_source_tables(spark):
    name_schema = "first_name string, last_name string"
    film_schema = """film_id int, title string, description string, release_year int, rental_duration int,
        rental_rate double, length int, replacement_cost double, rating string,
        special_features array<string>, language_id smallint, original_language_id smallint"""
    database = {
        "country": ("country_id int, country string", [(1, "North")]),
        "city": (
            "city_id int, city string, country_id smallint",
            [(1, "Port", 1), (2, "Bay", 1)],
        ),
        "address": (
            "address_id int, city_id int, address string, address2 string, district string,"
            " postal_code string, phone string",
            [(1, 1, "1 Way"), (2, 2, "2 Way")],
        ),
        "staff": (f"staff_id int, address_id int, {name_schema}", [(7, 2, "Al", "Bo")]),
        "store": (
            "store_id int, address_id int, manager_staff_id int",
            [(1, 1, 7), (2, 1, 8)],
        ),
        "language": ("language_id int, name string", [(1, "Norn"), (2, "Pict")]),
        "film": (
            film_schema,
            [dict(film_id=n, language_id=1, original_language_id=n) for n in (2, 3)],
        ),
        "category": ("category_id int, name string", [(1, "Sea"), (2, "Art")]),
        "film_category": ("film_id int, category_id int", [(2, 1), (2, 2)]),
        "actor": (f"actor_id int, {name_schema}", [(1, "Zel", "Orm")]),
        "film_actor": ("film_id int, actor_id int", [(3, 1)]),
    }

    def read_table(table: str):
        schema, rows = database[table]
        return make_df(spark, rows, f"{schema}, last_update timestamp_ntz")

    denormalized = denormalize_tables(read_table)
    stores_df = denormalized.stores.selectExpr(
        "store_id", "city", "country", "manager.city AS home"
    )
    assert collect_sorted_rows(stores_df) == [
        (1, "Port", "North", "Bay"),
        (2, "Port", "North", None),
    ]
    film_columns = [
        "film_id",
        "film_language",
        "original_language",
        "categories",
        "actors.last_name",
    ]
    assert collect_sorted_rows(denormalized.films.select(*film_columns)) == [
        (2, "Norn", "Pict", ["Art", "Sea"], None),
        (3, "Norn", None, None, ["Orm"]),
    ]


def test_normalized_cast_tables_have_unique_keys_and_keep_films_without_cast(
    warehouse, tables
):
    casts.normalize_casts(warehouse, tables.films)
    primary_keys = {
        "films": "film_id",
        "film_cast": "film_id position",
        "languages": "language_id",
    }
    for table, key in primary_keys.items():
        assert find_duplicate_keys(warehouse.read(table), key.split()).isEmpty()
    assert warehouse.read("films").count() == tables.films.count()


def test_title_report_is_sorted(spark, awkward_dir):
    rows = [
        row[:3]
        for row in queries.revenue_title_city_month(spark, awkward_dir).collect()
    ]
    assert len(rows) > 1 and rows == sorted(rows)


def test_stored_and_rejected_payments_reconcile_with_input(spark, tables, tmp_path):
    months = MonthRange.parse("2017-01..2017-06")
    stored_df, rejected_df = files.partition_payments(
        tables.payments, months, str(tmp_path)
    )

    assert collect_sorted_rows(
        stored_df.drop("partition_month").union(rejected_df)
    ) == collect_sorted_rows(tables.payments)
    row_counts = [
        spark.read.parquet(f"{tmp_path}/payments/partition_month={m}").count()
        for m in months
    ]
    assert row_counts == [4, 0, 1, 8, 0, 1]


def test_reads_payment_csv_with_explicit_inferred_and_string_schemas(spark, tmp_path):
    header = "payment_id;customer_id;staff_id;rental_id;amount;payment_date"
    lines = [
        "1;1;1;1;0.10;2017-01-31 23:59:59.999999",
        "2;1;1;1;5.00;2017-02-01 00:00:00.000000",
    ]
    path = write_lines(tmp_path / "payments.csv", [header, *lines])

    report = revenue.aggregate_by_month(files.read_payment_csv(spark, path)).collect()
    assert list(map(tuple, report)) == [
        (2, Decimal("5.00"), 1),
        (1, Decimal("0.10"), 1),
    ]
    assert (
        dict(files.read_payment_csv(spark, path, "inferred").dtypes)["amount"]
        == "double"
    )
    assert (
        dict(files.read_payment_csv(spark, path, "text").dtypes)["amount"] == "string"
    )


def test_parses_postgres_array_literals_in_film_csv(spark, tmp_path):
    first_path = write_lines(
        tmp_path / "a.csv", ['1,SALT,"{Outtakes,""Maps, Notes"",NULL}"', "2,B,{}"]
    )
    second_path = write_lines(tmp_path / "b.csv", ["3,C,"])
    assert collect_sorted_rows(
        files.load_film_features(
            spark, [first_path, second_path], str(tmp_path / "films")
        )
    ) == [
        (1, "SALT", ["Outtakes", "Maps, Notes", None], 3),
        (2, "B", [], 0),
        (3, "C", None, None),
    ]


def test_sets_last_update_only_for_updated_customers(spark, tables, tmp_path):
    table = accounts.customer_table(spark, str(tmp_path))
    table.merge(tables.customers)
    keys_df = make_df(spark, [(2,), (2,), (99,)], "customer_id bigint")
    now = datetime(2017, 7, 15)
    for _ in range(2):
        stored_df = accounts.update_customers(table, keys_df, {"active": lit(0)}, now)

    assert collect_sorted_rows(stored_df.drop("last_update")) == collect_sorted_rows(
        tables.customers.drop("last_update")
    )
    timestamps = collect_sorted_rows(stored_df.select("customer_id", "last_update"))
    assert timestamps == [(1, datetime(2017, 4, 1)), (2, now), (3, None)]


@pytest.mark.parametrize("limits", [(0, Decimal(15)), (3, Decimal(0))])
def test_rejects_zero_reward_threshold(tables, limits):
    with pytest.raises(ValueError, match="above zero"):
        accounts.find_reward_customers(tables, date(2017, 7, 15), *limits)


def test_sql_views_and_functions(spark, awkward_dir, tables):
    sql_functions.register_report_views(tables)
    sql_functions.register_balance_function(spark, tables, datetime(2017, 6, 1))
    queries.film_stock_by_store(spark, awkward_dir)
    queries.rewards_report(spark, awkward_dir)
    expected = {
        "SELECT * FROM film_in_stock(1, 1)": [(5,)],
        "SELECT * FROM film_not_in_stock(1, 1)": [(1,)],
        "SELECT inventory_in_stock(1), inventory_held_by_customer(1)": [(False, 2)],
        "SELECT customer_balance(2)": [(Decimal("-8.02"),)],
        "SELECT film_info FROM actor_info WHERE actor_id = 1": [
            ("Art: SALT, Sea: SALT, SALT",)
        ],
        "SELECT last_day_of_month(TIMESTAMP_NTZ '2020-02-01 00:00')": [
            (date(2020, 2, 29),)
        ],
    }
    assert {sql: collect_sorted_rows(spark.sql(sql)) for sql in expected} == expected


def test_full_text_search(spark, tables, tmp_path):
    search_index = FilmSearchIndex(spark, str(tmp_path))
    search_index.index_terms(tables.films)
    search_index.index_stems()

    assert collect_sorted_rows(
        search_index.find(["the", "HALF-lit"]).select("film_id")
    ) == [(1,)]
    assert search_index.find(["the"]).isEmpty()
    assert search_index.find_stemmed(["fate", "absent"]).isEmpty()
    matches_df = search_index.find_stemmed(["Fates", "harboring"])
    assert collect_sorted_rows(matches_df.select("film_id", "matched_terms")) == [
        (1, "fate, harbor"),
        (3, "fate, harbors"),
        (5, "fate, harbor"),
    ]


def test_stemmed_search_query_matches_plurals(spark, awkward_dir):
    matches_df = queries.film_fulltext_stemmed(spark, awkward_dir)
    assert collect_sorted_rows(matches_df.select("film_id")) == [(1,), (3,), (5,)]
