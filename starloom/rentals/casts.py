"""Build film cast lists, actor filmographies and normalized cast tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    explode_outer,
    inline,
    lit,
    size,
    transform,
)

from starloom.functions.text import (
    capitalize,
    distinct_non_null,
    full_name,
    group_concat,
    sorted_join,
)
from starloom.operators.joins import lookup
from starloom.operators.normal_forms import extract_lookup, flatten_list, split_parent
from starloom.session import run_concurrently
from starloom.storage.warehouse import Warehouse

_ACTOR_COLUMNS = ["actor_id", "first_name", "last_name"]


def build_cast_lists(films: DataFrame) -> DataFrame:
    """Return plain and capitalized cast strings per film and category, without a shuffle."""
    valid_actors = F.filter(
        "actors", lambda a: a["first_name"].isNotNull() & a["last_name"].isNotNull()
    )

    def format_name(actor: Column) -> Column:
        return full_name(actor["first_name"], actor["last_name"])

    def format_capitalized_name(actor: Column) -> Column:
        return concat(capitalize(actor["first_name"]), capitalize(actor["last_name"]))

    films_with_cast = films.filter(size(valid_actors) > 0).withColumns(
        {
            "actors": sorted_join(transform(valid_actors, format_name)),
            "actors_capitalized": sorted_join(
                transform(valid_actors, format_capitalized_name)
            ),
        }
    )
    return films_with_cast.select(
        "film_id",
        explode(distinct_non_null(col("categories"))).alias("category"),
        "title",
        "description",
        col("rental_rate").alias("price"),
        "length",
        "rating",
        "actors",
        "actors_capitalized",
    )


def build_filmographies(films: DataFrame) -> DataFrame:
    """Concatenate each actor's titles by category; ``film_info`` is null if none has a category."""
    roles = (
        films.select("title", "categories", inline(distinct_non_null(col("actors"))))
        .filter(col("actor_id").isNotNull())
        .withColumn("category", explode_outer(distinct_non_null(col("categories"))))
    )
    category_entry = concat("category", lit(": "), group_concat(col("title")))
    titles_by_category = roles.groupBy(*_ACTOR_COLUMNS, "category").agg(
        category_entry.alias("entry")
    )
    return titles_by_category.groupBy(*_ACTOR_COLUMNS).agg(
        group_concat(col("entry")).alias("film_info")
    )


def normalize_casts(warehouse: Warehouse, films: DataFrame) -> None:
    """Overwrite ``film_cast_flat`` and normalized ``films``, ``film_cast`` and ``languages``."""
    nested = films.select("film_id", "title", "film_language", "actors")
    flattened = warehouse.replace("film_cast_flat", flatten_list(nested, "actors"))
    film_attributes, cast_entries = split_parent(
        flattened, ["film_id"], ["title", "film_language"]
    )

    def write_films_and_languages() -> None:
        film_rows, languages = extract_lookup(
            film_attributes, "film_language", "language_id"
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace("films", film_rows),
            lambda: warehouse.replace("languages", languages),
        )

    run_concurrently(
        warehouse.spark,
        write_films_and_languages,
        lambda: warehouse.replace("film_cast", cast_entries.dropna(subset="position")),
    )


def denormalize_casts(warehouse: Warehouse) -> DataFrame:
    """Join the three normalized tables into one row per cast entry."""
    films = lookup(
        warehouse.read("films"), warehouse.read("languages"), ["language_id"], "left"
    )
    return lookup(warehouse.read("film_cast"), films, ["film_id"]).select(
        "film_id", "position", "title", "language_id", "film_language", *_ACTOR_COLUMNS
    )
