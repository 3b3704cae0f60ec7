"""The four order reports on a loaded star schema. Both layouts give the same results.

Dates are filtered by key range, which unlike a join lets scans of the sorted fact table skip row
groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from starloom.months import Month, MonthRange
from starloom.operators.frames import union_all
from starloom.operators.joins import Dimension, join_bucketed, join_star, lookup
from starloom.orders.star import TABLES, without_layout
from starloom.storage.warehouse import Warehouse


def sum_small_discounts(warehouse: Warehouse, year: int) -> DataFrame:
    """Sum one year's discounts of 1% to 3% on line items with a quantity below 24."""
    line_items = _lines(warehouse, MonthRange(Month(year, 1), Month(year, 12)))
    is_eligible = col("lo_discount").between(0.01, 0.03) & (col("lo_quantity") < 24)
    return line_items.filter(is_eligible).agg(_total_discount())


def revenue_by_year_brand(
    warehouse: Warehouse, part_type: str, region: str
) -> DataFrame:
    """Sum revenue by year and brand for one part type and supplier region."""
    regions = warehouse.read("region").filter(col("r_name") == region)
    nations = warehouse.read("nation").join(
        regions, col("n_regionkey") == col("r_regionkey")
    )
    parts = warehouse.read("part").filter(col("p_type") == part_type)
    brands = parts.select("p_partkey", "p_brand").toDF("lo_partkey", "brand")
    years = (
        warehouse.read("dates")
        .select("d_datekey", "d_year")
        .toDF("lo_orderdate", "year")
    )
    line_items = join_star(
        join_bucketed(warehouse.read("lineorder"), brands, ["lo_partkey"]),
        _build_party_dimension(warehouse, "supplier", "suppkey", nations),
        Dimension(years, ["lo_orderdate"]),
    )
    return line_items.groupBy("year", "brand").agg(F.sum("lo_revenue").alias("revenue"))


def revenue_by_nation_pair(
    warehouse: Warehouse, months: MonthRange, nations: Sequence[str]
) -> DataFrame:
    """Sum revenue by year, customer nation and supplier nation for the given nations and months."""
    selected_nations = warehouse.read("nation").filter(
        col("n_name").isin(list(nations))
    )
    line_items = join_star(
        _lines(warehouse, months),
        _build_party_dimension(warehouse, "supplier", "suppkey", selected_nations),
        _build_party_dimension(warehouse, "customer", "custkey", selected_nations),
    )
    year = floor(col("lo_orderdate") / 10_000).cast("int").alias("year")
    grouped = line_items.groupBy(year, "customer_nation", "supplier_nation")
    return grouped.agg(F.sum("lo_revenue").alias("revenue"))


def discounts_by_date(warehouse: Warehouse) -> DataFrame:
    """Sum discounts by order date for line items with a matching part."""
    parts = warehouse.read("part").select(col("p_partkey").alias("lo_partkey"))
    line_items = join_bucketed(
        warehouse.read("lineorder"), parts, ["lo_partkey"], "left_semi"
    )
    return line_items.groupBy(col("lo_orderdate").alias("order_date_key")).agg(
        _total_discount()
    )


def compare_layouts(
    plain: Warehouse,
    tuned: Warehouse,
    year: int = 1997,
    part_type: str = "STANDARD",
    region: str = "AMERICA",
    months: MonthRange = MonthRange.parse("1997-12"),
    nations: Sequence[str] = ("NATION_8", "NATION_15"),
) -> DataFrame:
    """Union the discount, brand and nation reports of both stored layouts, which must match."""
    plain.create(map(without_layout, TABLES))
    tuned.create(TABLES)
    return union_all(
        df.withColumns({"layout": lit(layout), "report": lit(report)})
        for layout, warehouse in {"plain": plain, "tuned": tuned}.items()
        for report, df in {
            "discount": sum_small_discounts(warehouse, year).withColumn(
                "year", lit(year)
            ),
            "brand": revenue_by_year_brand(warehouse, part_type, region),
            "nations": revenue_by_nation_pair(warehouse, months, nations),
        }.items()
    ).select(
        "layout",
        "report",
        "year",
        "brand",
        "customer_nation",
        "supplier_nation",
        "revenue",
    )


def _lines(warehouse: Warehouse, months: MonthRange) -> DataFrame:
    first, last = (
        (month.year * 100 + month.month) * 100 for month in (months.first, months.last)
    )
    return warehouse.read("lineorder").filter(
        col("lo_orderdate").between(first + 1, last + 31)
    )


def _build_party_dimension(
    warehouse: Warehouse, party: str, key: str, nations: DataFrame
) -> Dimension:
    """Build the supplier or customer dimension for the given nations, with ``<party>_nation``."""
    parties = warehouse.read(party).select(f"{party[0]}_{key}", f"{party[0]}_nationkey")
    nation_names = nations.select("n_nationkey", col("n_name").alias(f"{party}_nation"))
    dimension_df = lookup(
        parties.toDF(f"lo_{key}", "n_nationkey"), nation_names, ["n_nationkey"]
    )
    return Dimension(dimension_df.drop("n_nationkey"), [f"lo_{key}"])


def _total_discount() -> Column:
    return F.sum(col("lo_extendedprice") * col("lo_discount")).alias("revenue")
