"""The four order reports, computed from the operational tables in a data directory.

Every filter is applied to its source table before the join to the line items. The smallest tables
are joined first, so that few line items remain by the time the orders join needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.times import date_key
from starloom.months import Month, MonthRange
from starloom.operators.joins import Dimension, join_star
from starloom.orders.tables import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    REGION,
    SUPPLIER,
)


def order_discount_revenue(
    spark: SparkSession,
    data_dir: str,
    year: int = 1997,
    min_discount: float = 0.01,
    max_discount: float = 0.03,
    quantity_below: float = 24,
) -> DataFrame:
    """Sum one year's discounts on line items within the discount range and quantity limit."""
    whole_year = MonthRange(Month(year, 1), Month(year, 12))
    orders = ORDERS.read(spark, data_dir).filter(whole_year.covers(col("o_orderdate")))
    line_items = LINEITEM.read(spark, data_dir).filter(
        col("l_discount").between(min_discount, max_discount)
        & (col("l_quantity") < quantity_below)
    )
    return join_star(line_items, _linked(orders, "o_orderkey", "l_orderkey")).agg(
        _total_discount()
    )


def order_revenue_by_year_brand(
    spark: SparkSession,
    data_dir: str,
    part_type: str = "STANDARD",
    region: str = "AMERICA",
) -> DataFrame:
    """Sum revenue by year and brand for one part type and supplier region."""
    regions = REGION.read(spark, data_dir).filter(col("r_name") == region)
    nations = join_star(
        NATION.read(spark, data_dir), _linked(regions, "r_regionkey", "n_regionkey")
    )
    suppliers = join_star(
        SUPPLIER.read(spark, data_dir), _linked(nations, "n_nationkey", "s_nationkey")
    )
    parts = PART.read(spark, data_dir).filter(col("p_type") == part_type)
    orders = ORDERS.read(spark, data_dir).filter(col("o_orderdate").isNotNull())
    line_items = join_star(
        LINEITEM.read(spark, data_dir),
        _linked(suppliers, "s_suppkey", "l_suppkey"),
        _linked(parts, "p_partkey", "l_partkey", brand=col("p_brand")),
        _linked(orders, "o_orderkey", "l_orderkey", year=F.year("o_orderdate")),
    )
    return line_items.groupBy("year", "brand").agg(_net_revenue())


def order_revenue_by_nation_pair(
    spark: SparkSession,
    data_dir: str,
    months: MonthRange = MonthRange.parse("1997-12"),
    nations: Sequence[str] = ("NATION_8", "NATION_15"),
) -> DataFrame:
    """Sum revenue by customer nation, supplier nation and year for the given nations and months."""
    selected_nations = NATION.read(spark, data_dir).filter(
        col("n_name").isin(list(nations))
    )
    customers = join_star(
        CUSTOMER.read(spark, data_dir),
        _linked(selected_nations, "n_nationkey", "c_nationkey", nation=col("n_name")),
    )
    suppliers = join_star(
        SUPPLIER.read(spark, data_dir),
        _linked(selected_nations, "n_nationkey", "s_nationkey", nation=col("n_name")),
    )
    orders = join_star(
        ORDERS.read(spark, data_dir).filter(months.covers(col("o_orderdate"))),
        _linked(customers, "c_custkey", "o_custkey", nation=col("nation")),
    )
    order_attributes = {"customer_nation": col("nation"), "year": F.year("o_orderdate")}
    line_items = join_star(
        LINEITEM.read(spark, data_dir),
        _linked(suppliers, "s_suppkey", "l_suppkey", supplier_nation=col("nation")),
        _linked(orders, "o_orderkey", "l_orderkey", **order_attributes),
    )
    return line_items.groupBy("customer_nation", "supplier_nation", "year").agg(
        _net_revenue()
    )


def order_discount_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum discounts by order date for line items with a matching part."""
    orders = ORDERS.read(spark, data_dir).filter(col("o_orderdate").isNotNull())
    line_items = join_star(
        LINEITEM.read(spark, data_dir),
        _linked(PART.read(spark, data_dir), "p_partkey", "l_partkey"),
        _linked(
            orders,
            "o_orderkey",
            "l_orderkey",
            order_date_key=date_key(col("o_orderdate")),
        ),
    )
    return line_items.groupBy("order_date_key").agg(_total_discount())


def _linked(
    df: DataFrame, key: str, foreign_key: str, **attributes: Column
) -> Dimension:
    """Build a dimension with the given attributes and ``key`` aliased to ``foreign_key``.

    Without attributes it uses a semi join, so the result is known to be no larger than the input.
    """
    attribute_cols = [value.alias(name) for name, value in attributes.items()]
    dimension_df = df.select(col(key).alias(foreign_key), *attribute_cols)
    return Dimension(
        dimension_df, [foreign_key], "inner" if attributes else "left_semi"
    )


def _total_discount() -> Column:
    return F.sum(col("l_extendedprice") * col("l_discount")).alias("revenue")


def _net_revenue() -> Column:
    return F.sum(col("l_extendedprice") * (1 - col("l_discount"))).alias("revenue")
