"""The wholesaler's operational tables. The first column is a unique key, except in ``lineitem``."""

from __future__ import annotations

from starloom.sources.tables import InputTable

LINEITEM = InputTable(
    "lineitem",
    """
    l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
    l_extendedprice double, l_discount double, l_tax double, l_returnflag string,
    l_linestatus string, l_shipdate timestamp_ntz
    """,
)
ORDERS = InputTable(
    "orders",
    """
    o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
    o_orderdate timestamp_ntz, o_orderpriority string
    """,
)
PART = InputTable(
    "part",
    """
    p_partkey bigint, p_name string, p_brand string, p_type string, p_size int,
    p_retailprice double
    """,
)
SUPPLIER = InputTable(
    "supplier", "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double"
)
CUSTOMER = InputTable(
    "customer",
    "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
)
NATION = InputTable("nation", "n_nationkey int, n_name string, n_regionkey int")
REGION = InputTable("region", "r_regionkey int, r_name string")
