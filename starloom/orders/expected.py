"""DuckDB SQL that states what each order query returns. The tests compare the two."""

ORDER_DISCOUNT_REVENUE = """
    SELECT sum(l_extendedprice * l_discount) AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE year(o_orderdate) = 1997 AND l_discount BETWEEN 0.01 AND 0.03 AND l_quantity < 24
"""

ORDER_REVENUE_BY_YEAR_BRAND = """
    SELECT year(o_orderdate)::INT AS year, p_brand AS brand,
           sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    JOIN supplier ON l_suppkey = s_suppkey JOIN nation ON s_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE o_orderdate IS NOT NULL AND p_type = 'STANDARD' AND r_name = 'AMERICA' GROUP BY ALL
"""

ORDER_REVENUE_BY_NATION_PAIR = """
    SELECT cn.n_name AS customer_nation, sn.n_name AS supplier_nation,
           year(o_orderdate)::INT AS year, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey JOIN nation cn ON c_nationkey = cn.n_nationkey
    JOIN supplier ON l_suppkey = s_suppkey JOIN nation sn ON s_nationkey = sn.n_nationkey
    WHERE strftime(o_orderdate, '%Y-%m') = '1997-12'
      AND cn.n_name IN ('NATION_8', 'NATION_15') AND sn.n_name IN ('NATION_8', 'NATION_15')
    GROUP BY ALL
"""

ORDER_DISCOUNT_BY_DATE = """
    SELECT strftime(o_orderdate, '%Y%m%d')::INT AS order_date_key,
           sum(l_extendedprice * l_discount) AS revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
    WHERE o_orderdate IS NOT NULL GROUP BY ALL
"""
