"""Reports over line items, parts and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import checked_arithmetic
from tidepool.operators.relational import bbox_diagonal as diagonal_of
from tidepool.operators.relational import cheapest_per_group as cheapest
from tidepool.operators.sequences import fifo_allocate as allocate
from tidepool.session import read_table, spread


def cheapest_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible line items (part type not PROMO) at the lowest quantity of their (size, line number) group."""
    parts = read_table(spark, tables_dir, "part").where(F.col("p_type") != "PROMO").select("p_partkey", "p_size")
    items = read_table(spark, tables_dir, "lineitem").select("l_orderkey", "l_partkey", "l_linenumber", "l_quantity")
    joined = items.join(parts, items["l_partkey"] == parts["p_partkey"], "inner")
    best = cheapest(joined, ["p_size", "l_linenumber"], "l_quantity")
    return best.select("l_orderkey", "l_partkey", "l_linenumber", "p_size", "l_quantity").orderBy(
        F.col("l_linenumber").desc(), F.col("p_size").desc()
    )


CHEAPEST_PER_GROUP_SQL = """
WITH items AS (
  SELECT l.l_orderkey, l.l_partkey, l.l_linenumber, p.p_size, l.l_quantity
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE p.p_type <> 'PROMO' AND l.l_quantity IS NOT NULL AND p.p_size IS NOT NULL AND l.l_linenumber IS NOT NULL),
m AS (SELECT p_size, l_linenumber, min(l_quantity) AS q FROM items GROUP BY p_size, l_linenumber)
SELECT i.* FROM items i
JOIN m ON i.p_size = m.p_size AND i.l_linenumber = m.l_linenumber AND i.l_quantity = m.q
ORDER BY l_linenumber DESC, p_size DESC
"""


def fifo_allocate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve line items as one-unit requests per part in ship order while the part's size lasts."""
    items = spread(read_table(spark, tables_dir, "lineitem").select(
        "l_partkey", "l_shipdate", "l_orderkey", "l_linenumber", "l_extendedprice"
    ))
    order = [F.col(c).asc_nulls_first() for c in ("l_shipdate", "l_orderkey", "l_linenumber", "l_extendedprice")]
    return allocate(items, read_table(spark, tables_dir, "part"), "l_partkey", order, "l_extendedprice",
                    "p_partkey", "p_size")


FIFO_ALLOCATE_SQL = """
WITH r AS (
  SELECT l.l_extendedprice, p.p_size,
         row_number() OVER (PARTITION BY l.l_partkey ORDER BY l.l_shipdate NULLS FIRST, l.l_orderkey NULLS FIRST,
                            l.l_linenumber NULLS FIRST, l.l_extendedprice NULLS FIRST) AS rn
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey
  WHERE p.p_size > 0)
SELECT CAST(count(*) AS BIGINT) AS served, CAST(coalesce(sum(l_extendedprice), 0) AS DOUBLE) AS earned
FROM r WHERE rn <= p_size
"""


def with_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order key and customer key with their exact 64-bit sum, difference and product."""
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_custkey")
    ops = checked_arithmetic("o_orderkey", "o_custkey")
    return orders.select(
        "o_orderkey", "o_custkey", ops["plus"].alias("a_plus_b"), ops["minus"].alias("a_minus_b"),
        ops["times"].alias("a_times_b"),
    )


WITH_ARITHMETIC_SQL = """
SELECT o_orderkey, o_custkey, o_orderkey + o_custkey AS a_plus_b, o_orderkey - o_custkey AS a_minus_b,
       o_orderkey * o_custkey AS a_times_b
FROM orders
"""


def bbox_diagonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagonal of the bounding box of (p_size, p_retailprice) over all parts."""
    return diagonal_of(read_table(spark, tables_dir, "part"), "p_size", "p_retailprice")


BBOX_DIAGONAL_SQL = """
SELECT round(sqrt(power(max(p_size) - min(p_size), 2) + power(max(p_retailprice) - min(p_retailprice), 2)), 4)
       AS diagonal
FROM part
"""
