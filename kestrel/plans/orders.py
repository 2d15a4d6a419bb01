"""Customer spend from raw order lines (``order_lines``).

A line is ``customer,item,amount``; extra commas may sit in the middle, so the amount
is the last field and the item the one before it.  The customer is the first field as
text, untrimmed: ``07``, `` 7`` and ``7`` are different customers.  Amounts are read as
exact decimals and summed exactly; rounding happens only after summing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.exact import exact_sums, rounded_total, total_order
from kestrel.functions.fields import is_decimal_text, split_on
from kestrel.sources.tables import read_table


def order_fields_of(lines: DataFrame) -> DataFrame:
    """``(line_no, customer, item, amount_text, parsed)`` for every line."""
    parts = split_on("value", ",")
    return lines.select(
        "line_no",
        F.get(parts, 0).alias("customer"),
        F.try_element_at(parts, F.lit(-2)).alias("item"),
        F.try_element_at(parts, F.lit(-1)).alias("amount_text"),
    ).withColumn("parsed", is_decimal_text("amount_text"))


def spend_by_customer(lines: DataFrame) -> DataFrame:
    """``(customer, total)`` largest unrounded total first, ties by customer; ``total``
    rounded half to even to cents after the exact sum."""
    fields = order_fields_of(lines).where("parsed")
    sums = fields.groupBy("customer").agg(*exact_sums("amount_text"))
    ordered = sums.orderBy(*[c.desc() for c in total_order()], F.col("customer").asc())
    return ordered.select("customer", rounded_total().alias("total"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_by_customer(read_table(spark, data_dir, "order_lines"))


_PARSED_SQL = r"""
WITH p AS (SELECT line_no, string_split(value, ',') AS f FROM order_lines),
o AS (SELECT line_no, f[1] AS customer, f[len(f)] AS amount FROM p
      WHERE regexp_full_match(f[len(f)], '-?[0-9]+(\.[0-9]+)?'))
"""

CUSTOMER_SPEND_SQL = _PARSED_SQL + """
SELECT customer, CAST(round_even(sum(CAST(amount AS DECIMAL(38, 12))), 2) AS DOUBLE) AS total
FROM o GROUP BY customer ORDER BY sum(CAST(amount AS DECIMAL(38, 12))) DESC, customer
"""


def order_and_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: parsed order lines, distinct customer texts among them, skipped lines."""
    fields = order_fields_of(read_table(spark, data_dir, "order_lines"))
    return fields.agg(
        F.count(F.when(F.col("parsed"), 1)).alias("orders"),
        F.count_distinct(F.when(F.col("parsed"), F.col("customer"))).alias("customers"),
        F.count(F.when(~F.col("parsed"), 1)).alias("skipped"),
    )


ORDER_AND_CUSTOMER_COUNTS_SQL = _PARSED_SQL + """
SELECT count(*) AS orders, count(DISTINCT customer) AS customers,
       (SELECT count(*) FROM order_lines) - count(*) AS skipped FROM o
"""


def order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into customer, item and amount (NULL unless a decimal number)."""
    fields = order_fields_of(read_table(spark, data_dir, "order_lines"))
    return fields.select(
        "line_no", "customer", "item",
        F.when(F.col("parsed"), F.col("amount_text").cast("double")).alias("amount"),
    )


ORDER_FIELDS_SQL = r"""
WITH p AS (SELECT line_no, string_split(value, ',') AS f FROM order_lines)
SELECT line_no, f[1] AS customer, CASE WHEN len(f) >= 2 THEN f[len(f) - 1] END AS item,
       CASE WHEN regexp_full_match(f[len(f)], '-?[0-9]+(\.[0-9]+)?') THEN CAST(f[len(f)] AS DOUBLE) END AS amount
FROM p
"""
