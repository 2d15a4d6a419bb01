"""Field extraction, number parsing, tokenising and the reports built on them.

Every row and line in this file is made up for the tests.
"""

from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from kestrel.functions import fields
from kestrel.functions.exact import exact_sums, nearest_double, rounded_total
from kestrel.functions.numbers import format_label, round_amount
from kestrel.functions.text import tokenize_literal, tokenize_words
from kestrel.plans.orders import spend_by_customer
from kestrel.plans.weather import readings
from kestrel.plans.words import word_counts


def lines(spark, *values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no long, value string")


def test_positional_fields_and_counts(spark):
    df = lines(spark, "a|b|c", "x", "")
    got = fields.extract_fields(df, "value", "|", {"f0": 0, "f2": 2}).orderBy("line_no").collect()
    assert [(r.f0, r.f2) for r in got] == [("a", "c"), ("x", None), ("", None)]
    counts = df.select("line_no", fields.field_count("value", "|", 2).alias("c")).orderBy("line_no").collect()
    assert [r.c for r in counts] == [1, -1, -1]


def test_parse_number_strict_and_lenient(spark):
    df = spark.createDataFrame([("12",), ("x",)], "v string")
    assert [r.n for r in df.select(fields.parse_number("v", "int", strict=False).alias("n")).collect()] == [12, None]
    with pytest.raises(Exception):
        df.select(fields.parse_number("v", "int").alias("n")).collect()


def test_decimal_text_rule(spark):
    df = spark.createDataFrame([(v,) for v in ["37.19", "-5", "1.", ".5", "1e3", " 7", "", "4.1234"]], "v string")
    assert [r.ok for r in df.select(fields.is_decimal_text("v").alias("ok")).collect()] == [
        True, True, False, False, False, False, False, True,
    ]


def test_rounding_and_labels(spark):
    df = spark.createDataFrame([(2.675, 3)], "x double, n int")
    row = df.select(
        round_amount(F.lit(2.675).cast("decimal(10,3)"), 2).alias("r"),
        format_label(F.col("n"), " stars").alias("label"),
    ).first()
    assert float(row.r) == 2.68 and row.label == "3 stars"


def test_raw_words_keep_empty_pieces(spark):
    counts = {r.word: r.n for r in word_counts(tokenize_literal(lines(spark, "Go  go.", ""), "value")).collect()}
    assert counts == {"": 2, "Go": 1, "go.": 1}


def test_normalised_words_unicode(spark):
    counts = {r.word: r.n for r in word_counts(tokenize_words(lines(spark, "Über über, don't a_b x²."), "value")).collect()}
    assert counts == {"über": 2, "don": 1, "t": 1, "a_b": 1, "x²": 1, "": 1}


def test_word_order_is_count_then_word(spark):
    got = word_counts(tokenize_literal(lines(spark, "b a b c a"), "value")).collect()
    assert [(r.word, r.n) for r in got] == [("a", 2), ("b", 2), ("c", 1)]


def test_weather_parse_rules(spark):
    df = lines(
        spark,
        "A,20200101,TMIN,-5,,,E,", "A,20200102,TMIN,2", "A,20200101,TMAX,-9", "B,20200101,TMIN,0",
        "C,20200101,PRCP,4", "", "D,20200101,TMIN", "E,20200101, TMIN,3", "F,20200101,tmin,1.5", "G,1,TMIN,x",
    )
    r = readings(df)
    assert r.count() == 7
    tmin = {x.station: x.m for x in r.where("kind = 'TMIN'").groupBy("station").agg(F.min("reading").alias("m")).collect()}
    assert tmin == {"A": -5.0, "B": 0.0}


def test_spend_keeps_keys_as_text_and_rounds_late(spark):
    got = spend_by_customer(lines(spark, "7,x,0.10", "7,y,0.20", "07,z,5.00", "", "8,q,abc")).collect()
    assert [(r.customer, r.total) for r in got] == [("07", 5.0), ("7", 0.3)]


def test_spend_rounds_half_even_after_exact_sum(spark):
    got = spend_by_customer(lines(spark, "1,a,0.0025", "1,b,0.0100", "2,c,0.0150")).collect()
    assert [(r.customer, r.total) for r in got] == [("2", 0.02), ("1", 0.01)]


def test_small_aggregates_and_joins(spark):
    from kestrel.operators import aggregate, analyses
    from kestrel.operators.joins import broadcast_join

    df = spark.createDataFrame(
        [("a", 1, 2.5), ("a", 2, 1.5), ("b", 3, None), (None, 4, 4.0)], "k string, x int, v double"
    )
    assert aggregate.count_rows(df).first().n == 4
    assert aggregate.count_distinct_keys(df, "k").first().n == 2
    assert {r.k: r.total for r in aggregate.sum_by_key(df, "k", "x").collect()} == {"a": 3, "b": 3, None: 4}
    assert {r.k: r.minimum for r in aggregate.min_by_key(df, "k", "v").collect()} == {"a": 1.5, "b": None, None: 4.0}
    s = aggregate.interaction_summary(df, "k", "x").first()
    assert (s.users, s.items, s.rows) == (2, 4, 4)
    dim = spark.createDataFrame([("a", "A")], "k string, label string")
    assert [tuple(r) for r in broadcast_join(df, dim, "k").select("x", "label").orderBy("x").collect()] == [(1, "A"), (2, "A")]
    spend = spark.createDataFrame([("7", "0.105"), ("7", "0.100"), ("07", "5")], "c string, a string").select(
        "c", F.col("a").cast("decimal(10,3)").alias("a"))
    assert [(r.c, float(r.total)) for r in analyses.customer_spend(spend, "c", "a").collect()] == [("07", 5.0), ("7", 0.2)]


def test_sums_of_long_decimals_are_exact(spark):
    amounts = ["0.0050000000000001", "123456789012345678901234567", "-0.005", "0.015", "0.025", "-0.025", "1.5", "-7", "007.10",
               "-123456789012345678.999999999999999999999", "0." + "0" * 35 + "1"]
    rows = [(i % k, a) for k in (1, 3, 11) for i, a in enumerate(amounts)]
    rows = [(f"{k}", a) for k, a in rows]
    want = {}
    with localcontext() as exact:
        exact.prec = 90
        for k, a in rows:
            want[k] = want.get(k, Decimal(0)) + Decimal(a)
        rounded = {k: float(v.quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for k, v in want.items()}
    sums = spark.createDataFrame(rows, "k string, a string").groupBy("k").agg(*exact_sums("a"))
    got = sums.select("k", rounded_total().alias("r"), nearest_double().alias("d")).collect()
    assert {r.k: r.r for r in got} == rounded
    assert {r.k: r.d for r in got} == {k: float(v) for k, v in want.items()}
    with pytest.raises(Exception, match="too many digits"):
        spark.createDataFrame([("1" * 40,)], "a string").agg(*exact_sums("a")).collect()
