"""Column expressions: rates, discounts, payment values, digits and ids."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from dukkan.functions import (apply_discount, new_id, payment_in_debt_currency,
                              round2, dec4, usd_rate)


def test_usd_rate_rules(spark):
    rows = [(1.25, "EUR", 1.25), (0.0, "USD", 1.0), (None, None, 1.0), (-2.0, "EUR", None),
            (None, "SAR", None), (0.5, None, 0.5)]
    df = spark.createDataFrame(rows, "rate double, code string, want double")
    for r in df.select(usd_rate("rate", "code").alias("got"), "want").collect():
        assert r.got == r.want


def test_discounts_floor_and_null_price(spark):
    rows = [(100.0, "percent", 10.0, 90.0), (100.0, "fixed", 150.0, 0.0), (None, "fixed", 5.0, None),
            (100.0, "bogus", 5.0, None), (80.0, "percent", 100.0, 0.0)]
    df = spark.createDataFrame(rows, "price double, t string, v double, want double")
    for r in df.select(apply_discount(F.col("price"), F.col("t"), F.col("v")).alias("got"),
                       "want").collect():
        assert r.got == r.want


def test_payment_value_in_debt_currency(spark):
    rows = [  # stored value, amount, payment currency, debt currency, usd, rate, debt rate, want
        (7.0, 1.0, "EUR", "USD", None, None, 1.0, 7.0),
        (None, 40.0, "EUR", "EUR", None, 1.25, 1.25, 40.0),
        (None, 40.0, None, "USD", None, None, 1.0, 40.0),
        (None, 40.0, "EUR", "USD", None, 1.25, 1.0, 50.0),
        (None, 40.0, "EUR", "SAR", 50.0, None, 0.25, 200.0),
        (None, 40.0, "EUR", "SAR", None, None, 0.25, None),
        (None, 40.0, "EUR", "XXX", 50.0, None, None, None),
    ]
    df = spark.createDataFrame(rows, "aid double, amount double, pc string, dc string, usd double, "
                                     "rate double, drate double, want double")
    got = df.select(payment_in_debt_currency(F.col("aid"), F.col("amount"), F.col("pc"), F.col("dc"),
                                             F.col("usd"), F.col("rate"), F.col("drate")).alias("got"),
                    "want").collect()
    for r in got:
        assert r.got == r.want


def test_exact_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,)], "x double")
    got = [r.y for r in df.select(round2(dec4("x")).alias("y")).collect()]
    assert got == [1.01, -1.01, 2.68]


def test_seeded_ids_are_stable_uuids(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], "k string, n int")
    ids = [r.i for r in df.select(new_id(F.col("k"), F.col("n")).alias("i")).collect()]
    assert ids[0] == ids[1] != ids[2]
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i) for i in ids)
