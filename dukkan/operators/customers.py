"""Customer search and duplicate phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.text import normalize_arabic, phone_digits


def search_customers(customers: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, customer_id)`` for customers whose normalized name contains the normalized
    term, or whose phone digits contain the term's digits when the term has any.

    The terms are a bounded request and are broadcast."""
    c = customers.select("id", normalize_arabic("name").alias("_n"),
                         phone_digits("phone").alias("_ph"))
    t = F.broadcast(terms.select("term", normalize_arabic("term").alias("_t"),
                                 phone_digits("term").alias("_td")))
    by_name = F.coalesce(F.col("_n").contains(F.col("_t")), F.lit(False))
    by_phone = (F.length("_td") > 0) & F.coalesce(F.col("_ph").contains(F.col("_td")), F.lit(False))
    return c.join(t, by_name | by_phone, "inner").select("term", F.col("id").alias("customer_id"))


def customer_phone_duplicates(customers: DataFrame) -> DataFrame:
    """Customers whose phone digits equal another customer's: ``(phone_key, customer_id,
    group_size)``.  The group size is a grouped count joined back, so a number shared by
    very many customers is counted map-side."""
    keyed = customers.select(F.col("id").alias("customer_id"),
                             phone_digits("phone").alias("phone_key")).filter(
        F.col("phone_key").isNotNull() & (F.col("phone_key") != ""))
    sizes = keyed.groupBy("phone_key").agg(F.count("*").alias("group_size")).filter(
        F.col("group_size") > 1)
    return keyed.join(sizes, "phone_key").select("phone_key", "customer_id", "group_size")
