"""Merging duplicate catalog products.

Products that repeat an exact (name, stock_qty, price_sell, price_buy) key are one item
entered twice.  The earliest row by (created_at, id) survives; every reference to a
duplicate is repointed to it and the duplicates are removed.  The key is compared exactly:
case, spaces and diacritics matter and NULL equals NULL.  Type, barcode and the deleted
flag are ignored, so a live product can merge into a soft-deleted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dukkan.schema import PRODUCT_DEDUP_KEY, PRODUCT_REFERENCES

#: Exported tables that refer to products.
CHILD_TABLES = ["product_variants", "product_mix_links", "offers", "purchase_items",
                "invoice_items", "stock_movements"]


def survivor_map(products: DataFrame) -> DataFrame:
    """``(dup_id, keep_id)`` for every product that is not first in its key group.

    The survivor of each group comes from an aggregate (``min`` of ``(created_at, id)``),
    which is partially computed before the shuffle, so a group holding a large share of the
    catalog is never gathered in one task; products then meet their group's survivor in a
    null-safe equi-join.
    """
    key = PRODUCT_DEDUP_KEY
    firsts = products.groupBy(*key).agg(F.min(F.struct("created_at", "id")).alias("_first"))
    firsts = firsts.select(*[F.col(k).alias(f"_k_{k}") for k in key],
                           F.col("_first.id").alias("keep_id"))
    cond = None
    for k in key:
        c = products[k].eqNullSafe(firsts[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return (products.join(firsts, cond, "inner")
            .where(F.col("id") != F.col("keep_id"))
            .select(F.col("id").alias("dup_id"), "keep_id"))


def rank_duplicates(products: DataFrame) -> DataFrame:
    """Products with ``rn``: their 1-based position in their key group by (created_at, id)."""
    w = Window.partitionBy(*PRODUCT_DEDUP_KEY).orderBy("created_at", "id")
    return products.withColumn("rn", F.row_number().over(w))


def remap_keys(child: DataFrame, column: str, id_map: DataFrame) -> DataFrame:
    """Repoint ``column`` of ``child`` from duplicates to survivors; other rows unchanged."""
    m = id_map.select(F.col("dup_id").alias("_dup"), F.col("keep_id").alias("_keep"))
    return (child.join(m, child[column] == m["_dup"], "left")
            .withColumn(column, F.coalesce(F.col("_keep"), F.col(column)))
            .select(*child.columns))


def repoint(tables: dict[str, DataFrame], id_map: DataFrame) -> dict[str, DataFrame]:
    """``tables`` with every declared reference to a duplicate pointing at its survivor, both
    ends of mix links included."""
    out = dict(tables)
    for name, column in PRODUCT_REFERENCES:
        if name in out:
            out[name] = remap_keys(out[name], column, id_map)
    return out


def remove_duplicates(products: DataFrame, id_map: DataFrame) -> DataFrame:
    """The catalog without the merged duplicates."""
    return products.join(id_map, products["id"] == id_map["dup_id"], "left_anti")


def duplicate_count(id_map: DataFrame) -> int:
    """Number of removed products (rows, not groups); 0 when there are none."""
    return id_map.count()


def collapse_chains(id_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Compose a kept id map with a newer one so every removed id points to its final
    survivor: old targets that were merged later are followed one more step."""
    step = new_map.select(F.col("dup_id").alias("_d"), F.col("keep_id").alias("_k"))
    followed = (id_map.join(step, id_map["keep_id"] == step["_d"], "left")
                .select("dup_id", F.coalesce("_k", "keep_id").alias("keep_id")))
    return followed.unionByName(new_map).dropDuplicates(["dup_id"])


