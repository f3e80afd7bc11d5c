"""Jobs that merge duplicate products."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dukkan.operators.common import distinct_by_id
from dukkan.operators.dedup import (CHILD_TABLES, collapse_chains, remap_keys, remove_duplicates,
                                    repoint, survivor_map)
from dukkan.operators.sync import upsert
from dukkan.session import new_work_dir
from dukkan.sources.store import Store
from dukkan.sources.tables import read_table


@dataclass
class DedupResult:
    """Outcome of one merge: the id map, the number of removed products and the store
    version that holds the merged tables."""
    id_map: DataFrame
    removed: int
    version: int
    store: Store


def merge_duplicate_products(spark: SparkSession, tables: dict[str, DataFrame],
                             store: Store) -> DedupResult:
    """Merge duplicate products and publish every changed table together.

    ``tables`` holds ``products`` and any tables that reference products (variants,
    images, mix links, lots, sale lines, movements, offers, alerts); each declared
    reference column is repointed.

    The id map is written first and read back, so the survivor computation runs once and
    the repointing of each child table joins against stored files rather than recomputing
    it.  The catalog without duplicates and the repointed children are then written into
    the same new version, and the version becomes visible only when all are written.
    """
    version = store.begin()
    id_map = store.write(version, "product_id_map", survivor_map(tables["products"]))
    out = repoint({**tables, "products": remove_duplicates(tables["products"], id_map)}, id_map)
    for name, df in out.items():
        store.write(version, name, df)
    store.commit(version, ["product_id_map", *out])
    removed = id_map.count()
    return DedupResult(id_map, removed, version, store)


def dedup_products(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge products that repeat an exact (name, stock_qty, price_sell, price_buy) key into
    the earliest one, repoint product references in variants, mix links, offers, lots, sale
    lines and stock movements, and publish the merged tables as one new store version.

    Returns the id map ``(dup_id, keep_id)`` as stored.  Running it again on its output
    removes nothing."""
    names = ["products", *CHILD_TABLES]
    tables = {n: read_table(spark, root, n) for n in names}
    store = Store(spark, store_root or new_work_dir(spark, "dedup_products"))
    result = merge_duplicate_products(spark, tables, store)
    return result.id_map


def upsert_products(spark: SparkSession, tables: dict[str, DataFrame], rows: DataFrame,
                    store_root: str | None = None) -> DataFrame:
    """Insert and update products, then merge the duplicates that the catalog now holds, and
    publish everything as one version.

    ``tables`` holds ``products`` and tables that refer to them; a store that earlier runs wrote
    takes their place.  A row of ``rows`` replaces every column of the stored product of its id, NULLs
    included.  Returns for every product what the write did (``inserted``, ``updated`` or
    ``unchanged``), its stock afterwards, and ``keep_id``, its survivor if it was merged.  Running the
    same rows again leaves the same catalog: products that earlier runs merged stay merged."""
    store = Store(spark, store_root or new_work_dir(spark, "upsert_products"))
    tables = {n: store.read(n) if store.has(n) else df for n, df in tables.items()}
    merged = store.read("merged_products") if store.has("merged_products") else \
        spark.createDataFrame([], "dup_id string, keep_id string")
    version = store.begin()
    stored = tables["products"]
    known = merged.select(F.col("dup_id").alias("id"))
    rows = rows.select(*stored.columns).join(known, "id", "left_anti")
    written = store.write(version, "_written", upsert(stored, rows, ["id"]))
    id_map = store.write(version, "_id_map", survivor_map(written))
    changed = repoint({**tables, "products": remove_duplicates(written, id_map).select(*stored.columns)},
                      id_map)
    changed["merged_products"] = collapse_chains(merged, id_map)
    for name, df in changed.items():
        store.write(version, name, df)
    store.commit(version, list(changed))
    old, new = stored.select("id", F.lit(True).alias("_old")), rows.select("id", F.lit(True).alias("_new"))
    action = (F.when(F.col("_new").isNull(), "unchanged").when(F.col("_old").isNull(), "inserted")
              .otherwise("updated"))
    return (written.select("id", "stock_qty").join(old, "id", "left").join(new, "id", "left")
            .join(id_map.withColumnRenamed("dup_id", "id"), "id", "left")
            .select(F.col("id").alias("product_id"), action.alias("action"), "stock_qty", "keep_id"))


def survivor_sales(spark: SparkSession, root: str) -> DataFrame:
    """After merging duplicate products, each surviving product's sold quantity and number
    of distinct sale lines.  Lines of products missing from the catalog keep their id."""
    products = read_table(spark, root, "products")
    items = distinct_by_id(read_table(spark, root, "invoice_items").select(
        "id", "product_id", "qty"))
    credited = remap_keys(items, "product_id", survivor_map(products))
    return credited.groupBy("product_id").agg(F.sum("qty").alias("qty"),
                                              F.count("*").alias("lines"))
