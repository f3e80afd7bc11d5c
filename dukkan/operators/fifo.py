"""First-in-first-out costing of sales against purchase lots.

There is one queue per (product_id, variant_id), a NULL variant being its own queue.  Lots
(purchase rows with quantity above 0) and sales (distinct sale lines with quantity above 0)
are each ordered by (created_at, id).  Laid end to end, lots cover the positions
``[lot_start, lot_end)`` of the queue and sales take ``[sale_start, sale_end)``; a sale's
pieces are its overlaps with the lots, and whatever lies beyond the last lot is demand
no lot covers.  Quantities are decimals with 4 places, so pieces add up exactly.

No loop and no pairwise overlap join is needed.  Lots and sales of a queue meet in one task, after one
shuffle.  The ends of all lots and sales cut the queue into intervals; each is one piece, of the
first lot and the first sale that end there or further on.

A queue too long for one task is spread over many:

1. Positions are running sums, computed chunk by chunk (``running_sum``).
2. Because lot quantities are positive, lot starts strictly increase with lot rank, so the
   lot holding a sale's first unit is rank ``r1 = #lots with start <= sale_start`` and the
   one holding its last unit is ``r2 = #lots with start < sale_end``.  Both counts come from
   one more running sum over the merged, position-ordered points of the queue, chunked by
   position range.
3. The pieces are exactly the lot ranks ``r1 .. r2``: generated with ``sequence`` and
   matched to the lots by an equi-join on (queue, rank).  Work and output are linear in
   lots plus sales plus pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dukkan.functions.money import dec4, line_amount, usd_rate
from dukkan.operators.common import distinct_by_id, hour_chunk, materialize, running_sum

QUEUE = ["product_id", "variant_id"]
_POS = "decimal(38,4)"

#: Most rows of a queue that one task puts in order.  Rows are counted by hash of their queue.
QUEUE_ROWS = 1_000_000
QUEUE_HASHES = 8192

#: Each long queue's merged points are split into at least this many position chunks, and
#: into more for long queues so that a chunk holds about ``POINTS_PER_CHUNK`` points.
POSITION_CHUNKS = 1024
POINTS_PER_CHUNK = 100_000


def fifo_lots(purchase_items: DataFrame) -> DataFrame:
    """Purchase rows that open a lot: quantity above 0."""
    return purchase_items.filter(F.col("qty") > 0)


def fifo_sales(invoice_items: DataFrame) -> DataFrame:
    """Distinct sale lines with quantity above 0."""
    return distinct_by_id(invoice_items).filter(F.col("qty") > 0)


def _positions(df: DataFrame, queue: list[str], order: list, chunk, prefix: str) -> DataFrame:
    """Queue positions ``[<prefix>_start, <prefix>_end)`` and the 1-based rank of each row."""
    q = dec4("qty")
    out = running_sum(df, {f"{prefix}_end": q, f"{prefix}_rank": F.lit(1)}, queue, order, chunk)
    return (out.withColumn(f"{prefix}_end", F.col(f"{prefix}_end").cast(_POS))
            .withColumn(f"{prefix}_start", (F.col(f"{prefix}_end") - q).cast(_POS))
            .withColumn(f"{prefix}_rank", F.col(f"{prefix}_rank").cast("bigint")))


def allocate_in_order(supply: DataFrame, demand: DataFrame, queue: list[str],
                      latest_first: bool = False, queue_rows: int = QUEUE_ROWS) -> DataFrame:
    """Fill each demand row, in order of (``created_at``, ``id``), from supply rows taken in the same
    order, or the opposite one if ``latest_first``, within the same ``queue``.

    ``supply`` and ``demand`` hold ``id``, ``created_at``, the queue columns and a positive ``qty``; any
    other columns are carried to the pieces.  Rows that are equal in all columns count once.  Queues
    of more than ``queue_rows`` rows are spread over several tasks.
    Returns ``demand_id, supply_id, qty (decimal)``, the queue columns and the carried
    columns; demand beyond all supply has a NULL ``supply_id``."""
    place = F.pmod(F.xxhash64(*queue), F.lit(QUEUE_HASHES))
    counts = (supply.select(place.alias("_place")).unionByName(demand.select(place.alias("_place")))
              .groupBy("_place").agg(F.count("*").alias("_n")).filter(F.col("_n") > queue_rows))
    long = [r["_place"] for r in counts.collect()]
    if not long:
        return _allocate(supply, demand, queue, latest_first)
    spread = _allocate_spread(supply.filter(place.isin(long)).distinct(),
                              demand.filter(place.isin(long)).distinct(), queue, latest_first)
    return _allocate(supply.filter(~place.isin(long)), demand.filter(~place.isin(long)), queue,
                     latest_first).unionByName(spread)


def _allocate(supply: DataFrame, demand: DataFrame, queue: list[str],
              latest_first: bool) -> DataFrame:
    """Pieces of queues that each fit into a task."""
    own = {"supply": [c for c in supply.columns if c not in ("id", "qty", "created_at", *queue)],
           "demand": [c for c in demand.columns if c not in ("id", "qty", "created_at", *queue)]}
    sides = [side.select(*queue, "created_at", "id", "qty", F.lit(name == "supply").alias("_supply"),
                         *own[name]) for name, side in (("supply", supply), ("demand", demand))]
    # Copies share a queue, so they are dropped without another shuffle.
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).repartition(*queue).distinct()
    at, key = (F.when(F.col("_supply"), F.col(c)) for c in ("created_at", "id"))
    first = [at.desc_nulls_first(), key.desc()] if latest_first else [at, key]
    order = [*first, *[F.when(~F.col("_supply"), F.col(c)) for c in ("created_at", "id")]]
    so_far = Window.partitionBy(*queue, "_supply").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Backwards, so that the last lot and sale seen are the next ones to end.
    back = Window.partitionBy(*queue).orderBy(F.desc("_end"))
    seen = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def following(name: str) -> Column:
        side = F.col("_supply") if name == "supply" else ~F.col("_supply")
        return F.last(F.when(side, F.struct("id", *own[name])), ignorenulls=True).over(seen)

    return (rows.withColumn("_q", dec4("qty")).filter("_q > 0")
            .withColumn("_end", F.sum("_q").over(so_far).cast(_POS))
            .select(*queue, (F.col("_end") - F.coalesce(F.lead("_end").over(back), F.lit(0)))
                    .cast(_POS).alias("qty"),
                    following("supply").alias("_s"), following("demand").alias("_d"))
            .filter((F.col("qty") > 0) & F.col("_d.id").isNotNull())
            .select(F.col("_d.id").alias("demand_id"), F.col("_s.id").alias("supply_id"), "qty", *queue,
                    *[F.col(f"_s.{c}") for c in own["supply"]], *[F.col(f"_d.{c}") for c in own["demand"]]))


def _allocate_spread(supply: DataFrame, demand: DataFrame, queue: list[str],
                     latest_first: bool) -> DataFrame:
    """Pieces of queues of any length."""
    demand_order, demand_chunk = ["created_at", "id"], hour_chunk("created_at")
    supply_order, supply_chunk = demand_order, demand_chunk
    if latest_first:
        supply_order = [F.col("created_at").desc(), F.col("id").desc()]
        supply_chunk = -F.floor(F.unix_seconds("created_at") / 3600)
    wanted = [c for c in demand.columns if c not in ("id", "qty", "created_at", *queue)]
    carried = [c for c in supply.columns if c not in ("id", "qty", "created_at", *queue)]
    lots = materialize(_positions(supply, queue, supply_order, supply_chunk, "lot"))
    sales = materialize(_positions(demand, queue, demand_order, demand_chunk, "sale"))

    # Per-queue totals: supply quantity (for unfilled demand) and a position chunk width.
    lot_tot = lots.groupBy(*queue).agg(F.max("lot_end").alias("lot_total"),
                                       F.count("*").alias("_nl"))
    sale_tot = sales.groupBy(*queue).agg(F.max("sale_end").alias("sale_total"),
                                         F.count("*").alias("_ns"))
    stats = lot_tot.join(sale_tot, [lot_tot[c].eqNullSafe(sale_tot[c]) for c in queue], "full")
    stats = stats.select(
        *[F.coalesce(lot_tot[c], sale_tot[c]).alias(c) for c in queue],
        F.coalesce("lot_total", F.lit(0).cast(_POS)).alias("lot_total"),
        (F.greatest(F.coalesce("lot_total", F.lit(0)), F.coalesce("sale_total", F.lit(0)))
         .cast("double")
         / F.greatest(F.lit(POSITION_CHUNKS),
                      F.ceil((F.coalesce("_nl", F.lit(0)) + 2 * F.coalesce("_ns", F.lit(0)))
                             / POINTS_PER_CHUNK))).alias("_width"))

    # Merged points: demand ends (t=0), supply starts (t=1), demand starts (t=2).
    lot_pts = lots.select(*queue, F.col("lot_start").alias("pos"), F.lit(1).alias("t"),
                          F.lit(None).cast("string").alias("sale_id"), F.lit(1).alias("is_lot"))
    start_pts = sales.select(*queue, F.col("sale_start").alias("pos"), F.lit(2).alias("t"),
                             F.col("id").alias("sale_id"), F.lit(0).alias("is_lot"))
    end_pts = sales.select(*queue, F.col("sale_end").alias("pos"), F.lit(0).alias("t"),
                           F.col("id").alias("sale_id"), F.lit(0).alias("is_lot"))
    pts = lot_pts.unionByName(start_pts).unionByName(end_pts)
    st = stats.select(*[F.col(c).alias(f"_s_{c}") for c in queue], "_width", "lot_total")
    pts = pts.join(st, [pts[c].eqNullSafe(st[f"_s_{c}"]) for c in queue], "inner").drop(
        *[f"_s_{c}" for c in queue], "lot_total")
    width = F.greatest(F.col("_width"), F.lit(1e-4))
    counted = running_sum(pts, {"lots_before": F.col("is_lot")}, queue,
                          ["pos", "t", "sale_id"], F.floor(F.col("pos").cast("double") / width))
    ranks = (counted.filter(F.col("sale_id").isNotNull())
             .groupBy("sale_id")
             .agg(F.max(F.when(F.col("t") == 2, F.col("lots_before"))).alias("r1"),
                  F.max(F.when(F.col("t") == 0, F.col("lots_before"))).alias("r2")))

    s = sales.join(ranks, sales["id"] == ranks["sale_id"], "inner")
    s = materialize(s.join(st, [s[c].eqNullSafe(st[f"_s_{c}"]) for c in queue], "inner"))

    first = F.greatest(F.col("r1"), F.lit(1)).cast("bigint")
    covered = (s.filter(F.col("r2") >= first)
               .withColumn("lot_rank", F.explode(F.sequence(first, F.col("r2").cast("bigint"))))
               .select(F.col("id").alias("demand_id"), *queue, "sale_start", "sale_end",
                       "lot_rank", *wanted))
    lk = lots.select(*[F.col(c).alias(f"_l_{c}") for c in queue], "lot_rank",
                     F.col("id").alias("supply_id"), "lot_start", "lot_end", *carried)
    cond = [covered[c].eqNullSafe(lk[f"_l_{c}"]) for c in queue] + [
        covered["lot_rank"] == lk["lot_rank"]]
    pieces = (covered.join(lk, cond, "inner")
              .withColumn("qty", (F.least("lot_end", "sale_end")
                                  - F.greatest("lot_start", "sale_start")).cast(_POS))
              .filter(F.col("qty") > 0)
              .select("demand_id", "supply_id", "qty", *queue, *carried, *wanted))
    unfilled = (s.withColumn("qty", (F.col("sale_end") - F.greatest("sale_start", "lot_total"))
                             .cast(_POS))
                .filter(F.col("qty") > 0)
                .select(F.col("id").alias("demand_id"),
                        F.lit(None).cast("string").alias("supply_id"), "qty", *queue,
                        *[F.lit(None).cast(supply.schema[c].dataType).alias(c) for c in carried],
                        *wanted))
    return pieces.unionByName(unfilled)


def fifo_pieces(purchase_items: DataFrame, invoice_items: DataFrame, *carried: str) -> DataFrame:
    """All FIFO pieces: ``line_id, lot_id, qty (decimal), unit_cost, product_id,
    variant_id`` and the ``carried`` columns of the sale line.  Uncovered demand has a NULL ``lot_id``
    and ``unit_cost``."""
    # Equal lots are separate deliveries, equal sale lines are copies.
    lots = fifo_lots(purchase_items).select("id", *QUEUE, "qty", "created_at",
                                            F.col("unit_price_buy").alias("unit_cost"),
                                            F.monotonically_increasing_id().alias("_delivery"))
    sales = invoice_items.filter(F.col("qty") > 0).select("id", *QUEUE, "qty", "created_at", *carried)
    return allocate_in_order(lots, sales, QUEUE).select(
        F.col("demand_id").alias("line_id"), F.col("supply_id").alias("lot_id"), "qty", "unit_cost",
        *QUEUE, *carried)


def fifo_allocate(purchase_items: DataFrame, invoice_items: DataFrame) -> DataFrame:
    """``(line_id, lot_id, qty, unit_cost)`` per FIFO piece; per sale the pieces add up to
    its quantity, uncovered demand having a NULL lot."""
    return fifo_pieces(purchase_items, invoice_items).select(
        "line_id", "lot_id", F.col("qty").cast("double").alias("qty"), "unit_cost")


def lot_remaining(purchase_items: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each lot's quantity taken by sales, what remains and its value at cost."""
    taken = (pieces.filter(F.col("lot_id").isNotNull())
             .groupBy(F.col("lot_id").alias("_lot")).agg(F.sum("qty").alias("_alloc")))
    lots = fifo_lots(purchase_items)
    j = lots.join(taken, lots["id"] == taken["_lot"], "left")
    alloc = F.coalesce("_alloc", F.lit(0).cast("decimal(38,4)"))
    remaining = (dec4("qty") - alloc)
    return j.select(F.col("id").alias("lot_id"), "product_id", "variant_id", "qty",
                    alloc.cast("double").alias("allocated"),
                    remaining.cast("double").alias("remaining"),
                    (remaining.cast("double") * F.col("unit_price_buy")).alias("value_usd"),
                    "remaining_qty")


def fifo_margin(pieces: DataFrame, invoice_items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per product: quantity sold, USD revenue, FIFO cost, margin and uncosted quantity."""
    cost = (pieces.groupBy("product_id")
            .agg(F.sum(F.when(F.col("lot_id").isNotNull(),
                              F.col("qty").cast("double") * F.col("unit_cost"))).alias("cost_usd"),
                 F.sum(F.when(F.col("lot_id").isNull(), F.col("qty"))).alias("_uncosted")))
    sales = fifo_sales(invoice_items.select("id", "invoice_id", "product_id", "qty",
                                            "unit_price", "subtotal"))
    inv = invoices.select(F.col("id").alias("_inv"),
                          usd_rate("rate_to_usd", "currency_code").alias("_rate"))
    rev = (sales.join(inv, sales["invoice_id"] == inv["_inv"], "left")
           .groupBy(F.col("product_id").alias("_p"))
           .agg(F.sum("qty").alias("qty"),
                F.sum(line_amount() * F.col("_rate")).alias("revenue_usd")))
    j = rev.join(cost, rev["_p"] == cost["product_id"], "left")
    revenue = F.coalesce("revenue_usd", F.lit(0.0))
    cost_usd = F.coalesce("cost_usd", F.lit(0.0))
    return j.select(F.col("_p").alias("product_id"), "qty", revenue.alias("revenue_usd"),
                    cost_usd.alias("cost_usd"), (revenue - cost_usd).alias("margin_usd"),
                    F.coalesce(F.col("_uncosted").cast("double"), F.lit(0.0)).alias("uncosted_qty"))
