"""Time-limited offers.

An offer is eligible for a sale line when it is for the line's product, covers the line's
size (a NULL variant covers all sizes), is active, not deleted, of type ``percent`` or
``fixed``, and ``start_at <= line time < end_at``.  Offers do not stack: a size match beats
an all-sizes offer, then the latest start, then the smallest id.  Each offer discounts at
most ``qty`` units, taken by its lines in (created_at, id) order; later units pay full
price and do not fall through to another offer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dukkan.functions.money import apply_discount, dec4, usd_rate
from dukkan.operators.common import distinct_by_id, hour_chunk, materialize, running_sum
from dukkan.operators.invoices import accepted_live_invoices

OFFER_TYPES = ("percent", "fixed")


def usable_offers(offers: DataFrame) -> DataFrame:
    """Offers that can apply at all: active, not deleted, a known discount type."""
    return offers.filter(F.coalesce("active", F.lit(False)) & ~F.coalesce("deleted", F.lit(False))
                         & F.col("discount_type").isin(*OFFER_TYPES))


def winning_offer(lines: DataFrame, offers: DataFrame) -> DataFrame:
    """``lines`` with the columns of the offer in force at each line's time (NULL when
    none): ``offer_id, offer_qty, discount_type, discount_value``.

    The eligibility test is an equi-join on product with the size and time conditions in
    the join, so only a product's own offers are compared; the winner is rank 1 of a
    window per line."""
    o = usable_offers(offers).select(
        F.col("id").alias("offer_id"), F.col("product_id").alias("_o_product"),
        F.col("variant_id").alias("_o_variant"), F.col("qty").alias("offer_qty"),
        "discount_type", "discount_value", F.col("start_at").alias("_o_start"),
        F.col("end_at").alias("_o_end"))
    cond = ((lines["product_id"] == o["_o_product"])
            & (o["_o_variant"].isNull() | (o["_o_variant"] == lines["variant_id"]))
            & (o["_o_start"] <= lines["created_at"]) & (lines["created_at"] < o["_o_end"]))
    j = lines.join(o, cond, "left")
    w = Window.partitionBy(lines["id"]).orderBy(F.col("_o_variant").isNull().asc(),
                                                F.col("_o_start").desc_nulls_last(),
                                                F.col("offer_id").asc_nulls_last())
    return (j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .drop("_rn", "_o_product", "_o_variant", "_o_start", "_o_end"))


def active_offer(items: DataFrame, offers: DataFrame) -> DataFrame:
    """``(line_id, offer_id)`` for every distinct line; quantity limits not applied."""
    lines = distinct_by_id(items.select("id", "product_id", "variant_id", "created_at"))
    return winning_offer(lines, offers).select(
        F.col("id").alias("line_id"), "offer_id")


def offer_usage_detail(items: DataFrame, offers: DataFrame) -> DataFrame:
    """Distinct lines with quantity above 0, their winning offer and the units it
    discounts.  Columns: the line's own plus ``offer_id, discounted_qty (decimal),
    discounted_price, line_total``.

    The units an offer has already given are an exclusive running sum per offer in line
    order, chunked by hour so a popular offer does not sort in one task."""
    lines = distinct_by_id(items.select("id", "invoice_id", "product_id", "variant_id", "qty",
                                        "unit_price", "created_at")).filter(F.col("qty") > 0)
    won = materialize(winning_offer(lines, offers))
    with_offer = won.filter(F.col("offer_id").isNotNull())
    prior = running_sum(with_offer, {"_prior": F.coalesce(dec4("qty"), F.lit(0))}, ["offer_id"],
                        ["created_at", "id"], hour_chunk("created_at"), exclusive=True)
    zero = F.lit(0).cast("decimal(38,4)")
    left = F.greatest(dec4("offer_qty").cast("decimal(38,4)") - prior["_prior"], zero)
    prior = prior.withColumn("discounted_qty", F.least(dec4("qty").cast("decimal(38,4)"), left)).drop("_prior")
    no_offer = won.filter(F.col("offer_id").isNull()).withColumn("discounted_qty", zero)
    both = prior.unionByName(no_offer)
    price = apply_discount(F.col("unit_price"), F.col("discount_type"), F.col("discount_value"))
    dq = F.col("discounted_qty").cast("double")
    total = F.when(F.col("offer_id").isNull(), F.col("qty") * F.col("unit_price")).otherwise(
        dq * F.col("discounted_price") + (F.col("qty") - dq) * F.col("unit_price"))
    return both.withColumn("discounted_price", price).withColumn("line_total", total)


def offer_usage(items: DataFrame, offers: DataFrame) -> DataFrame:
    """``(line_id, offer_id, discounted_qty, line_total)`` per line with quantity above 0."""
    return offer_usage_detail(items, offers).select(
        F.col("id").alias("line_id"), "offer_id",
        F.col("discounted_qty").cast("double").alias("discounted_qty"), "line_total")


def usage_before(items: DataFrame, offers: DataFrame, as_of) -> DataFrame:
    """``offer_usage_detail`` of the lines before ``as_of`` whose product ever had a usable offer.

    Later lines take nothing from earlier ones, so both filters come before any shuffle of lines."""
    on_offer = usable_offers(offers).select("product_id").distinct()
    return offer_usage_detail(items.filter(F.col("created_at") < F.lit(as_of).cast("timestamp"))
                              .join(on_offer, "product_id", "left_semi"), offers)


def offer_status(offers: DataFrame, usage: DataFrame, as_of) -> DataFrame:
    """Every offer's units used before ``as_of``, remaining units and status: the first
    of disabled, scheduled, sold_out, expired, active that holds."""
    t = F.lit(as_of).cast("timestamp")
    used = (usage.filter(F.col("offer_id").isNotNull() & (F.col("created_at") < t))
            .groupBy(F.col("offer_id").alias("_oid"))
            .agg(F.sum("discounted_qty").alias("_used")))
    j = offers.join(used, offers["id"] == used["_oid"], "left")
    used_c = F.coalesce("_used", F.lit(0).cast("decimal(38,4)"))
    remaining = F.greatest(dec4("qty").cast("decimal(38,4)") - used_c, F.lit(0).cast("decimal(38,4)"))
    disabled = (~F.coalesce("active", F.lit(False)) | F.coalesce("deleted", F.lit(False))
                | ~F.coalesce(F.col("discount_type").isin(*OFFER_TYPES), F.lit(False)))
    status = (F.when(disabled, "disabled").when(t < F.col("start_at"), "scheduled")
              .when(remaining == 0, "sold_out").when(t >= F.col("end_at"), "expired")
              .otherwise("active"))
    return j.select(F.col("id").alias("offer_id"), used_c.cast("double").alias("used"),
                    remaining.cast("double").alias("remaining"), status.alias("status"),
                    "product_id", "start_at")


def offer_discount_totals(usage: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per offer: lines and units actually discounted and the discount given in USD."""
    given = usage.filter(F.col("discounted_qty") > 0)
    inv = invoices.select(F.col("id").alias("_inv"),
                          usd_rate("rate_to_usd", "currency_code").alias("_rate"))
    j = given.join(inv, given["invoice_id"] == inv["_inv"], "left")
    discount = (F.col("qty") * F.col("unit_price") - F.col("line_total")) * F.col("_rate")
    return (j.groupBy("offer_id")
            .agg(F.count("*").alias("lines"),
                 F.sum("discounted_qty").cast("double").alias("units"),
                 F.coalesce(F.sum(discount), F.lit(0.0)).alias("discount_usd")))


def discounted_prices(offers: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Each usable-type offer's base price (its size's, else its product's) and the price
    after the discount, never below 0; a missing base gives NULL."""
    o = offers.filter(F.col("discount_type").isin(*OFFER_TYPES))
    v = variants.select(F.col("id").alias("_v"), F.col("price_sell").alias("_vprice"))
    p = products.select(F.col("id").alias("_p"), F.col("price_sell").alias("_pprice"))
    j = (o.join(v, o["variant_id"] == v["_v"], "left")
         .join(p, o["product_id"] == p["_p"], "left"))
    base = F.when(F.col("variant_id").isNotNull(), F.col("_vprice")).otherwise(F.col("_pprice"))
    return j.select(F.col("id").alias("offer_id"), base.alias("base_price"),
                    apply_discount(base, F.col("discount_type"), F.col("discount_value"))
                    .alias("discounted_price"))


def offer_uplift(offers: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold while each offer ran and in the equally long time just before:
    ``(offer_id, units_before, units_during, uplift, complete)``.

    Sales of accepted live invoices count for every offer on their product, or on their size where
    the offer names one.  The units of a span are the difference of two running totals of the
    product's sales, so no line is paired with an offer, however many overlap.  ``complete`` tells
    whether both spans lie within the time of all lines."""
    ran = usable_offers(offers).filter("start_at < end_at").select(
        F.col("id").alias("offer_id"), "product_id", "variant_id",
        F.timestamp_micros(2 * F.unix_micros("start_at") - F.unix_micros("end_at")).alias("first"),
        F.col("start_at").alias("start"), F.col("end_at").alias("end"))
    marks = ran.select("offer_id", "product_id", "variant_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("mark"), F.col(name).alias("at")) for name in ("first", "start", "end")])))
    live = accepted_live_invoices(invoices).select(F.col("id").alias("invoice_id"))
    lines = (distinct_by_id(items.select("id", "invoice_id", "product_id", "variant_id", "qty",
                                         "created_at")).filter("qty > 0")
             .join(live, "invoice_id", "left_semi")
             .join(ran.select("product_id").distinct(), "product_id", "left_semi"))
    # Each line counts for its product and once more for its size.
    sold = [lines.withColumn("variant_id", F.lit(None).cast("string")),
            lines.filter(F.col("variant_id").isNotNull())]
    sold = [df.select(F.lit(None).cast("string").alias("offer_id"), "product_id", "variant_id",
                      F.lit(None).cast("string").alias("mark"), F.col("created_at").alias("at"),
                      dec4("qty").alias("qty")) for df in sold]
    points = marks.withColumn("qty", F.lit(0).cast("decimal(18,4)")).unionByName(
        sold[0].unionByName(sold[1]))
    # A mark comes before the sales of its own instant.
    totals = running_sum(points, {"units": F.col("qty")}, ["product_id", "variant_id"],
                         ["at", F.col("mark").isNull()], hour_chunk("at"))
    at = {name: F.max(F.when(F.col("mark") == name, F.col("units"))) for name in ("first", "start", "end")}
    units = (totals.filter("mark is not null").groupBy("offer_id").agg(
        (at["start"] - at["first"]).cast("double").alias("units_before"),
        (at["end"] - at["start"]).cast("double").alias("units_during")))
    seen = items.agg(F.struct(F.min("created_at").alias("low"), F.max("created_at").alias("high"))).scalar()
    return ran.join(units, "offer_id").select(
        "offer_id", "units_before", "units_during",
        F.when(F.col("units_before") != 0, F.col("units_during") / F.col("units_before") - 1)
        .alias("uplift"),
        ((F.col("first") >= seen["low"]) & (F.col("end") <= seen["high"])).alias("complete"))
