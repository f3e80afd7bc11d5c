"""The cash box: entries, balances and their audit trail.

Income and sale entries add to the box; withdrawals and purchases take from it.  An
entry's USD value is its stored USD amount, else its amount (in its own currency when
given) at its saved rate.  A NULL deleted flag means live.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.functions.money import ledger_usd
from dukkan.functions.time import now_utc, utc_day, utc_month
from dukkan.operators.common import in_ranges, is_true, running_sum

INFLOWS = ("income", "sale")
OUTFLOWS = ("withdrawal", "purchase")


def signed_usd() -> F.Column:
    """The entry's effect on the box in USD; NULL for unknown values, 0 for other types."""
    t = F.col("type")
    return (F.when(t.isin(*INFLOWS), ledger_usd()).when(t.isin(*OUTFLOWS), -ledger_usd())
            .otherwise(F.lit(0.0)))


def cash_summary(ledger: DataFrame) -> DataFrame:
    """Per UTC month: USD totals of each entry type, the net and entries of unknown value."""
    live = ledger.filter(~is_true("deleted") & F.col("type").isin(*INFLOWS, *OUTFLOWS))
    usd = ledger_usd()

    def total(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("type") == kind, usd)), F.lit(0.0)).alias(kind)

    agg = live.groupBy(utc_month("created_at").alias("month")).agg(
        total("income"), total("sale"), total("withdrawal"), total("purchase"),
        F.count_if(usd.isNull()).alias("unvalued"))
    return agg.select("month", "income", "sale", "withdrawal", "purchase",
                      (F.col("income") + F.col("sale") - F.col("withdrawal") - F.col("purchase"))
                      .alias("net"), "unvalued")


def running_balance(ledger: DataFrame) -> DataFrame:
    """The USD balance after each live entry in (created_at, id) order.

    One cash box means one global order; the running sum is computed per range of that order
    with a prefix over the ranges' totals, so no task holds the whole ledger, even if most
    entries carry the same time."""
    live = ledger.filter(~is_true("deleted")).withColumn(
        "delta", F.coalesce(signed_usd(), F.lit(0.0)))
    order = ["created_at", "id"]
    out = running_sum(in_ranges(live.select(*order, "delta"), order),
                      {"balance": F.col("delta")}, [], order, F.col("_range"))
    return out.select(F.col("id").alias("entry_id"), "created_at", "delta", "balance")


def daily_net(ledger: DataFrame) -> DataFrame:
    """Per UTC day: live entries of the four types and their signed USD net."""
    live = ledger.filter(~is_true("deleted") & F.col("type").isin(*INFLOWS, *OUTFLOWS))
    return live.groupBy(utc_day("created_at").alias("day")).agg(
        F.count("*").alias("entries"), F.coalesce(F.sum(signed_usd()), F.lit(0.0)).alias("net_usd"))


def ledger_sources(ledger: DataFrame, invoices: DataFrame, lots: DataFrame) -> DataFrame:
    """Each linked entry resolved to its invoice or purchase, or flagged unresolved."""
    linked = ledger.filter(F.col("source_type").isNotNull() | F.col("source_id").isNotNull())
    sources = (invoices.select(F.lit("invoice").alias("_st"), F.col("id").alias("_sid"),
                               F.col("created_at").alias("_sat"))
               .unionByName(lots.groupBy(F.col("purchase_id").alias("_sid"))
                            .agg(F.min("created_at").alias("_sat"))
                            .withColumn("_st", F.lit("purchase"))))
    j = linked.join(sources, (linked["source_type"] == sources["_st"])
                    & (linked["source_id"] == sources["_sid"]), "left")
    return j.select(F.col("id").alias("entry_id"), "source_type", "source_id",
                    F.col("_sid").isNotNull().alias("resolved"),
                    F.col("_sat").alias("source_created_at"))


def ledger_audit(ledger: DataFrame) -> DataFrame:
    """Edited or deleted entries with previous and current amount and note."""
    touched = ledger.filter(is_true("edited") | is_true("deleted"))
    status = F.when(is_true("deleted"), "deleted").otherwise("edited")
    changed_at = F.when(is_true("deleted") & F.col("deleted_at").isNotNull(),
                        F.col("deleted_at")).otherwise(F.col("updated_at"))
    return touched.select(F.col("id").alias("entry_id"), "type", status.alias("status"),
                          "prev_amount", "amount",
                          (F.col("amount") - F.col("prev_amount")).alias("change"),
                          "prev_note", "note", changed_at.alias("changed_at"))


def delete_entries(ledger: DataFrame, ids: DataFrame, now) -> DataFrame:
    """Flag the entries in ``ids`` (column ``id``) deleted and keep the amount and note they had.
    Returns the whole ledger; entries deleted earlier keep their first deletion."""
    gone = ids.select(F.col("id").alias("_gone")).distinct()
    hit = F.col("_gone").isNotNull() & ~is_true("deleted")
    new = {"deleted": F.lit(True), "deleted_at": now_utc(now), "updated_at": now_utc(now),
           "prev_amount": F.col("amount"), "prev_note": F.col("note")}
    return ledger.join(gone, ledger["id"] == gone["_gone"], "left").select(
        *[F.when(hit, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
          for c in ledger.columns])


def edit_ledger(ledger: DataFrame, edits: DataFrame, now) -> DataFrame:
    """Apply edits ``(entry_id, amount, note)`` to the ledger, keeping only the values just
    before the edit.  Returns the whole ledger; unedited rows are unchanged."""
    e = edits.select(F.col("entry_id").alias("_eid"), F.col("amount").alias("_amount"),
                     F.col("note").alias("_note"))
    j = ledger.join(e, ledger["id"] == e["_eid"], "left")
    hit = F.col("_eid").isNotNull()
    stamp = now_utc(now)
    cols = []
    for c in ledger.columns:
        if c == "amount":
            cols.append(F.when(hit, F.col("_amount")).otherwise(F.col(c)).alias(c))
        elif c == "note":
            cols.append(F.when(hit, F.col("_note")).otherwise(F.col(c)).alias(c))
        elif c == "prev_amount":
            cols.append(F.when(hit, F.col("amount")).otherwise(F.col(c)).alias(c))
        elif c == "prev_note":
            cols.append(F.when(hit, F.col("note")).otherwise(F.col(c)).alias(c))
        elif c == "edited":
            cols.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, stamp).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
