"""Money expressions.

Amounts, rates and quantities are stored as doubles.  Where a result must be exact (totals
that are compared or stored), values are taken as ``decimal(18,4)``, summed exactly and
rounded once at the end, half away from zero.  Rates are USD per unit of a currency, so a
value in USD is ``amount * rate``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The type quantities and money are taken as for exact arithmetic.
DEC4 = "decimal(18,4)"


def dec4(col: Column | str) -> Column:
    """``col`` as a decimal with 4 places."""
    return F.col(col).cast(DEC4) if isinstance(col, str) else col.cast(DEC4)


def round2(col: Column) -> Column:
    """Round a decimal once to 2 places, half away from zero, and return a double."""
    return F.round(col, 2).cast("double")


def usd_rate(rate_to_usd: Column | str, currency_code: Column | str) -> Column:
    """The rate that turns a row's amount into USD.

    The saved ``rate_to_usd`` when it is positive; otherwise 1 for a NULL or ``USD`` code;
    otherwise NULL (the value is unknown).
    """
    rate = F.col(rate_to_usd) if isinstance(rate_to_usd, str) else rate_to_usd
    code = F.col(currency_code) if isinstance(currency_code, str) else currency_code
    return (F.when(rate > 0, rate)
            .when(code.isNull() | (code == F.lit("USD")), F.lit(1.0)))


def to_usd(amount: Column, rate_to_usd: Column | str, currency_code: Column | str) -> Column:
    """``amount`` valued in USD at the row's saved rate; NULL when the rate is unknown."""
    return amount * usd_rate(rate_to_usd, currency_code)


def line_amount(prefix: str = "") -> Column:
    """A sale line's amount: its stored subtotal, else quantity times unit price."""
    return F.coalesce(F.col(f"{prefix}subtotal"), F.col(f"{prefix}qty") * F.col(f"{prefix}unit_price"))


def ledger_usd(prefix: str = "") -> Column:
    """A cash entry's USD value: the stored USD amount, else the amount at the saved rate."""
    return F.coalesce(
        F.col(f"{prefix}usd_amount"),
        F.coalesce(F.col(f"{prefix}amount_currency"), F.col(f"{prefix}amount"))
        * usd_rate(F.col(f"{prefix}rate_to_usd"), F.col(f"{prefix}currency_code")),
    )


def apply_discount(price: Column, discount_type: Column, value: Column) -> Column:
    """Price after a ``percent`` or ``fixed`` discount, never below 0.

    A NULL price stays NULL (``greatest`` alone would turn it into 0); any other discount
    type gives NULL.
    """
    discounted = (F.when(discount_type == "percent", price * (1 - value / 100))
                  .when(discount_type == "fixed", price - value))
    return F.when(price.isNotNull() & discounted.isNotNull(), F.greatest(discounted, F.lit(0.0)))


def payment_in_debt_currency(amount_in_debt: Column, amount: Column, payment_code: Column,
                             debt_currency: Column, usd_amount: Column, rate_to_usd: Column,
                             debt_rate: Column) -> Column:
    """A debt payment's value in the currency of its debt.

    The stored ``amount_in_debt``; else the amount when the payment's currency (NULL read
    as USD) equals the debt's exactly; else the payment's USD value divided by the debt
    currency's current rate.  NULL when any needed value is unknown.
    """
    usd_value = F.coalesce(usd_amount, F.when(rate_to_usd > 0, amount * rate_to_usd))
    return F.coalesce(
        amount_in_debt,
        F.when(F.coalesce(payment_code, F.lit("USD")) == debt_currency, amount),
        F.when(debt_rate > 0, usd_value / debt_rate),
    )
