"""Column expressions shared by the operators."""

from dukkan.functions.money import (
    apply_discount, dec4, line_amount, payment_in_debt_currency, round2, to_usd, usd_rate,
)
from dukkan.functions.time import new_id, now_utc, utc_day, utc_month

__all__ = [
    "apply_discount", "dec4", "line_amount", "payment_in_debt_currency", "round2", "to_usd",
    "usd_rate", "new_id", "now_utc",
    "utc_day", "utc_month",
]
