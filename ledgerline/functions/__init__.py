"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation with no Python in the hot path.
"""

from ledgerline.functions.money import money_total, to_cents
from ledgerline.functions.payload import (
    finite_or_null,
    is_json_object,
    truncate_to_long,
)
from ledgerline.functions.text import utf8_text
from ledgerline.functions.time import (
    epoch_micros,
    utc_date_of_epoch_seconds,
    utc_date_of_instant,
    utc_hour_of_instant,
)

__all__ = [
    "epoch_micros",
    "finite_or_null",
    "is_json_object",
    "money_total",
    "to_cents",
    "truncate_to_long",
    "utc_date_of_epoch_seconds",
    "utc_date_of_instant",
    "utc_hour_of_instant",
    "utf8_text",
]
