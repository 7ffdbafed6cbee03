"""Column expressions shared by every layer of the mart."""

from starmart.functions.keys import NULL_MARKER, surrogate_key
from starmart.functions.dates import date_key, month_key_from_date_key, parse_date
from starmart.functions.money import commission, money, money_sum, round_money
from starmart.functions.text import normal_email

__all__ = [
    "NULL_MARKER",
    "surrogate_key",
    "date_key",
    "month_key_from_date_key",
    "parse_date",
    "commission",
    "money",
    "money_sum",
    "round_money",
    "normal_email",
]
