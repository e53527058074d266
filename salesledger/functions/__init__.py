"""Column expressions shared by the operators: date reading, money and event fields."""

from salesledger.functions.dates import order_day, with_order_day
from salesledger.functions.money import amount_or_null, decimal_from_base64

__all__ = ["order_day", "with_order_day", "amount_or_null", "decimal_from_base64"]
