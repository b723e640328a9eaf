"""Column expressions shared by the reports. All are built-in Spark expressions."""

from dialtone.functions.address import ZIP_PATTERN, split_address
from dialtone.functions.money import money, money_out, round2
from dialtone.functions.parsing import parse_amount, parse_id, is_blank
from dialtone.functions.rates import percent_or_null, percent_or_zero, row_rate
from dialtone.functions.time import day_utc, hour_of_day_utc, hour_start_utc, week_start_utc

__all__ = [
    "ZIP_PATTERN",
    "day_utc",
    "hour_of_day_utc",
    "hour_start_utc",
    "is_blank",
    "money",
    "money_out",
    "parse_amount",
    "parse_id",
    "percent_or_null",
    "percent_or_zero",
    "round2",
    "row_rate",
    "split_address",
    "week_start_utc",
]
