"""Column expressions shared by the queries; all are JVM-side Spark built-ins."""

from tillroll.functions.money import line_revenue, round_money, ratio_half_up, exact_avg
from tillroll.functions.dates import elapsed_seconds, ntz, with_parsed_order_date, us_date
from tillroll.functions.text import clean_product_name, strip_whitespace, email_is_valid, EMAIL_PATTERN

__all__ = [
    "line_revenue", "round_money", "ratio_half_up", "exact_avg",
    "elapsed_seconds", "ntz", "with_parsed_order_date", "us_date",
    "clean_product_name", "strip_whitespace", "email_is_valid", "EMAIL_PATTERN",
]
