"""Column expressions shared by the operators."""

from fxledger.functions.calendar import day_of, month_label, months_between_labels
from fxledger.functions.money import (
    AMOUNT_DECIMAL,
    RATE_DECIMAL,
    ROUNDED_RATE_DECIMAL,
    as_amount_decimal,
    as_rate_decimal,
    signed_converted_amount,
)
from fxledger.functions.parse import (
    NUMBER_PATTERN,
    is_blank_text,
    number_text,
    parse_iso_date,
    parse_number,
)

__all__ = [
    "AMOUNT_DECIMAL",
    "NUMBER_PATTERN",
    "RATE_DECIMAL",
    "ROUNDED_RATE_DECIMAL",
    "as_amount_decimal",
    "as_rate_decimal",
    "day_of",
    "is_blank_text",
    "month_label",
    "months_between_labels",
    "number_text",
    "parse_iso_date",
    "parse_number",
    "signed_converted_amount",
]
