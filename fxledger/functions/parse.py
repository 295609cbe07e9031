"""Parsing delivered text into typed values, NULL where the text is not valid.

All parsing is done with JVM-side built-ins (regular expressions and casts), so
it stays inside whole-stage code generation and never depends on the session's
ANSI setting: text that does not match gives NULL rather than an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, an optional
# exponent, with blanks allowed around it.
NUMBER_PATTERN = r"^\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*\z"

# A calendar date written as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Characters that make a text blank when it holds nothing else.
BLANK_PATTERN = r"^[ \t\r\n]*\z"


def number_text(text: Column) -> Column:
    """The number inside ``text`` without surrounding blanks, or NULL.

    One pattern match per value: a text that does not match extracts as ''.
    """
    return F.nullif(F.regexp_extract(text, NUMBER_PATTERN, 1), F.lit(""))


def parse_number(text: Column) -> Column:
    """``text`` as a double when it is a decimal number, else NULL."""
    return number_text(text).try_cast("double")


def parse_iso_date(text: Column) -> Column:
    """``text`` as a date when it is yyyy-MM-dd naming a real day, else NULL.

    ``try_to_date`` with an explicit pattern rejects impossible days such as
    2021-02-30; the pattern check rejects other shapes like 15/03/2021.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN),
                  F.try_to_date(text, "yyyy-MM-dd"))


def is_blank_text(text: Column) -> Column:
    """True for text that is empty or only spaces, tabs, CR or LF."""
    return text.rlike(BLANK_PATTERN)
