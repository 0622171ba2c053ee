"""Strict readings of GTFS text values. Text that isn't in the expected form gives null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    lit,
    substring_index,
    trim,
    when,
)

INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
DATE = r"\A(?!0000)[0-9]{8}\z"
CLOCK_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def is_non_empty(text: Column) -> Column:
    """Whether a value is neither null nor empty; never null itself."""
    return text.isNotNull() & (text != "")


def parse_integer(text: Column, kind: str = "int") -> Column:
    """An optional sign and digits that fit ``kind``. Spaces may surround them; 3.0 is refused."""
    return when(text.rlike(INTEGER), trim(text).try_cast(kind))


def parse_decimal(text: Column) -> Column:
    """A finite decimal number with an optional exponent."""
    number = trim(text).try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """A real date written as exactly eight digits, YYYYMMDD."""
    iso = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(DATE), iso.try_cast("date"))


def parse_flag(text: Column) -> Column:
    """A calendar day flag: true for exactly 1, false for any other text."""
    return text == "1"


def parse_clock(text: Column) -> Column:
    """H:MM:SS or HH:MM:SS as seconds from the start of the service date; hours may pass 23."""
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = text.substr(-5, 2).try_cast("int")
    seconds = text.substr(-2, 2).try_cast("int")
    return when(text.rlike(CLOCK_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds)


def format_clock(seconds: Column) -> Column:
    """Seconds from the start of the service date as HH:MM:SS."""
    parts = (floor(seconds / 3600), floor(seconds % 3600 / 60), floor(seconds % 60))
    return when(seconds.isNotNull(), concat_ws(":", *map(_zero_pad, parts)))


def _zero_pad(number: Column) -> Column:
    # Like %02d, but format_string parses its pattern anew for every row.
    text = number.cast("string")
    return when(number.between(0, 9), concat(lit("0"), text)).otherwise(text)
