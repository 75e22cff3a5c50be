"""Strict parsers for raw values. Invalid input becomes null, with or without ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    StructField,
)

# Spark's casts accept padding and suffixes, so validate the format first.
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def missing_to_null(field: StructField) -> Column:
    """Return the field's column, replacing NaN with null for floating-point types."""
    column = quoted_col(field.name)
    return (
        nan_to_null(column)
        if isinstance(field.dataType, DoubleType | FloatType)
        else column
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_day(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid calendar date that exactly matches yyyy-MM-dd or one of `other_formats`."""
    return F.coalesce(
        _parse_iso_date(text),
        *(_parse_date_with_format(text, pattern) for pattern in other_formats)
    )


def _parse_date_with_format(text: Column, pattern: str) -> Column:
    """Parse a date with `from_csv`, which returns null instead of raising if only Spark's legacy parser accepts it."""
    options = {
        "dateFormat": pattern,
        "enableDateTimeParsingFallback": "false",
        "sep": "\x1f",
    }
    parsed_date = F.from_csv(text, "day date", options)["day"]
    return F.when(
        (F.date_format(parsed_date, pattern) == text) & (F.year(parsed_date) > 0),
        parsed_date,
    )


def _parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format.

    The cast also accepts padding, suffixes and variable-width fields. Requiring ten characters, both dashes in
    position and a trailing digit rules these out, and is cheaper than a regex.
    """
    has_iso_layout = (
        (F.octet_length(text) == 10)
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
    )
    return F.when(
        has_iso_layout & text.substr(10, 1).between("0", "9") & (text >= "0001"),
        text.try_cast("date"),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_counter(text: Column) -> Column:
    """Parse a whole number as a 32-bit integer; '3.0' parses as 3."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN) & (number == F.rint(number)), number.try_cast("int")
    )


def parse_bigint(text: Column) -> Column:
    """Parse an optionally signed digit string as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_numeric_id(text: Column) -> Column:
    """Parse an ID as a double if it consists of digits with at most one decimal point between them."""
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as one of the types in the feed schemas. String columns are returned unchanged."""
    parsers = {
        DateType(): parse_day,
        DoubleType(): parse_number,
        IntegerType(): parse_counter,
    }
    return parsers[data_type](text) if data_type in parsers else text
