"""Parse numbers and timestamps from raw strings, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label
from tillhouse.layout import COUNT, MONEY, TEXT, TIMESTAMP

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)?"
)

# Patterns used for type inference, narrowest type first.
TYPE_PATTERNS = {
    "bigint": "[+-]?[0-9]{1,18}",
    "double": f"{NUMBER_PATTERN}|[+-]?(?i:inf)",
    "boolean": "(?i:true|false)",
}


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def _parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal, returning null if it is invalid or overflows.

    The magnitude is checked as a double first, since rescaling extreme exponents exactly can take
    minutes.
    """
    decimal_type = f"decimal({precision},{scale})"
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(~matches_pattern(text, NUMBER_PATTERN), None)
        .when(magnitude < 10.0 ** -(scale + 1), F.lit(0).cast(decimal_type))
        .when(magnitude <= 10.0 ** (precision - scale), text.try_cast(decimal_type))
    )


def read_money(text: Column) -> Column:
    """Parse an amount in plain or scientific notation, returning null if invalid.

    Values are rounded to two decimal places, with ties rounded away from zero.
    """
    return _parse_decimal(text, precision=18, scale=2)


def read_count(text: Column) -> Column:
    """Parse an integer, including forms such as ``3.0`` and ``3e2``, returning null if invalid."""
    number = _parse_decimal(text, precision=38, scale=18)
    return F.when(matches_pattern(text, "[+-]?[0-9]++"), text.try_cast(COUNT)).when(
        number % 1 == 0, number.try_cast(COUNT)
    )


def read_time(text: Column, time_format: str | None = None) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null if invalid.

    Expects an ISO date or timestamp without a time zone, unless ``time_format`` specifies a Spark
    datetime pattern.
    """
    if time_format:
        return F.from_csv(
            text,
            f"time {TIMESTAMP}",
            {"timestampNTZFormat": time_format, "sep": "\x1f"},
        ).getField("time")
    return F.when(matches_pattern(text, _TIME_PATTERN), text.try_cast(TIMESTAMP))


def parse_as_type(
    text: Column, data_type: str, time_format: str | None = None
) -> Column:
    """Parse a string as one of the warehouse column types, returning null if invalid."""
    if data_type == MONEY:
        return read_money(text)
    if data_type == COUNT:
        return read_count(text)
    if data_type == TIMESTAMP:
        return read_time(text, time_format)
    return text.try_cast(data_type)


def fail_if_unparsed(parsed: Column, text: Column, column_name: str) -> Column:
    """Return the parsed value, or fail the job with the unparseable ``text`` in the error."""
    parse_error = F.raise_error(F.concat(F.lit(f"unreadable {column_name}: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def classify_parse_result(text: Column, parsed: Column) -> Column:
    """Classify the result of parsing ``text`` as ``missing``, ``unreadable`` or ``ok``."""
    return first_matching_label(
        {"missing": text.isNull(), "unreadable": parsed.isNull()}, otherwise="ok"
    )


def infer_type(text: Column) -> Column:
    """Aggregate to the narrowest type fitting all non-null values, or ``empty`` if none exist."""
    type_checks = {
        name: F.bool_and(matches_pattern(text, pattern))
        for name, pattern in TYPE_PATTERNS.items()
    }
    return first_matching_label(
        {"empty": F.count(text) == 0, **type_checks}, otherwise=TEXT
    )
