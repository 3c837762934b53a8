"""Normalise names, ids and contact details."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName

_WHITESPACE_PATTERN = r"[ \t\r\n]+"
_ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def standardise_name(name: ColumnOrName) -> Column:
    """Collapse whitespace and capitalise each word. Hyphens and apostrophes do not split words."""
    words = F.split(F.trim(F.regexp_replace(name, _WHITESPACE_PATTERN, " ")), " ")
    capitalised = F.transform(
        words,
        lambda word: F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        ),
    )
    return empty_to_null(F.array_join(capitalised, " "))


def lower_without_whitespace(text: ColumnOrName) -> Column:
    """Lowercase and remove all whitespace, returning null if the result is empty."""
    return empty_to_null(F.regexp_replace(F.lower(text), _WHITESPACE_PATTERN, ""))


def lower_and_trim(text: ColumnOrName) -> Column:
    """Lowercase and trim spaces, returning null if the result is empty."""
    return empty_to_null(F.lower(F.trim(text)))


def extract_digits(text: ColumnOrName) -> Column:
    """Keep only ASCII digits, returning null if there are none."""
    return empty_to_null(F.regexp_replace(text, "[^0-9]+", ""))


def normalise_id(identifier: ColumnOrName) -> Column:
    """Trim spaces and uppercase ASCII letters to fix common data entry errors in an id."""
    return F.translate(F.trim(identifier), _ASCII_LETTERS, _ASCII_LETTERS.upper())
