"""CSV field parsing for deliveries and exports.

Spark's CSV reader silently repairs stray quotes and applies one column order to all files. To avoid
both, records are validated and split with regular expressions. The quantifiers are possessive,
which keeps matching linear and non-recursive for fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.layout import HEADER_RENAMES

# Null markers that spreadsheets and data tools write to CSV files.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def has_valid_quoting(line: Column) -> Column:
    """Check that each field either has no quotes or is fully quoted with inner quotes doubled."""
    return ~line.contains('"') | line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is invalid."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting(line), fields
    )


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def missing_to_null(text: Column) -> Column:
    """Replace missing-value markers with null, leaving other values unchanged."""
    # A single literal that Spark splits once is far cheaper to plan than one literal per marker.
    markers = F.split(F.lit(",".join(MISSING_MARKERS)), ",")
    return F.when(~F.array_contains(markers, text), text)


def parse_header(header_line: Column) -> Column:
    """Parse a header line into its raw names, or an empty array if the quoting is invalid."""
    return F.coalesce(F.transform(split_fields(header_line), unquoted), F.array())


def column_name(header_name: Column) -> Column:
    """Map a header name to its canonical column name."""
    name = F.lower(F.trim(header_name))
    renamed = (F.when(name == old, new) for old, new in HEADER_RENAMES.items())
    return F.coalesce(*renamed, name)
