"""Strict parsing of CSV lines and fields.

Column order varies between export files, and malformed records must be distinguished from unusual
but valid ones. Spark's CSV reader binds columns by position and silently repairs broken quoting,
so lines are parsed with these expressions instead. Codegen puts them all in one method, and the JVM
does not JIT-compile methods over 8,000 bytes, so per-field expressions must stay small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dispatchlens.functions.columns import string_array_literal
from dispatchlens.functions.time import SECOND, duration, timestamp_literal

# Type for free-form string IDs. The ``.0`` that some exporters append to numbers is stripped.
TEXT_ID = "text_id"

# Tokens that exporters write for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_VALID_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_FIELD_CONTENT = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+,'
_INTEGER = r"\A-?[0-9]++(?:\.0)?\z"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = _DATE + r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping enclosing quotes. Return null if quoting is malformed."""
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE),
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT), 1),
    )


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~F.array_contains(string_array_literal(MISSING_TOKENS), field), field)


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field without trimming whitespace."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def infer_narrowest_type(field: Column) -> Column:
    """Aggregate to the first type that fits all values: empty, bigint, double, boolean or string."""
    type_checks = {
        "bigint": field.rlike(r"\A-?[0-9]++\z") & field.try_cast("bigint").isNotNull(),
        "double": field.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z"),
        "boolean": field.isin("True", "False"),
    }
    inferred = F.when(F.count(field) == 0, "empty")
    for data_type, matches_type in type_checks.items():
        inferred = inferred.when(F.count_if(matches_type) == F.count(field), data_type)
    return inferred.otherwise("string")


def strip_line_ending(line: Column) -> Column:
    """Strip the trailing CR left by splitting CRLF lines on LF."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_header(first_line: Column) -> Column:
    """Parse column names from a header line. Return an empty array if quoting is malformed."""
    line = F.regexp_replace(first_line, r"\A\uFEFF|\r\z", "")
    return F.coalesce(F.transform(split_fields(line), field_text), F.array())


def cast_field(
    field: Column, data_type: str, time_formats: Iterable[str] = ()
) -> Column:
    """Cast a field to ``data_type``, returning null if invalid. ``200.0`` is a valid integer.

    ``time_formats`` lists additional timestamp formats to accept, as keys of ``TIME_FORMATS``.
    """
    if data_type in ("int", "bigint"):
        return F.when(
            field.rlike(_INTEGER), F.substring_index(field, ".", 1).try_cast(data_type)
        )
    if data_type == "timestamp_ntz":
        return F.coalesce(
            _parse_timestamp(field),
            *[TIME_FORMATS[name](field) for name in time_formats],
        )
    if data_type == TEXT_ID:
        return F.regexp_replace(field_text(field), r"\A([0-9]++)\.0\z", "$1")
    return field_text(field).try_cast(data_type)


def _parse_timestamp(field: Column) -> Column:
    return F.when(field.rlike(rf"\A{_TIME}\z"), field.try_cast("timestamp_ntz"))


def _parse_date(field: Column) -> Column:
    return F.when(field.rlike(rf"\A{_DATE}\z"), field.try_cast("timestamp_ntz"))


def _parse_unix_time(field: Column) -> Column:
    seconds = F.when(field.rlike(r"\A\d{10}\z"), field).try_cast("bigint")
    return timestamp_literal("1970-01-01") + seconds * duration(SECOND)


def _parse_offset_time(field: Column) -> Column:
    pattern = rf"\A({_TIME})(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))\z"
    local_time, offset = (F.regexp_extract(field, pattern, group) for group in (1, 2))
    utc_offset = F.coalesce(offset.try_cast("interval hour to minute"), duration(0))
    return local_time.try_cast("timestamp_ntz") - utc_offset


# Parsers for dates, 10-digit Unix seconds, and timestamps with Z or an offset (converted to UTC).
TIME_FORMATS = {
    "date": _parse_date,
    "unix": _parse_unix_time,
    "offset": _parse_offset_time,
}
