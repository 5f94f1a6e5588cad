"""Column expressions for text and arrays."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word delimited only by ASCII whitespace.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# A word delimited by any non-alphanumeric ASCII character. Characters are listed individually
# because Java tests those against one bitmap, whereas each range in a class costs a call.
PLAIN_WORD = (
    "[^" + "".join(rf"\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
)


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def tokenize_lowercase(text: Column, token_pattern: str) -> Column:
    """Lowercase ASCII letters only, then return all matches of ``token_pattern``."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(token_pattern), 0)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(SPACED_WORD)).cast("long")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, passing the value to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression used inside a higher-order function is otherwise re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in O(n log n) steps by doubling the stride on each pass."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.nvl(F.get(sums, i - stride), F.lit(0))
        )

    def scan(array: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(array), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, scan_step)

    return let(values, scan)
