"""Missing-value handling for raw export text.

Export files come from spreadsheet tools that write several spellings of
"no value". Every comparison is exact: case-sensitive and on the whole
value, so a padded or re-cased token is ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values read as missing, exactly as written (the empty string included).
# These are the default missing-value spellings of common CSV readers.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_token(col: Column) -> Column:
    """True when the value is one of the missing-value tokens (never for null)."""
    return F.coalesce(col.isin(*MISSING_TOKENS), F.lit(False))


def is_missing(col: Column) -> Column:
    """True when the value is null or a missing-value token."""
    return col.isNull() | col.isin(*MISSING_TOKENS)


def null_if_missing(col: Column) -> Column:
    """The value itself, or null when it is null or a missing-value token."""
    return F.when(~col.isin(*MISSING_TOKENS), col)
