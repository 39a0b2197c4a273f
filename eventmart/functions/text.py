"""Free-text cleaning. Only spaces are trimmed; tabs and other whitespace are treated as data."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, nullif, trim, when

# Strings treated as null in a CSV cell, matching the defaults of pandas.read_csv.
MISSING_TOKENS = (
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


def missing_tokens_to_null(
    text: Column, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace exact matches of ``tokens`` with null, leaving other values unchanged."""
    return when(~text.isin(*tokens), text)


def blank_to_null(text: Column) -> Column:
    """Trim spaces and return null if the result is empty. Case is preserved."""
    return nullif(trim(text), lit(""))


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase. A string of only spaces becomes empty, not null."""
    return lower(trim(text))


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
