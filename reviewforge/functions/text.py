"""Parsers and sanitisers for the free-text fields of the feeds.

Every function returns a Column built from native Spark expressions, so the
work stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal numeral: digits with an optional fraction, or a point and
# digits, with an optional exponent such as e3.  No sign, no suffix.
PLAIN_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A signed decimal numeral, as accepted for helpful-vote counts.
SIGNED_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing whitespace, including newlines and tabs.
EDGE_WHITESPACE = r"^\s+|\s+$"

# Missing-value tokens of the pandas CSV reader, which the hand-off between
# cleaning steps went through; a cell exactly equal to one of them is missing.
DEFAULT_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, newlines and tabs included."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def parse_price(c: Column | str, thousands: bool = False) -> Column:
    """Free-text price to a double, or NULL when it cannot be read.

    Deletes every ``$`` (and every comma when ``thousands``), keeps the text
    before the first ``-`` (so a range gives its low end), strips surrounding
    whitespace and then accepts only a plain decimal numeral.  Markup such as
    ``<span>``, signs, suffixes (``12.5f``), words (``free``, ``inf``), numbers too
    large for a double and, by default, thousands commas all give NULL.
    """
    text = F.replace(_col(c), F.lit("$"), F.lit(""))
    if thousands:
        text = F.replace(text, F.lit(","), F.lit(""))
    text = strip_whitespace(F.substring_index(text, "-", 1))
    ok = text.rlike(PLAIN_DECIMAL) & ~text.startswith("<")
    number = text.try_cast("double")
    return F.when(ok & (number < float("inf")), number)


def parse_votes(c: Column | str) -> Column:
    """Helpful-vote text to a bigint count, truncating toward zero.

    Commas and surrounding whitespace are removed, the rest is read as a
    decimal number and truncated (``1,204`` gives 1204, ``7.9`` gives 7).
    NULL stays NULL; empty text and words such as ``many`` give NULL.
    """
    text = strip_whitespace(F.replace(_col(c), F.lit(","), F.lit("")))
    number = F.when(text.rlike(SIGNED_DECIMAL), text.try_cast("double"))
    return F.when(number.isNotNull() & (F.abs(number) < F.lit(9.2e18)),
                  number.cast("bigint"))


def sanitize_text(c: Column | str) -> Column:
    """Make text safe for a CSV hand-off.

    Every double quote becomes a single quote, and a value that is exactly one
    backslash becomes a vertical bar; other backslashes stay.  Idempotent.
    """
    col = _col(c)
    return F.when(col == F.lit("\\"), F.lit("|")).otherwise(
        F.replace(col, F.lit('"'), F.lit("'")))


def sanitize_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Apply :func:`sanitize_text` to the named columns, keeping column order."""
    cols = set(columns)
    return df.select([sanitize_text(name).alias(name) if name in cols else F.col(name)
                      for name in df.columns])


def category_from_filename(c: Column | str) -> Column:
    """Category name of a feed file: text before the first ``.``, lower-cased,
    with a trailing ``_5`` removed (``Electronics_5.json`` gives ``electronics``)."""
    return F.regexp_replace(F.lower(F.substring_index(_col(c), ".", 1)), "_5$", "")


def clean_brand_name(c: Column | str) -> Column:
    """Delete tabs and newlines from a brand name; spaces and case are kept."""
    return F.regexp_replace(_col(c), "[\t\n]", "")


def is_missing(c: Column | str, tokens: Iterable[str] = DEFAULT_MISSING_TOKENS) -> Column:
    """True when the value is NULL or exactly one of the missing tokens."""
    col = _col(c)
    return col.isNull() | col.isin(list(tokens))


def utc_date_of_epoch(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    days = F.floor(_col(c) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def epoch_seconds_ntz(c: Column | str) -> Column:
    """Whole epoch seconds (rounded down) of a timestamp read as UTC wall time."""
    col = _col(c).cast("timestamp_ntz")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, col)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
