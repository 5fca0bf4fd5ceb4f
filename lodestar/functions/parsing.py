"""Parsing rules for text fields of the order-line feed.

Every rule is a Spark built-in expression, so it stays inside whole-stage code
generation and pushes no rows through Python.  Each rule exists as SQL text over a column
name (``*_sql``), which analyses in one call and suits wide projections, and as a
``Column`` function for composing with the DataFrame API; both give the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that mean "missing": the default NA markers of the pandas CSV reader,
# compared exactly (case-sensitive, before any trimming).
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

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A short number with at most five decimals: its double needs no rounding to that scale.
SHORT_NUMBER = r"^[+-]?[0-9]{1,9}([.][0-9]{0,5})?\z"
SHORT_SCALE = 5

# The fraction of a number without exponent.  An int drops it as text, because casts round 1.99... to 2.
FRACTION = r"[.][0-9]*\z"

# Leading "M/d/yyyy H:mm" text of a feed timestamp (1-2 digits except the year);
# anything after it (seconds, zone names) is ignored.
TIMESTAMP_PREFIX = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2})"
TIMESTAMP_FORMAT = "M/d/yyyy H:m"


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(column: str) -> str:
    """A back-quoted SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


# --- SQL text of each rule over an expression ``e`` (usually a quoted column name) ---


def null_missing_tokens_sql(e: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    listed = ", ".join(sql_string(t) for t in tokens)
    return f"CASE WHEN {e} IN ({listed}) THEN NULL ELSE {e} END"


def trim_spaces_sql(e: str) -> str:
    return f"trim(BOTH ' ' FROM {e})"


def standardize_text_sql(e: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    return trim_spaces_sql(null_missing_tokens_sql(e, tokens))


def parse_int_sql(e: str) -> str:
    """Texts that read back as they were written ('725') skip the costly general rule."""
    plain = f"try_cast({e} AS INT)"
    return (
        f"CASE WHEN CAST({plain} AS STRING) = {e} THEN {plain} ELSE "
        f"try_cast(CASE WHEN {e} RLIKE {sql_string(NUMBER_PATTERN)} "
        f"THEN try_cast(regexp_replace({e}, {sql_string(FRACTION)}, '.0') AS DECIMAL(38,18)) END AS INT) END"
    )


def parse_double_sql(e: str, scale: int = 5) -> str:
    """Short numbers skip the costly rounding; adding zero turns their -0.0 into 0.0, as rounding does."""
    value = f"CASE WHEN {e} RLIKE {sql_string(NUMBER_PATTERN)} THEN try_cast({e} AS DOUBLE) END"
    general = (
        f"CASE WHEN NOT isnan({value}) AND abs({value}) < double('Infinity') "
        f"THEN round({value}, {scale}) END"
    )
    if scale < SHORT_SCALE:
        return general
    return f"CASE WHEN {e} RLIKE {sql_string(SHORT_NUMBER)} THEN try_cast({e} AS DOUBLE) + 0D ELSE {general} END"


def parse_timestamp_sql(e: str) -> str:
    prefix = f"regexp_extract({e}, {sql_string(TIMESTAMP_PREFIX)}, 1)"
    return f"try_to_timestamp(nullif({prefix}, ''), {sql_string(TIMESTAMP_FORMAT)})"


def zipcode_text_sql(e: str) -> str:
    return f"CAST({parse_int_sql(e)} AS STRING)"


# --- Column forms ---


def null_missing_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the value is exactly one of ``tokens``; otherwise the value unchanged."""
    if isinstance(c, str):
        return F.expr(null_missing_tokens_sql(sql_name(c), tokens))
    return F.when(~c.isin(*tokens), c)


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    if isinstance(c, str):
        return F.expr(trim_spaces_sql(sql_name(c)))
    return F.trim(c, F.lit(" "))


def standardize_text(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Missing tokens become NULL, then outer spaces are removed."""
    if isinstance(c, str):
        return F.expr(standardize_text_sql(sql_name(c), tokens))
    return trim_spaces(null_missing_tokens(c, tokens))


def _number(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(type_name))


def parse_int(text: Column | str) -> Column:
    """Read text as a decimal number and truncate toward zero to a 32-bit int.

    Unreadable text, and values outside the 32-bit range, give NULL.
    """
    if isinstance(text, str):
        return F.expr(parse_int_sql(sql_name(text)))
    cut = F.regexp_replace(text, FRACTION, ".0")
    return F.when(text.rlike(NUMBER_PATTERN), cut.try_cast("decimal(38,18)")).try_cast("int")


def parse_double(text: Column | str, scale: int = 5) -> Column:
    """Read text as a finite double rounded half-up to ``scale`` decimals, else NULL."""
    if isinstance(text, str):
        return F.expr(parse_double_sql(sql_name(text), scale))
    value = _number(text, "double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(finite, F.round(value, scale))


def parse_timestamp(text: Column | str) -> Column:
    """Parse the leading ``M/d/yyyy H:mm`` of the text; impossible dates give NULL."""
    if isinstance(text, str):
        return F.expr(parse_timestamp_sql(sql_name(text)))
    prefix = F.regexp_extract(text, TIMESTAMP_PREFIX, 1)
    return F.try_to_timestamp(F.nullif(prefix, F.lit("")), F.lit(TIMESTAMP_FORMAT))


def zipcode_text(text: Column | str) -> Column:
    """Postal code through the int rule and back to text: '00725' and '725.0' give '725'."""
    return parse_int(text).cast("string")
