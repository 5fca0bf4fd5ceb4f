"""Column expressions that standardise raw feed text (all JVM-side built-ins)."""

from lodestar.functions.parsing import (
    MISSING_TOKENS,
    NUMBER_PATTERN,
    TIMESTAMP_FORMAT,
    TIMESTAMP_PREFIX,
    null_missing_tokens,
    null_missing_tokens_sql,
    parse_double,
    parse_double_sql,
    parse_int,
    parse_int_sql,
    parse_timestamp,
    parse_timestamp_sql,
    sql_name,
    sql_string,
    standardize_text,
    standardize_text_sql,
    trim_spaces,
    trim_spaces_sql,
    zipcode_text,
    zipcode_text_sql,
)

__all__ = [
    "MISSING_TOKENS",
    "NUMBER_PATTERN",
    "TIMESTAMP_FORMAT",
    "TIMESTAMP_PREFIX",
    "null_missing_tokens",
    "null_missing_tokens_sql",
    "parse_double",
    "parse_double_sql",
    "parse_int",
    "parse_int_sql",
    "parse_timestamp",
    "parse_timestamp_sql",
    "sql_name",
    "sql_string",
    "standardize_text",
    "standardize_text_sql",
    "trim_spaces",
    "trim_spaces_sql",
    "zipcode_text",
    "zipcode_text_sql",
]
