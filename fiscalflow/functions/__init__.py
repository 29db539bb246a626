"""Column-level expressions. Every function maps Columns to a Column and
stays inside Spark's JVM expression engine (no Python UDFs)."""

from fiscalflow.functions.text import (
    AMOUNT_NUMBER_PATTERN,
    clean_name_base,
    pad_code,
    parse_amount,
    parse_amount_dollars,
    parse_year_header,
    parse_year_label,
    release_budget_type,
    release_year,
    price_table_release,
    has_number,
    is_blank,
    to_number,
)

__all__ = [
    "AMOUNT_NUMBER_PATTERN",
    "clean_name_base",
    "pad_code",
    "parse_amount",
    "parse_amount_dollars",
    "parse_year_header",
    "parse_year_label",
    "release_budget_type",
    "release_year",
    "price_table_release",
    "has_number",
    "is_blank",
    "to_number",
]
