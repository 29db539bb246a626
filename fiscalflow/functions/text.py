"""Parsing and normalising the text cells of landed sheets.

All cells of a landed sheet arrive as text. These helpers turn them into
years, amounts and padded codes with built-in Spark expressions, so they run
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first number in an amount cell: an optional minus sign directly before
# a digit, then digits and thousands commas with an optional fraction, or a
# bare fraction; then an optional exponent. "(1,250)" reads as 1250 and
# "12 est." as 12: surrounding text is ignored.
AMOUNT_NUMBER_PATTERN = r"-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"

# A plain decimal number with optional surrounding white space, as accepted
# for GDP and price-index cells (thousands separators are not allowed).
PLAIN_NUMBER_PATTERN = r"^\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*$"

# Account sheet file names: BUDGET-{release}-DB-{1 budget authority, 2 outlays}.{ext}
RELEASE_FILE_PATTERN = r"^BUDGET-(\d{4})-DB-([12])\."

BUDGET_AUTHORITY = "budget.authority"
OUTLAYS = "outlays"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """First number in a text cell as a double, commas dropped; null when the
    cell is null or holds no number. Most cells are a zero or a whole number
    and nothing else; those need no search."""
    c = _col(c)
    found = F.regexp_extract(c, AMOUNT_NUMBER_PATTERN, 0)
    number = F.replace(found, F.lit(","), F.lit("")).try_cast("double")
    whole = c.rlike(r"^-?[0-9]{1,18}$")
    return F.when(c == "0", F.lit(0.0)).when(whole, c.try_cast("double")).otherwise(F.when(found != "", number))


def parse_amount_dollars(c: Column | str, factor: float = 1000.0) -> Column:
    """Amount cell in thousands of dollars to dollars; a blank or
    unparseable cell counts as 0."""
    return F.coalesce(parse_amount(c) * F.lit(factor), F.lit(0.0))


def has_number(c: Column | str) -> Column:
    """True when the cell text contains a number under the amount rule."""
    return _col(c).rlike(AMOUNT_NUMBER_PATTERN)


def is_blank(c: Column | str) -> Column:
    """True for null cells and cells holding only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def to_number(c: Column | str) -> Column:
    """Strict text to double: a plain decimal number or null (thousands
    separators, 'n.a.' and any other text give null)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER_PATTERN), F.trim(c).try_cast("double"))


def parse_year_label(c: Column | str) -> Column:
    """Fiscal-year label of a price-table row to an integer.

    The label is cut at its first non-digit when something follows that
    character ('2024 estimate' -> 2024); what is left must be a whole
    number ('2009*' and 'Fiscal Year' give null)."""
    c = _col(c)
    cut = F.regexp_replace(c, r"^([0-9]*)[^0-9].+", "$1")
    digits = F.regexp_extract(cut, r"^([0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def parse_year_header(c: Column | str) -> Column:
    """A sheet header made of exactly four digits as its year, else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}$"), c.cast("int"))


def pad_code(c: Column | str, width: int = 3, fill: str = "0") -> Column:
    """Left-pad a code with zeros to ``width`` characters. Longer codes are
    kept whole (plain lpad would truncate them) and null stays null."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def clean_name_base(c: Column | str) -> Column:
    """Header text to a lower snake-case name, before de-duplication:
    lower-case, every run of characters other than ASCII letters and digits
    becomes one '_', '_' is removed at both ends, and a leading digit gets
    an 'x' prefix ('1976' -> 'x1976', 'On- or Off- Budget' ->
    'on_or_off_budget')."""
    c = _col(c)
    snake = F.regexp_replace(F.lower(c), r"[^a-z0-9]+", "_")
    trimmed = F.regexp_replace(snake, r"^_|_$", "")
    return F.when(trimmed.rlike(r"^[0-9]"), F.concat(F.lit("x"), trimmed)).otherwise(trimmed)


def release_year(source_file: Column | str) -> Column:
    """Release year of an account sheet file name, or null if the name does
    not follow the release naming rule."""
    s = _col(source_file)
    y = F.regexp_extract(s, RELEASE_FILE_PATTERN, 1)
    return F.when(y != "", y.cast("int"))


def release_budget_type(source_file: Column | str) -> Column:
    """Budget type of an account sheet file name: DB-1 is budget authority,
    DB-2 outlays; null if the name does not follow the naming rule."""
    s = _col(source_file)
    n = F.regexp_extract(s, RELEASE_FILE_PATTERN, 2)
    return F.when(n == "1", F.lit(BUDGET_AUTHORITY)).when(n == "2", F.lit(OUTLAYS))


def price_table_release(source_file: Column | str) -> Column:
    """Release of a price-table file: the leading four digits of its name."""
    s = _col(source_file)
    y = F.regexp_extract(s, r"^([0-9]{4})", 1)
    return F.when(y != "", y.cast("int"))
