"""Text rules of the report, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest alias shown in a column key, in characters (code points).
ALIAS_LENGTH = 100

# What the sheet treats as a number: optional white space and sign, digits
# with optional commas after the first digit and an optional fraction, or a
# point and digits, then an optional exponent and white space; or NaN or
# Infinity in any case. The same text is valid in Java regex and RE2.
NUMERIC_PATTERN = (
    r"\A[\t\n\x0B\f\r ]*[+-]?([0-9][0-9,]*(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*\z"
    r"|\A[\t\n\x0B\f\r ]*[+-]?(?i:nan|infinity)[\t\n\x0B\f\r ]*\z"
)

NUMBER = "Number"
STRING = "String"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alias_of(variable) -> Column:
    """The first 100 characters of an attribute name."""
    return F.substring(_col(variable), 1, ALIAS_LENGTH)


def column_key(row_no, alias) -> Column:
    """``<row_no>_<alias>``: the number keeps equal aliases apart."""
    return F.concat(_col(row_no).cast("string"), F.lit("_"), _col(alias))


def null_to_empty(value) -> Column:
    """A NULL value shows, and competes, as the empty string."""
    return F.coalesce(_col(value), F.lit(""))


def is_numeric_text(text) -> Column:
    """True where the sheet would store the text as a number."""
    return F.coalesce(_col(text).rlike(NUMERIC_PATTERN), F.lit(False))


def cell_type(text) -> Column:
    """``Number`` or ``String``, the tag a sheet cell gets for its text."""
    return F.when(is_numeric_text(text), F.lit(NUMBER)).otherwise(F.lit(STRING))


def fold_name(text) -> Column:
    """Case-insensitive form of an attribute name: trailing spaces removed,
    lower case; accents and Unicode forms are kept."""
    return F.lower(F.rtrim(_col(text)))


def fold_code(text) -> Column:
    """Case-insensitive form of a code: surrounding spaces removed, lower case."""
    return F.lower(F.trim(_col(text)))


def number_value(text) -> Column:
    """The number a text spells, without its commas and white space, or NULL.

    Texts that are not finite numbers, or start with a 0 before another digit
    (as codes like ``007`` do), are no numbers."""
    plain = F.regexp_replace(_col(text), r"[,\t\n\x0B\f\r ]", "")
    number = plain.try_cast("double")
    return F.when(is_numeric_text(text) & ~plain.rlike(r"\A[+-]?0[0-9]") & (F.abs(number) < float("inf")), number)
