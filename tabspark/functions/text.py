"""Expressions for messy exported text: Unicode trimming, strict numbers, labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property: U+0009..U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with optional point and fraction
# (or a point and fraction), optional exponent.
PLAIN_NUMBER = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# CSV field values read as missing (the pandas reader's default missing-value list).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Lower-cased target text mapped to the positive and the negative class.
POSITIVE_LABEL_TEXT = ("yes", "true", "1")
NEGATIVE_LABEL_TEXT = ("no", "false", "0")


def apart(value: Column, change: Callable[[Column], Column]) -> Column:
    """``change(value)`` as a lambda, which stays out of the code that Spark compiles for a whole stage.

    For expressions used on many columns: together they would make a method
    too large for the JVM to optimise, which then runs several times slower.
    """
    return F.transform(F.array(value), change)[0]


def has_padding(c: Column | str) -> Column:
    """True when the first or last character is white space (false for '' and null)."""
    c = F.col(c) if isinstance(c, str) else c
    ws = F.lit(WHITE_SPACE)
    edge = (F.instr(ws, F.substring(c, 1, 1)) > 0) | (F.instr(ws, F.substring(c, -1, 1)) > 0)
    return F.coalesce((F.length(c) > 0) & edge, F.lit(False))


def trim_white_space(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; a blank becomes '', null stays null.

    Most values carry no padding, so the character-set trim runs only when an
    end character is white space.
    """
    c = F.col(c) if isinstance(c, str) else c
    return apart(c, lambda text: F.when(has_padding(text), F.btrim(text, F.lit(WHITE_SPACE))).otherwise(text))


def parse_number(c: Column | str) -> Column:
    """Text to double when, once trimmed, it is a plain number; anything else is null.

    The anchored pattern extracts the whole value or nothing, and the empty
    string casts to null, so the input is referenced once (no nested CASE).
    """
    return F.regexp_extract(trim_white_space(c), PLAIN_NUMBER, 0).try_cast("double")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True for null and for NaN."""
    return nan_to_null(c).isNull()


def label_from_text(c: Column | str) -> Column:
    """1 for yes/true/1, 0 for no/false/0 (any case), null for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    low = F.lower(c)
    return (
        F.when(low.isin(*POSITIVE_LABEL_TEXT), F.lit(1))
        .when(low.isin(*NEGATIVE_LABEL_TEXT), F.lit(0))
        .cast("int")
    )
