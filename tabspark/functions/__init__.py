"""Column-level helpers built from Spark SQL built-ins (no Python UDFs)."""

from tabspark.functions.text import (
    NEGATIVE_LABEL_TEXT,
    NULL_TOKENS,
    PLAIN_NUMBER,
    POSITIVE_LABEL_TEXT,
    WHITE_SPACE,
    has_padding,
    is_missing,
    label_from_text,
    nan_to_null,
    parse_number,
    trim_white_space,
)

__all__ = [
    "NEGATIVE_LABEL_TEXT",
    "NULL_TOKENS",
    "PLAIN_NUMBER",
    "POSITIVE_LABEL_TEXT",
    "WHITE_SPACE",
    "has_padding",
    "is_missing",
    "label_from_text",
    "nan_to_null",
    "parse_number",
    "trim_white_space",
]
