"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built only from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from shoplens.functions.text import (
    DEFAULT_STOP_WORDS,
    TOKEN_SEPARATORS,
    ascii_word,
    ascii_words,
    split_tokens,
)
from shoplens.functions.records import (
    checked_long,
    field,
    record_fields,
    wall_clock,
)
from shoplens.functions.measures import (
    checked_product,
    checked_sum,
    hour_label,
    rate_as_float,
    wrap_to_int32,
)

__all__ = [
    "DEFAULT_STOP_WORDS",
    "TOKEN_SEPARATORS",
    "ascii_word",
    "ascii_words",
    "split_tokens",
    "checked_long",
    "field",
    "record_fields",
    "wall_clock",
    "checked_product",
    "checked_sum",
    "hour_label",
    "rate_as_float",
    "wrap_to_int32",
]
