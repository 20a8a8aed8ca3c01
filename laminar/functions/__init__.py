"""Column expressions shared by the operators."""

from laminar.functions.hashing import (
    encoded_value,
    fingerprint,
    hash_columns,
    hash_prefix_value,
    plain_row_hash,
    safe_row_hash,
    value_text,
    with_row_hash,
)
from laminar.functions.rules import exactly_one_of, month_start, outside_values

__all__ = [
    "encoded_value",
    "exactly_one_of",
    "fingerprint",
    "hash_columns",
    "hash_prefix_value",
    "month_start",
    "outside_values",
    "plain_row_hash",
    "safe_row_hash",
    "value_text",
    "with_row_hash",
]
