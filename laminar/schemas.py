"""Struct types written as ``"name type, name type"`` text, usable before a session exists."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

_SIMPLE = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "variant": VariantType(),
}


def _type(text: str) -> DataType:
    text = text.strip().lower()
    found = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", text)
    if found:
        return DecimalType(int(found.group(1)), int(found.group(2)))
    return _SIMPLE[text]


def struct(columns: str) -> StructType:
    """Nullable fields from ``"a bigint, b decimal(18,2), c string"``."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, type_text = part.strip().split(None, 1)
        fields.append(StructField(name, _type(type_text), True))
    return StructType(fields)
