"""Erasing customers for good: who has left, which policies go with them, and which rows hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def departed_customers(policies: DataFrame, extract: DataFrame) -> DataFrame:
    """``customer_id`` of the customers whom `policies` holds and the source's newest extract does not."""
    held = policies.select("customer_id").filter("customer_id IS NOT NULL").distinct()
    return held.join(extract.select("customer_id"), "customer_id", "left_anti")


def policies_left_alone(policies: DataFrame, departed: DataFrame) -> DataFrame:
    """``policy_id`` of the policies all of whose rows belong to departed customers.

    A policy that another customer, or an unknown one, holds as well stays.
    """
    gone = departed.select("customer_id", F.lit(True).alias("__gone"))
    rows = policies.filter("policy_id IS NOT NULL").select("policy_id", "customer_id").join(gone, "customer_id", "left")
    return rows.groupBy("policy_id").agg(F.every(F.coalesce("__gone", F.lit(False))).alias("all_gone")).filter("all_gone").select("policy_id")


def logged_id(field: str, data: str = "failure_data") -> Column:
    """A whole-number field of logged rows, written as a number or as digits; NULL if it is neither."""
    text = F.try_variant_get(F.col(data), f"$.{field}", "string")
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def without(rows: DataFrame, keys: DataFrame, value: Column | None = None) -> DataFrame:
    """Rows whose value (by default the column named like that of `keys`) is not among `keys`; NULL stays."""
    (name,) = keys.columns
    wanted = value if value is not None else F.col(name)
    return rows.withColumn("__value", wanted).join(keys.withColumnRenamed(name, "__key"), F.col("__value") == F.col("__key"), "left_anti").drop("__value")


def with_match(rows: DataFrame, keys: DataFrame, found: str, value: Column | None = None) -> DataFrame:
    """`rows` with a column `found` that tells which of them :func:`without` leaves out. `keys` holds each key once."""
    (name,) = keys.columns
    wanted = value if value is not None else F.col(name)
    hit = keys.select(F.col(name).alias("__key"), F.lit(True).alias("__hit"))
    joined = rows.withColumn("__value", wanted).join(hit, F.col("__value") == F.col("__key"), "left")
    return joined.withColumn(found, F.col("__hit").isNotNull()).drop("__value", "__key", "__hit")
