"""Reports over the layered tables and the claim feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summary_by_policy_type(summary: DataFrame) -> DataFrame:
    """Per policy type as stored (NULL is a group): policies, policies with claims, claims and
    claimed amount by status.

    Counts are distinct, so a policy row present twice or a claim reached through two policy
    rows counts once per type. Amounts sum over distinct claims whose status is exactly the
    word; NULL amounts are ignored and a type with none gets 0.
    """
    counts = summary.groupBy("policy_type").agg(
        F.count_distinct("policy_id").cast("bigint").alias("policies"),
        F.count_distinct(F.when(F.col("claim_id").isNotNull(), F.col("policy_id"))).cast("bigint").alias(
            "policies_with_claims"
        ),
        F.count_distinct("claim_id").cast("bigint").alias("claims"),
    )
    claims = (
        summary.filter(F.col("claim_id").isNotNull())
        .select("policy_type", "claim_id", "claim_amount", "claim_status")
        .distinct()
    )

    def amount(status: str) -> F.Column:
        return F.sum(F.when(F.col("claim_status") == status, F.col("claim_amount")))

    amounts = claims.groupBy("policy_type").agg(
        amount("Approved").alias("approved"), amount("Pending").alias("pending"), amount("Rejected").alias("rejected")
    )
    joined = counts.join(amounts, counts["policy_type"].eqNullSafe(amounts["policy_type"]), "left")
    zero = F.lit(0).cast("decimal(38,2)")
    return joined.select(
        counts["policy_type"],
        "policies",
        "policies_with_claims",
        "claims",
        F.coalesce(F.col("approved").cast("decimal(38,2)"), zero).alias("approved_amount"),
        F.coalesce(F.col("pending").cast("decimal(38,2)"), zero).alias("pending_amount"),
        F.coalesce(F.col("rejected").cast("decimal(38,2)"), zero).alias("rejected_amount"),
    )
