"""Row predicates and small derived values used by checks and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Claim statuses a claim row may carry, compared as exact strings.
CLAIM_STATUSES = ("Approved", "Pending", "Rejected")

# Policy types accepted by the policy-type check, compared as exact strings.
ACCEPTED_POLICY_TYPES = ("Health", "Life", "Auto")


def exactly_one_of(c: Column, values: Sequence[str]) -> Column:
    """True when the value equals one of ``values`` exactly; NULL counts as not one of them."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def outside_values(c: Column, values: Sequence[str], null_passes: bool) -> Column:
    """True for values outside ``values``; NULL is outside unless ``null_passes``."""
    if null_passes:
        return c.isNotNull() & ~c.isin(list(values))
    return ~exactly_one_of(c, values)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a DATE."""
    return F.trunc(F.to_date(ts), "month")
