"""Amount anomalies, near-duplicate losses and learned drift thresholds on rows built here.

All claim rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import statistics
from decimal import Decimal

from laminar.plans import claim_reports
from tests.conftest import data_dir


def blended(levels):
    """Median and median deviation of log amounts, from the widest group to the narrowest."""
    median = mad = 0.0
    for i, amounts in enumerate(levels):
        logs = [math.log(a) for a in amounts]
        own = statistics.median_low(logs)
        weight = len(logs) / (len(logs) + 20) if i else 1.0
        median = weight * own + (1 - weight) * median
        mad = weight * statistics.median_low([abs(x - own) for x in logs]) + (1 - weight) * mad
    return median, mad


def test_every_claim_is_scored_against_its_group(spark):
    groups = {
        (1, "fire"): [1000 + 10 * i for i in range(30)] + [250000, -5],
        (1, "wind"): [1100, 1000000],  # a group of two
        (2, None): [40 + i for i in range(9)],
        (3, "theft"): [1.5],
    }
    types = {1: "Home", 2: "Auto"}
    rows = [(p, Decimal(a), cause) for (p, cause), amounts in groups.items() for a in amounts]
    rows = [(i, *r) for i, r in enumerate(rows)]
    claims = spark.createDataFrame(rows, "claim_id bigint, policy_id bigint, claim_amount decimal(18,2), loss_cause string")
    policy_types = spark.createDataFrame(list(types.items()), "policy_id bigint, policy_type string")
    found = {r.claim_id: r.reason for r in claim_reports.amount_anomalies(claims, policy_types).collect()}

    expected = {}
    for i, policy, amount, cause in rows:
        if amount <= 0:
            expected[i] = "non_positive_amount"
            continue
        everyone = [float(a) for _, _, a, _ in rows if a > 0]
        of_type = [float(a) for _, p, a, _ in rows if a > 0 and types.get(p) == types.get(policy)]
        own = [float(a) for _, p, a, c in rows if a > 0 and types.get(p) == types.get(policy) and c == cause]
        median, mad = blended([everyone, of_type, own])
        z = 0.6745 * (math.log(float(amount)) - median) / mad
        if abs(z) > 3.5:
            expected[i] = "unusually_high" if z > 0 else "unusually_low"
    assert found == expected
    assert found[30] == found[33] == "unusually_high" and found[31] == "non_positive_amount"


def test_near_duplicates_group_close_claims_of_one_policy(spark):
    d = dt.date
    rows = [
        (10, 1, d(2025, 1, 1), Decimal("1000.00"), "Water damage in the kitchen"),
        (11, 1, d(2025, 1, 2), Decimal("1020.00"), "kitchen water damage"),
        (12, 1, d(2025, 1, 3), Decimal("5000.00"), "theft of a bicycle"),
        (13, 2, d(2025, 1, 1), Decimal("1000.00"), None),
        (14, 2, d(2025, 1, 2), Decimal("1001.00"), None),
        (15, 2, d(2025, 3, 1), Decimal("1000.00"), None),
        (16, 3, d(2025, 1, 1), Decimal("700.00"), "hail on the roof"),
        (17, 3, d(2025, 1, 2), Decimal("700.00"), "engine failure on highway"),
        (18, None, d(2025, 1, 1), Decimal("700.00"), None),
    ]
    claims = spark.createDataFrame(rows, "claim_id bigint, policy_id bigint, claim_date date, claim_amount decimal(18,2), claim_notes string")
    groups = {}
    for r in claim_reports.near_duplicate_groups(claims).collect():
        groups.setdefault(r.group_id, set()).add(r.claim_id)
    assert sorted(map(sorted, groups.values())) == [[10, 11], [13, 14]]


def test_learned_threshold_is_mean_plus_three_deviations(spark):
    row = claim_reports.claims_snapshot_drift_threshold(spark, data_dir("sf0.001")).first()
    history = [abs(float(r.drift)) for r in claim_reports.drift_history(
        claim_reports.read_claims(spark, data_dir("sf0.001")), claim_reports.MONTH_END_CUTOFFS).collect()]
    assert row.periods == len(history) == 15
    expected = math.ceil((statistics.mean(history) + 3 * statistics.stdev(history)) * 100) / 100
    assert abs(float(row.learned_threshold) - expected) < 0.011
    assert row.configured_threshold == Decimal("2.50")


def brute_force_groups(rows):
    """Groups by comparing all pairs of each policy's claims, in plain Python."""

    def words(note):
        return {w for w in re.split(r"[^\w]+|_", (note or "").lower()) if w}

    by_policy = {}
    for r in rows:
        if None not in (r.claim_id, r.policy_id, r.claim_date, r.claim_amount):
            by_policy.setdefault(r.policy_id, []).append((r.claim_date.toordinal(), r.claim_amount, words(r.claim_notes), r.claim_id))
    group = {c[3]: c[3] for claims in by_policy.values() for c in claims}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for claims in by_policy.values():
        claims.sort(key=lambda c: c[0])
        for i, (day, amount, a, claim) in enumerate(claims):
            for later, other_amount, b, other in claims[i + 1 :]:
                if later - day > 3:
                    break
                close = abs(amount - other_amount) <= Decimal("0.05") * max(abs(amount), abs(other_amount))
                if close and (a == b or len(a & b) >= 0.5 * len(a | b)):
                    low, high = sorted((root(claim), root(other)))
                    group[high] = low
    members = {}
    for claim in group:
        members.setdefault(root(claim), []).append(claim)
    return sorted(sorted(g) for g in members.values() if len(g) > 1)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    current = claim_reports.claims_latest_state(spark, data_dir("sf0.01")).drop("versions")
    got = {}
    for r in claim_reports.near_duplicate_groups(current).collect():
        got.setdefault(r.group_id, []).append(r.claim_id)
    assert sorted(sorted(g) for g in got.values()) == brute_force_groups(current.collect())
