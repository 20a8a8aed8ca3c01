"""Properties of merges, fingerprints and quarantine on generated rows (all values are made up)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laminar.functions.hashing import fingerprint
from laminar.operators.incremental import merge_upsert
from laminar.operators.quarantine import exclude_quarantined

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.one_of(st.none(), st.text(max_size=4))
keyed_rows = st.dictionaries(st.integers(0, 50), values, max_size=12).map(lambda d: sorted(d.items()))


@SETTINGS
@given(target=keyed_rows, source=keyed_rows)
def test_upsert_with_unique_keys_is_idempotent(spark, target, source):
    schema = "k bigint, v string"
    t = spark.createDataFrame(target, schema)
    s = spark.createDataFrame(source, schema)
    once = merge_upsert(t, s, ["k"])
    twice = merge_upsert(once, s, ["k"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() == len({k for k, _ in target} | {k for k, _ in source})


@SETTINGS
@given(rows=st.lists(st.tuples(values, values), max_size=15), parts=st.integers(1, 5))
def test_fingerprint_ignores_order_and_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "a string, b string")

    def fp(frame):
        return frame.agg(fingerprint([F.col("a"), F.col("b")])).first()[0]

    assert fp(df) == fp(df.repartition(parts).orderBy(F.rand(7)))


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.integers(0, 20)), max_size=20),
       logged=st.lists(st.one_of(st.none(), st.integers(0, 20)), max_size=8))
def test_kept_plus_dropped_rows_equal_the_input(spark, keys, logged):
    rows = spark.createDataFrame([(k,) for k in keys], "claim_id bigint")
    log = spark.createDataFrame([(k,) for k in logged], "claim_id bigint").filter("claim_id IS NOT NULL")
    kept = [r.claim_id for r in exclude_quarantined(rows, log, "claim_id").collect()]
    bad = set(k for k in logged if k is not None)
    assert sorted(kept) == sorted(k for k in keys if k is not None and k not in bad)
    dropped = [k for k in keys if k is None or k in bad]
    assert len(kept) + len(dropped) == len(keys)
