"""Warehouse writes: bucket layout of keyed tables and merges written back without a reshuffle.

Rows are made up for the test.
"""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from laminar.operators.incremental import merge_upsert
from laminar.plans.warehouse import Warehouse


def data_files(wh: Warehouse, layer: str, table: str) -> list[str]:
    folder = f"{wh.location}/{layer}.db/{table}".removeprefix("file:")
    return [f for f in glob.glob(os.path.join(folder, "*.parquet"))]


def test_unverified_contents_never_take_the_tables_place(spark):
    wh = Warehouse.create(spark)
    name = wh.name("silver", "t")

    def refuse(written):
        assert written.count() == 9
        raise ValueError("refused")

    for held in (None, 3):
        with pytest.raises(ValueError, match="refused"):
            wh.replace(name, spark.range(9), verify=refuse)
        assert wh.count(name) == (held or 0)
        wh.replace(name, spark.range(3), verify=lambda written: None)
    assert len(spark.catalog.listTables(wh.database("silver"))) == 1


def test_logged_objects_are_stored_whole(spark):
    wh = Warehouse.create(spark)
    name = wh.name("audit", "log")
    rows = spark.range(3).select(F.to_variant_object(F.struct("id", F.lit("a").alias("text"))).alias("data"))
    wh.create_table(name, rows)
    wh.append(name, rows)
    wh.replace(name, spark.table(name))
    wh.append(name, rows)
    files = data_files(wh, "audit", "log")
    assert files and all("typed_value" not in str(pq.read_schema(f)) for f in files)
    found = spark.table(name).select(F.col("data").cast("string")).collect()
    assert sorted(r[0] for r in found) == sorted(f'{{"id":{i},"text":"a"}}' for i in range(3) for _ in range(3))


def test_appending_fits_columns_both_ways(spark):
    wh = Warehouse.create(spark)
    name = wh.name("raw", "t")
    wh.append(name, spark.range(1).selectExpr("id", "'x' AS old", "1 AS batch"), partition_by=["batch"])
    wh.append(name, spark.range(1).selectExpr("id", "2.5D AS new", "2 AS batch"), partition_by=["batch"])
    assert {tuple(r) for r in spark.table(name).select("id", "old", "new", "batch").collect()} == {(0, "x", None, 1), (0, None, 2.5, 2)}


def test_merge_into_a_bucketed_table_keeps_one_file_per_bucket(spark, capsys):
    wh = Warehouse.create(spark, buckets=4)
    name = wh.name("silver", "t")
    target = spark.range(1000).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    wh.create_table(name, target, bucket_by=["k"])
    assert len(data_files(wh, "silver", "t")) == 4
    source = spark.range(990, 1010).select(F.col("id").alias("k"), F.lit("new").alias("v"))
    merged = merge_upsert(spark.table(name), source, ["k"])
    capsys.readouterr()
    merged.explain(mode="formatted")
    tree = capsys.readouterr().out.split("\n\n")[0]
    assert tree.count("- Exchange") == 1, "only the incoming rows are shuffled"
    wh.replace(name, merged, bucket_by=["k"], co_partitioned=True)
    assert len(data_files(wh, "silver", "t")) == 4
    rows = dict((r.k, r.v) for r in spark.table(name).collect())
    assert len(rows) == 1010 and rows[995] == "new" and rows[10] == "old" and rows[1005] == "new"


def test_appended_columns_of_another_type(spark):
    """A batched table takes the type that holds the values of both, and keeps its rows and batches."""
    wh = Warehouse.create(spark)
    name = wh.name("raw", "typed")
    wh.append(name, spark.sql("SELECT 7L AS a, 1.25BD AS b, 1 AS c, 1 AS batch_id"), partition_by=["batch_id"])
    wh.append(name, spark.sql("SELECT 'P8' AS a, 2.5000BD AS b, 5000000000L AS c, 2 AS batch_id"), partition_by=["batch_id"])
    wh.append(name, spark.sql("SELECT 9 AS a, 3 AS b, 3 AS c, 3 AS batch_id"), partition_by=["batch_id"])
    rows = sorted((r.batch_id, r.a, float(r.b), r.c) for r in spark.table(name).collect())
    assert rows == [(1, "7", 1.25, 1), (2, "P8", 2.5, 5000000000), (3, "9", 3.0, 3)]
    assert wh.partition_values(name, "batch_id") == [1, 2, 3]
