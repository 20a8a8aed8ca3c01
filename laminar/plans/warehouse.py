"""Catalog-backed storage for the layered pipeline.

A :class:`Warehouse` is one catalog database per layer (raw, silver, gold, audit), all stored
below one folder. Tables are ordinary Spark catalog tables in Parquet:

* appends use ``saveAsTable(mode='append')``;
* a batch is removed with ``ALTER TABLE ... DROP PARTITION`` on a table partitioned by batch;
* a rewrite (merge result, audit update) is written to a staging table first and then swapped
  in with ``ALTER TABLE ... RENAME``, because Parquet tables have no row-level update and a
  table cannot be overwritten while the new contents are still read from it. The swap is not
  atomic: a reader between the drop and the rename sees no table. Keyed tables can be
  bucketed on their key so that a merge shuffles only the incoming rows.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from laminar.operators.incremental import common_type
from laminar.session import stored, work_root

LAYERS = ("raw", "silver", "gold", "audit")

# Table property that tells what the table's contents were last rewritten for.
MARK = "laminar.mark"

# Logged rows are written as whole objects. Spark would otherwise take them apart into a column per field,
# which takes as long again as everything else about writing them.
WHOLE_OBJECTS = {"spark.sql.variant.writeShredding.enabled": "false", "spark.sql.variant.inferShreddingSchema": "false"}


class Warehouse:
    def __init__(self, spark: SparkSession, location: str, namespace: str, buckets: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.namespace = namespace
        self.buckets = buckets if buckets is not None else int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._locks: dict[str, threading.RLock] = {}
        self._locks_guard = threading.Lock()
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION '{self.location}/{layer}.db'")

    @classmethod
    def create(cls, spark: SparkSession, location: str | None = None, buckets: int | None = None) -> Warehouse:
        """A new, empty warehouse in its own folder below ``location`` (default: the session's shared folder).

        ``buckets`` is the bucket count of its keyed tables; by default the session's shuffle
        partition count.
        """
        namespace = "lam_" + uuid.uuid4().hex[:12]
        root = location or work_root(spark)
        return cls(spark, f"{root}/{namespace}", namespace, buckets)

    @contextmanager
    def lock(self, name: str) -> Iterator[None]:
        """Serialise writers of one table: independent models may run in parallel threads, and
        two jobs committing into the same table folder at once would collide."""
        with self._locks_guard:
            table_lock = self._locks.setdefault(name, threading.RLock())
        with table_lock:
            yield

    def database(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def exists(self, name: str) -> bool:
        self.finish_swap(name)
        return self.spark.catalog.tableExists(name)

    def read(self, name: str) -> DataFrame | None:
        """The table, or None when it does not exist (a first run)."""
        return self.spark.table(name) if self.exists(name) else None

    def finish_swap(self, name: str) -> None:
        """Complete a rewrite interrupted between dropping the table and renaming its staging copy.

        A staging table is registered only after its data is fully written, so when it exists
        without the table it holds the new contents and is renamed into place. When both exist,
        the swap never started and the staging copy is dropped; the step that made it reruns.
        """
        staging = f"{name}__next"
        if not self.spark.catalog.tableExists(staging):
            return
        with self.lock(name):
            if not self.spark.catalog.tableExists(staging):
                return
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"DROP TABLE IF EXISTS {staging}")
            else:
                self._put_in_place(staging, name)

    def _put_in_place(self, staging: str, name: str) -> None:
        """Rename a written table to its final name, and its partitions' folders with it."""
        self.spark.sql(f"ALTER TABLE {staging} RENAME TO {name}")
        columns = self.partition_columns(name)
        if not columns:
            return
        # Not every catalog moves the partitions when it moves their table.
        folder = self._folder(name)
        for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
            values = dict(zip(columns, (part.partition("=")[2] for part in row[0].split("/")), strict=True))
            spec = ", ".join(f"`{c}` = {_quoted(v)}" for c, v in values.items())
            self.spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {_quoted(f'{folder}/{row[0]}')}")
        self.spark.catalog.refreshTable(name)

    def partition_columns(self, name: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(name) if c.isPartition]

    def _writer(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        co_partitioned: bool = False,
    ):
        if bucket_by and not co_partitioned:
            # Hash-partition on the bucket key first, so that each task writes one bucket file
            # instead of one file per bucket it happens to hold. A merge with a table bucketed
            # the same way is already partitioned like that and skips this shuffle.
            df = df.repartition(self.buckets, *bucket_by)
        writer = df.write.format("parquet")
        if any(isinstance(f.dataType, VariantType) for f in df.schema):
            writer = writer.options(**WHOLE_OBJECTS)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(self.buckets, *bucket_by).sortBy(*bucket_by)
        return writer

    def create_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = ()
    ) -> None:
        """Create (or fully replace) a table with the DataFrame's rows."""
        with self.lock(name):
            if self.exists(name):
                self.replace(name, df, partition_by, bucket_by)
                return
            self._writer(df, partition_by, bucket_by).mode("errorifexists").saveAsTable(name)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = (), bucket_by: Sequence[str] = ()) -> None:
        """Append rows, creating the table on first use.

        Columns that the table lacks are added to it, with NULL on the rows it holds; columns that
        the rows lack are NULL on them. Where a column comes in another type, the table is rewritten to
        the type that holds both, see :func:`~laminar.operators.incremental.common_type`.
        """
        with self.lock(name):
            if self.exists(name):
                df = self._fit_columns(name, df)
            self._writer(df, partition_by, bucket_by).mode("append").saveAsTable(name)
            # Rows of a streaming micro-batch belong to another session, whose writes this one would not see.
            self.spark.catalog.refreshTable(name)

    def _fit_columns(self, name: str, df: DataFrame) -> DataFrame:
        held = {f.name.lower(): f for f in self.spark.table(name).schema}
        given = {c.lower() for c in df.columns}
        new = [f for f in df.schema if f.name.lower() not in held]
        if new:
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({added})")
        missing = {f.name: F.lit(None).cast(f.dataType) for key, f in held.items() if key not in given}
        # Types with the same name differ at most in whether their parts may be NULL.
        moved = [f for f in df.schema if f.name.lower() in held and f.dataType.simpleString() != held[f.name.lower()].dataType.simpleString()]
        wanted = {f.name: common_type(held[f.name.lower()].dataType, f.dataType) for f in moved}
        changed = {held[c.lower()].name: F.col(c).cast(t) for c, t in wanted.items() if t != held[c.lower()].dataType}
        if changed:
            df = stored(df)  # the new rows may be computed from the files that are now replaced
            self.replace(name, self.spark.table(name).withColumns(changed), partition_by=self.partition_columns(name))
        return df.withColumns(missing | {c: F.col(c).cast(t) for c, t in wanted.items() if t != df.schema[c].dataType})

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        co_partitioned: bool = False,
        verify: Callable[[DataFrame], None] | None = None,
        mark: str | None = None,
    ) -> None:
        """Rewrite a table with new contents that may be computed from the table itself.

        ``verify`` is called with the written contents before they take the table's place; if it
        raises, they are dropped and the table stays as it is. ``mark`` is stored with the new contents and
        takes effect together with them, see :meth:`mark_of`. ``co_partitioned`` says the rows are
        already hash-partitioned on ``bucket_by`` into the table's bucket count, as the result of a join with
        the bucketed table on its key is.
        """
        staging = f"{name}__next"
        with self.lock(name):
            self.spark.sql(f"DROP TABLE IF EXISTS {staging}")
            written = f"{name}__unverified" if verify or mark else staging
            self.spark.sql(f"DROP TABLE IF EXISTS {written}")
            self._writer(df, partition_by, bucket_by, co_partitioned).mode("errorifexists").saveAsTable(written)
            if verify:
                try:
                    verify(self.spark.table(written))
                except BaseException:
                    self.spark.sql(f"DROP TABLE {written}")
                    raise
            if mark:
                self.spark.sql(f"ALTER TABLE {written} SET TBLPROPERTIES ('{MARK}' = {_quoted(mark)})")
            if written != staging:
                self.spark.sql(f"ALTER TABLE {written} RENAME TO {staging}")
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
            self._put_in_place(staging, name)

    def mark_of(self, name: str) -> str | None:
        """What the last marked rewrite of a table was for; None if there was none."""
        if not self.exists(name):
            return None
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(MARK)

    def drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def partition_values(self, name: str, column: str) -> list[int]:
        """Integer partition values of a table partitioned by ``column``, from the catalog only."""
        values = []
        for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect():
            for part in row[0].split("/"):
                key, _, value = part.partition("=")
                if key == column and value != "__HIVE_DEFAULT_PARTITION__":
                    values.append(int(value))
        return values

    def drop_previous_batch(self, name: str, column: str = "batch_id") -> int | None:
        """Delete the batch numbered one below the newest; returns the number removed, if any."""
        batches = self.partition_values(name, column)
        if not batches:
            return None
        previous = max(batches) - 1
        if previous not in batches:
            return None
        with self.lock(name):
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({column} = {previous})")
        return previous

    def put_partition(self, name: str, df: DataFrame, column: str, value: int) -> None:
        """Store rows as one partition of a table, in the place of what it held, so that a repeated step changes nothing."""
        with self.lock(name):
            if self.exists(name):
                # Also removes files of a write that was stopped before its partition was listed.
                self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column} = {value})")
                self.spark.sql(f"ALTER TABLE {name} DROP PARTITION ({column} = {value})")
            self.append(name, df.withColumn(column, F.lit(value)), partition_by=[column])

    def overwrite_partition(self, name: str, df: DataFrame, column: str, value: int) -> None:
        """Exchange the rows of one partition for new ones, which may be computed from the table itself.

        The partition holds its former rows until the new ones are written.
        """
        rows = stored(df)
        columns = ", ".join(f"`{c}`" for c in self.spark.table(name).columns if c != column)
        with self.lock(name):
            self.spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({column} = {value}) SELECT {columns} FROM {{rows}}", rows=rows)

    def append_beside_others(self, name: str, df: DataFrame) -> None:
        """Append rows as one more partition of a table partitioned by a number, whoever else appends to it.

        The rows are written to a folder of their own and then listed in the catalog. Two plain appends of
        different drivers to one table would remove each other's unfinished files.
        """
        (column,) = self.partition_columns(name)
        number = self.reserve_number(name, max(self.partition_values(name, column), default=0) + 1)
        folder = f"{self._folder(name)}/{column}={number}"
        df.select(*[c for c in self.spark.table(name).columns if c != column]).write.parquet(folder)
        self.spark.sql(f"ALTER TABLE {name} ADD PARTITION ({column} = {number}) LOCATION {_quoted(folder)}")
        self.spark.catalog.refreshTable(name)

    def _folder(self, name: str) -> str:
        return next(r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r.col_name == "Location")

    def reserve_number(self, series: str, least: int) -> int:
        """The first number from `least` on that no driver has reserved in this series, now reserved.

        A number is reserved by creating a file of that name, which only one driver can do. This needs
        storage that creates files atomically, as HDFS and local disks do.
        """
        number = int(least)
        while not self._create_file(f"{self.location}/reserved/{series}/{number}"):
            number += 1
        return number

    def _create_file(self, name: str) -> bool:
        """Create an empty file; False if it exists."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(name)
        storage = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        storage.mkdirs(path.getParent())
        if storage.getUri().getScheme() == "file":  # Hadoop looks first and creates then, which is two steps
            return jvm.java.io.File(path.toUri().getPath()).createNewFile()
        try:
            storage.create(path, False).close()
            return True
        except Py4JJavaError:
            if storage.exists(path):
                return False
            raise

    def describe(self, name: str, description: str | None, columns: dict[str, str] | None = None) -> None:
        """Store a table's description and column descriptions in the catalog."""
        with self.lock(name):
            if description is not None:
                self.spark.sql(f"COMMENT ON TABLE {name} IS {_quoted(description)}")
            for column, text in (columns or {}).items():
                self.spark.sql(f"ALTER TABLE {name} ALTER COLUMN {column} COMMENT {_quoted(text)}")

    def publish_view(
        self, name: str, query: str, columns: Sequence[str], description: str | None, column_docs: dict[str, str]
    ) -> None:
        """Create or replace a view over ``query`` with its description and column descriptions."""
        listed = ", ".join(f"{c} COMMENT {_quoted(column_docs[c])}" if c in column_docs else c for c in columns)
        comment = f" COMMENT {_quoted(description)}" if description is not None else ""
        with self.lock(name):
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} ({listed}){comment} AS {query}")

    def count(self, name: str) -> int:
        return self.spark.table(name).count() if self.exists(name) else 0


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
