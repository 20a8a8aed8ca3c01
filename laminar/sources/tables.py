"""Table readers.

Every input is a Parquet dataset (a file or a folder of files) named after the table inside a
data folder. Readers return lazy DataFrames, so filters and column choices made later reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from laminar.schemas import struct

# Declared column types of the claim feed, in feed order.
CLAIMS_SCHEMA = struct(
    "claim_id BIGINT, policy_id BIGINT, claim_amount DECIMAL(18,2), claim_date DATE, "
    "claim_status STRING, last_updated TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
    "loss_cause STRING, claim_notes STRING"
)

# Declared column types of a monthly policy extract, in extract order.
POLICIES_SCHEMA = struct(
    "policy_id BIGINT, customer_id BIGINT, policy_type STRING, start_date DATE, end_date DATE, "
    "premium_amount DECIMAL(18,2), created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, extract_date DATE"
)

# Declared column types of the failed-row log as it is stored by earlier check runs.
FAILED_ROWS_SCHEMA = struct(
    "table_name STRING, column_name STRING, error_des STRING, error_type STRING, "
    "failure_data STRING, inserted_at TIMESTAMP"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with the types stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


class SchemaMismatchError(ValueError):
    """The files of a table do not carry the declared columns and types."""


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset and fail unless its columns fit the declared schema.

    The stored schema (from the file footers only) must hold every declared column with the
    declared type; extra stored columns are ignored. The rows are then read with the
    declared schema, so downstream code sees exactly those columns.
    """
    stored = {f.name.lower(): f for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"missing column {field.name}")
        elif found.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {found.dataType.simpleString()}, declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The claim feed with its declared schema."""
    return read_declared(spark, table_path(data_dir, "claims"), CLAIMS_SCHEMA)


def read_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All monthly policy extracts with their declared schema."""
    return read_declared(spark, table_path(data_dir, "policies"), POLICIES_SCHEMA)


def read_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed-row log left by earlier check runs (failure_data as JSON text)."""
    return read_declared(spark, table_path(data_dir, "failed_rows"), FAILED_ROWS_SCHEMA)


def read_seed_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A headed CSV seed file (or folder of them) as a DataFrame.

    With a schema the columns get the declared types; without one the types are inferred from
    the data, which takes an extra pass and is meant for small static files only.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


# Column that holds a CSV record which does not fit the columns or types.
BROKEN_RECORD = "broken_record"
# Quotes inside a text are doubled; white space, line breaks and the fraction of a time are kept.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv_delivery(rows: DataFrame, path: str) -> None:
    """Write rows as headed CSV files: NULL as an empty field, empty text as a pair of quotes.

    Every text stands in quotes, so none is taken for a NULL or cut at a comma or line break.
    """
    quoted = {
        f.name: F.concat(F.lit('"'), F.replace(F.col(f.name), F.lit('"'), F.lit('""')), F.lit('"'))
        for f in rows.schema
        if f.dataType == StringType()
    }
    times = {
        f.name: F.date_format(F.col(f.name), _CSV_OPTIONS["timestampNTZFormat"]) for f in rows.schema if f.dataType == TimestampNTZType()
    }
    fields = [F.coalesce({**quoted, **times}.get(c, F.col(c)).cast("string"), F.lit("")) for c in rows.columns]
    header = ",".join(rows.columns)
    line = F.concat_ws(",", *fields)
    # One text record per row; each file starts with the header.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    rows.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value")).write.text(path)


def read_csv_delivery(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV files with declared types; records that do not fit are in BROKEN_RECORD, else NULL.

    An empty field is NULL and a pair of quotes an empty text: the mark for NULL is one that no
    text holds, as Spark would otherwise take both for NULL.
    """
    with_broken = StructType([*schema.fields, StructField(BROKEN_RECORD, StringType())])
    reader = spark.read.options(**_CSV_OPTIONS).options(
        multiLine=True, nullValue="\u0000NULL", emptyValue="", columnNameOfCorruptRecord=BROKEN_RECORD, lineSep="\n"
    )
    return reader.schema(with_broken).csv(path)
