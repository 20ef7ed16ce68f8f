"""Typed loads of delivered files into the warehouse.

Delivered files are read with the declared schema; nothing is inferred.  CSV
files are read as text first and then cast, so that a value that does not fit
its type fails the load (ANSI casts) instead of silently becoming NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens import schemas
from ledgerlens.sources.sinks import replace_table

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
}


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed, positional CSV load: one header line, optional double quotes, spaces trimmed.

    Columns bind by position.  A row with the wrong number of fields or a value
    that does not fit its type fails the load.
    """
    raw = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST").schema(_as_text(schema)).csv(path)
    return _cast_to(raw, schema)


def csv_load_ragged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`csv_load`, but short rows are padded with NULL and extra fields dropped."""
    raw = spark.read.options(**_CSV_OPTIONS, mode="PERMISSIVE").schema(_as_text(schema)).csv(path)
    return _cast_to(raw, schema)


# One field: in double quotes, with nothing but spaces around them, or everything up to a comma or line break.
# Possessive quantifiers keep the match linear in the text and free of recursion.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf"(?: *+{_QUOTED} *+(?=[,\n]|\z)|[^,\n]*+)"


def csv_records(files: DataFrame, content: str, columns: Sequence[str]) -> DataFrame:
    """The records of CSV files whose whole texts stand in the column ``content``, all as text.

    Each file's first line is a header.  Fields bind to ``columns`` by position: missing
    ones are NULL, surplus ones are dropped.  A field in double quotes may hold commas,
    line breaks and doubled quotes; a quote within other text is an ordinary character, as
    is a backslash.  Spaces around fields go, and empty fields are NULL.  Empty lines and
    NULL files hold no records.
    """
    lines = F.regexp_extract_all(F.col(content), F.lit(rf"({_FIELD}(?:,{_FIELD})*+)(?:\n|\z)"), F.lit(1))
    records = files.select(F.explode(F.slice(lines, F.lit(2), F.size(lines))).alias("_record")).where("_record != ''")

    def value(field: Column) -> Column:
        bare = F.trim(field)
        inside = F.replace(F.substring(bare, F.lit(2), F.length(bare) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(bare.rlike(rf"\A{_QUOTED}\z"), inside).otherwise(bare), F.lit(""))

    fields = F.regexp_extract_all(F.concat(F.lit(","), "_record"), F.lit(f",({_FIELD})"), F.lit(1))
    split = records.select(F.transform(F.slice(fields, 1, len(columns)), value).alias("_fields"))
    return split.select(*[F.get("_fields", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def load_call_files(files: DataFrame, path: str, now: dt.datetime | None = None) -> DataFrame:
    """Load delivered call-centre files into the staging table at ``path``, replacing it; returns the stored table.

    ``files`` has one row per file with its text in ``content``.  ``load_timestamp`` is
    the load time (``now``, if given).  A value that does not fit its column's type fails
    the load and leaves the earlier table.
    """
    schema = schemas.schema("stg_call_center_log")
    delivered = [c for c in schema.names if c != "load_timestamp"]
    typed = column_defaults(csv_records(files, "content", delivered), schema, {"load_timestamp": schemas.NOW}, now)
    return replace_table(replace_table(typed, f"{path}_checked"), path)


def _default_value(value: object, now: dt.datetime | None):
    if value == schemas.NOW:
        return F.lit(now).cast("timestamp_ntz") if now else F.localtimestamp()
    if value == schemas.TODAY:
        return F.lit(now.date()) if now else F.current_date()
    return F.lit(value)


def column_defaults(
    df: DataFrame, schema: StructType, defaults: dict | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """``df`` with every column of ``schema``, in schema order, absent ones filled with their default.

    ``defaults`` maps a column to a constant, ``schemas.NOW`` (load time) or
    ``schemas.TODAY`` (load date); absent columns without one are NULL.  Columns
    that ``df`` has keep their values, NULLs included.  Pass ``now`` to pin the
    clock so that a rerun writes the same rows.
    """
    present = set(df.columns)
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        value = F.col(f.name) if f.name in present else _default_value(defaults.get(f.name), now)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def csv_load_columns(
    spark: SparkSession,
    path: str,
    schema: StructType,
    columns: Sequence[str],
    defaults: dict | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Load files holding only ``columns`` (in that order); the others take their defaults.

    Quoted fields may contain newlines (transcripts, document chunks), so files
    are read whole rather than split.
    """
    file_schema = StructType([StructField(c, StringType(), True) for c in columns])
    raw = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", multiLine="true").schema(file_schema).csv(path)
    return column_defaults(raw, schema, defaults, now)


def read_delivered(spark: SparkSession, source_base: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One delivered table (``<source_base>/<table>.<fmt>``) read with its declared schema.

    A declared column that the files lack is an error, not a column of NULLs.
    """
    schema = schemas.schema(table)
    path = f"{source_base.rstrip('/')}/{table}.{fmt}"
    if fmt == "csv":
        return csv_load(spark, path, schema)
    if missing := set(schema.names) - set(spark.read.format(fmt).load(path).columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).format(fmt).load(path)


def warehouse_load(
    spark: SparkSession,
    source_base: str,
    target_base: str,
    tables: Iterable[str] = schemas.DELIVERED_TABLES,
    fmt: str = "parquet",
) -> DataFrame:
    """Load every delivered table into ``<target_base>/<table>.parquet``, replacing earlier copies.

    Rows are written exactly as delivered.  Returns ``table_name, rows_loaded``
    counted from the written tables (Parquet footers, no data scan).
    """
    counts = []
    for table in tables:
        target = f"{target_base.rstrip('/')}/{table}.parquet"
        read_delivered(spark, source_base, table, fmt).write.mode("overwrite").parquet(target)
        counts.append(
            spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
                F.lit(table).alias("table_name"), "rows_loaded"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), counts)
