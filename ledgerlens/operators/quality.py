"""Constraint checks that Parquet tables do not enforce.

Each check is one pass over its table: NULL counts are one aggregate with a
``count_if`` per column, key repeats and orphans are grouped on the key before
any join, and value rules become an array of findings per row that is exploded
only where a rule fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``table_name, column_name, null_count`` for each column, zero counts included."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
        ).alias("_x")
    ).select(F.lit(table).alias("table_name"), "_x.column_name", "_x.null_count")


def repeated_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """``table_name, column_name, key_value, occurrences`` for key values held by several rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "occurrences",
        )
    )


def orphan_keys(child: DataFrame, child_table: str, child_column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-NULL child values without a parent row, with the number of child rows holding each."""
    per_value = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(F.col(child_column).alias("_value"))
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    parents = parent.select(F.col(parent_column).alias("_value"))
    return per_value.join(parents, "_value", "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(child_column).alias("child_column"),
        F.col("_value").cast("bigint").alias("key_value"),
        "orphan_rows",
    )


def rule_findings(df: DataFrame, table: str, row_key: Column, rules: Sequence[tuple[str, Column, str]]) -> DataFrame:
    """Distinct ``table_name, column_name, row_key, reason`` for each (column, failing condition, reason).

    A NULL condition never fails.
    """
    found = F.filter(
        F.array(
            *[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("c"), F.lit(reason).alias("r")))
                for col, cond, reason in rules
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(row_key.cast("string").alias("row_key"), F.explode(found).alias("_f"))
        .select(F.lit(table).alias("table_name"), F.col("_f.c").alias("column_name"), "row_key", F.col("_f.r").alias("reason"))
        .distinct()
    )
