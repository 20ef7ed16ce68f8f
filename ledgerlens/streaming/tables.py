"""Stream sources, and tables that streams extend batch by batch.

State lives in written tables, not in the streaming state store.  Every batch has a
folder of its own in each table it writes, and no batch touches another one's.  What
a batch writes follows from its own rows and from earlier batches alone, so a batch
that is replayed after a stop, wherever it stopped, replaces what it had written by
the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def read_table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A streaming read of a Parquet table that is a folder of files or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Make ``rows`` the part of batch number ``batch`` in the table at ``path``."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")


def read_batches(spark: SparkSession, path: str, columns: str, before: int | None = None) -> DataFrame:
    """The table at ``path`` with the number of each row's ``batch``; with ``before``, earlier batches only.

    ``columns`` are the table's columns with their types, as in SQL.  A table that no batch has written yet is empty.  Other read errors are raised.
    """
    numbered = f"{columns}, batch bigint"
    try:
        table = spark.read.schema(numbered).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], numbered)
    return table if before is None else table.where(F.col("batch") < before)
