"""Access to the warehouse tables as lazy DataFrames.

A :class:`Warehouse` names a base location that holds one Parquet dataset per
table (``<base>/<table>.parquet``; a file or a folder of files).  Tables are read
with their declared schema, so Spark never infers one and every query sees the
same types; nothing is read until an action runs, and Catalyst pushes filters and
column pruning down to each scan.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas


class Warehouse:
    """The bank warehouse at ``base_path``: one lazily read DataFrame per table."""

    def __init__(self, spark: SparkSession, base_path: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_path = base_path.rstrip("/")
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, **tables: DataFrame) -> "Warehouse":
        """A warehouse over DataFrames already in hand (for example built in a test)."""
        return cls(spark, "", tables)

    def path(self, table: str) -> str:
        return f"{self.base_path}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if not self.base_path:
                raise KeyError(f"table {name!r} was not supplied")
            reader = self.spark.read
            if name in schemas.TABLE_DDL:
                reader = reader.schema(schemas.schema(name))
            self._tables[name] = reader.parquet(self.path(name))
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> "Warehouse":
        """A copy of this warehouse in which ``name`` is replaced by ``df``."""
        return Warehouse(self.spark, self.base_path, {**self._tables, name: df})


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir`` from the session.  When a local-mode session
    has none (a test or a laptop), a fresh private folder is made and set, so that
    ``DataFrame.checkpoint`` works there too.  A cluster session without the
    setting is refused: a folder on one machine is not visible to executors and
    is lost with it.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.conf.set("spark.checkpoint.dir", made)
    spark.sparkContext.setCheckpointDir(made)
    return made


def output_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder under the shared folder for the tables one job writes.

    Jobs that must be rerunnable (replace, never duplicate) use a stable ``run``
    name; by default each call gets a fresh folder so concurrent runs never clash.
    """
    base = shared_dir(spark)
    leaf = run if run is not None else uuid.uuid4().hex
    path = f"{base}/ledgerlens/{job}/{leaf}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def job_output_dir(spark: SparkSession, job: str, source: str) -> str:
    """The stable output folder of ``job`` run over ``source``.

    The same job over the same input always writes to the same folder, so a rerun
    replaces its earlier output instead of adding to it.
    """
    return output_dir(spark, job, hashlib.sha1(source.encode()).hexdigest()[:16])
