"""Build a warehouse from a few hand-written rows; tables not given are empty."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlens import schemas
from ledgerlens.warehouse import Warehouse

T0 = dt.datetime(2025, 11, 1)


def _defaults(table: str) -> dict:
    out = {}
    for f in schemas.schema(table).fields:
        name = f.dataType.simpleString()
        if name.startswith("timestamp"):
            out[f.name] = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc) if name == "timestamp" else T0
    return out


def build(spark, **tables: list[dict]) -> Warehouse:
    frames = {}
    for table in schemas.TABLE_DDL:
        schema = schemas.schema(table)
        rows = []
        for given in tables.get(table, []):
            row = {**_defaults(table), **given}
            values = []
            for f in schema.fields:
                v = row.get(f.name)
                if isinstance(v, (int, float)) and f.dataType.simpleString().startswith("decimal"):
                    v = Decimal(str(v))
                values.append(v)
            rows.append(tuple(values))
        frames[table] = spark.createDataFrame(rows, schema)
    return Warehouse.from_frames(spark, **frames)
