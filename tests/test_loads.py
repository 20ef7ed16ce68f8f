"""Typed loads: CSV quirks, whole-warehouse loads and failure on values that do not fit."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from ledgerlens import jobs
from ledgerlens.schemas import DELIVERED_TABLES
from ledgerlens.sources import loaders

SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "branch_key", "type": "long", "nullable": True, "metadata": {}},
            {"name": "branch_id", "type": "string", "nullable": True, "metadata": {}},
            {"name": "amount", "type": "decimal(15,2)", "nullable": True, "metadata": {}},
        ],
    }
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="ledgerlens-csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_load_trims_and_unquotes(spark):
    path = _write('branch_key,branch_id,amount\n 1 , "BR0001" ,12.50\n2,"BR ""2""",\n')
    rows = loaders.csv_load(spark, path, SCHEMA).orderBy("branch_key").collect()
    assert [tuple(r) for r in rows] == [(1, "BR0001", __import__("decimal").Decimal("12.50")), (2, 'BR "2"', None)]


def test_csv_load_rejects_a_value_that_does_not_fit(spark):
    path = _write("branch_key,branch_id,amount\nx,BR1,1.00\n")
    with pytest.raises(Exception):
        loaders.csv_load(spark, path, SCHEMA).collect()


def test_csv_ragged_pads_short_rows_and_drops_extra_fields(spark):
    path = _write("branch_key,branch_id,amount\n1,BR1\n2,BR2,3.00,extra\n")
    rows = loaders.csv_load_ragged(spark, path, SCHEMA).orderBy("branch_key").collect()
    assert rows[0].amount is None and rows[1].amount is not None and len(rows) == 2


def test_csv_columns_allow_newlines_in_quotes_and_default_the_rest(spark):
    path = _write('branch_id,branch_key\n"line one\nline two",7\n')
    rows = loaders.csv_load_columns(spark, path, SCHEMA, ["branch_id", "branch_key"], {"amount": "0.00"}).collect()
    assert rows[0].branch_id == "line one\nline two" and rows[0].branch_key == 7 and str(rows[0].amount) == "0.00"


def test_warehouse_load_counts_every_delivered_row_and_reruns_identically(spark, sf001):
    import pyarrow.parquet as pq

    first = {r.table_name: r.rows_loaded for r in jobs.warehouse_load(spark, sf001).collect()}
    second = {r.table_name: r.rows_loaded for r in jobs.warehouse_load(spark, sf001).collect()}
    expected = {t: pq.ParquetFile(os.path.join(sf001, f"{t}.parquet")).metadata.num_rows for t in DELIVERED_TABLES}
    assert first == expected == second


def test_warehouse_audit_summarises_every_check(spark, sf001):
    summary = jobs.warehouse_audit(spark, sf001)
    assert summary.columns == ["check_name", "table_name", "column_name", "findings"]
    rows = summary.collect()
    missing = jobs.not_null_audit(spark, sf001).where("null_count > 0").count()
    assert {r.check_name for r in rows} == {"unique", "foreign_key", "type"} | ({"not_null"} if missing else set())
    assert len({r[:3] for r in rows}) == len(rows) and all(r.findings > 0 for r in rows)
    orphans = {(r.child_table, r.child_column): 0 for r in jobs.foreign_key_audit(spark, sf001).collect()}
    for r in jobs.foreign_key_audit(spark, sf001).collect():
        orphans[r.child_table, r.child_column] += r.orphan_rows
    assert {r[1:3]: r.findings for r in rows if r.check_name == "foreign_key"} == orphans


CALL_HEADER = "call_id,rep_id,rep_name,customer_id,customer_name,customer_email,call_datetime,call_description,call_transcript\n"


def _files(spark, *texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "file_key long, content string")


def test_call_files_keep_quoted_text_and_pad_short_records(spark, tmp_path):
    # Invented calls for this test.
    text = CALL_HEADER + (
        'C1 , R1,"Ann ""A"" Lee", 12 ,  "Bo, Jr" ,,2025-11-01 08:00:00,"", "line one\nline, two \\" \n'
        "\n"
        'C2,R2,say "hi" now\n'
        '"C3",R3,x,7,y,z,"2025-11-02 09:30:00",d,t,surplus,"more\n"\n'
        'C4,R4,"open,5,,,,,last'
    )
    stored = loaders.load_call_files(_files(spark, text, CALL_HEADER, CALL_HEADER.strip(), "", None), str(tmp_path / "calls"), dt.datetime(2025, 11, 3))
    rows = {r.call_id: tuple(r)[1:] for r in stored.collect()}
    loaded = dt.datetime(2025, 11, 3)
    assert rows == {
        "C1": ("R1", 'Ann "A" Lee', 12, "Bo, Jr", None, dt.datetime(2025, 11, 1, 8), None, "line one\nline, two \\", loaded),
        "C2": ("R2", 'say "hi" now', None, None, None, None, None, None, loaded),
        "C3": ("R3", "x", 7, "y", "z", dt.datetime(2025, 11, 2, 9, 30), "d", "t", loaded),
        "C4": ("R4", '"open', 5, None, None, None, None, "last", loaded),
    }


def test_call_files_that_do_not_fit_leave_the_earlier_table(spark, tmp_path):
    path = str(tmp_path / "calls")
    loaders.load_call_files(_files(spark, CALL_HEADER + "C1,R1\n"), path)
    for bad in ("C2,R,n,not a number\n", "C2,R,n,1,n,e,not a time\n"):
        with pytest.raises(Exception):
            loaders.load_call_files(_files(spark, CALL_HEADER + bad), path)
    assert [r.call_id for r in spark.read.parquet(path).collect()] == ["C1"]
    loaders.load_call_files(_files(spark, CALL_HEADER + "C3,R1\nC3,R1\n"), path)
    assert [r.call_id for r in spark.read.parquet(path).collect()] == ["C3", "C3"]


def _read_by_character(text):
    """Records of a delivered file, read one character at a time."""
    records, fields, field, quoted, was_quoted, i = [], [], "", False, False, 0
    while i <= len(text):
        c = text[i] if i < len(text) else "\n"
        if quoted:
            if c == '"' and text[i + 1 : i + 2] == '"':
                field, i = field + c, i + 1
            elif c == '"':
                quoted = False
            else:
                field += c
        elif c == '"' and not field.strip(" "):
            field, quoted, was_quoted = "", True, True
        elif c in ",\n":
            fields.append((field if was_quoted else field.strip(" ")) or None)
            field, was_quoted = "", False
            if c == "\n":
                records.append(fields)
                fields = []
        elif not (was_quoted and c == " "):
            field += c
        i += 1
    return [(r + [None] * 9)[:9] for r in records[1:] if r != [None]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivered_call_files_match_a_plain_reader(spark, sf001, odd_dir, folder):
    base = sf001 if folder == "sf0.01" else odd_dir
    files = spark.read.parquet(os.path.join(base, "call_log_extract.parquet"))
    want = [tuple(r) for f in files.collect() for r in _read_by_character(f.content)]
    found = [(r[0], r[1], r[2], None if r[3] is None else str(r[3]), r[4], r[5], None if r[6] is None else str(r[6]), r[7], r[8]) for r in jobs.csv_load(spark, base).collect()]
    assert len(want) > 100 and sorted(found, key=repr) == sorted(want, key=repr)
