"""Bulk preparation of report e-mails.

Builds one ``recipient_email, subject, body`` row per recipient with an escaped
HTML table body, and writes the rows for a separate sender.  Nothing is sent.
Each body lists at most ``max_rows`` rows, chosen by a ranked window that Spark
limits inside each task, so no recipient's rows are gathered unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import full_name, html_escape
from ledgerlens.plans.reports import negative_banker_calls
from ledgerlens.sources.sinks import replace_table
from ledgerlens.warehouse import Warehouse

HEADER = "<table><tr><th>date</th><th>customer</th><th>issue</th></tr>"


def banker_negative_call_mail(
    wh: Warehouse, start_key: int = 20250901, end_key: int = 20250930, label: str = "2025-09", max_rows: int = 50
) -> DataFrame:
    """One e-mail row per private banker listing their clients' negative calls in the period."""
    calls = negative_banker_calls(wh, start_key, end_key)
    per_call = calls.groupBy("private_banker_key", "call_id").agg(
        F.min(
            F.struct(
                F.to_date("call_datetime").alias("d"),
                full_name(F.col("first_name"), F.col("last_name"), null_as_empty=True).alias("n"),
                F.col("call_description").alias("i"),
            )
        ).alias("_c"),
        F.first("banker_email").alias("banker_email"),
        F.first("banker_full_name").alias("banker_full_name"),
    )
    w = Window.partitionBy("private_banker_key").orderBy(F.col("_c.d").desc(), F.col("call_id").asc())
    ranked = per_call.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= max_rows)
    cell = lambda c: F.concat(F.lit("<td>"), html_escape(F.coalesce(c, F.lit(""))), F.lit("</td>"))
    row_html = F.concat(
        F.lit("<tr>"), cell(F.date_format(F.col("_c.d"), "yyyy-MM-dd")), cell(F.col("_c.n")), cell(F.col("_c.i")), F.lit("</tr>")
    )
    rows = ranked.select("private_banker_key", "banker_email", "banker_full_name", "_rank", row_html.alias("_html"))
    mail = rows.groupBy("private_banker_key").agg(
        F.first("banker_email").alias("recipient_email"),
        F.first("banker_full_name").alias("_name"),
        F.array_sort(F.collect_list(F.struct("_rank", "_html"))).alias("_rows"),
    )
    return mail.select(
        "private_banker_key",
        "recipient_email",
        F.concat(F.lit(f"Negative calls {label}: "), F.col("_name")).alias("subject"),
        F.concat(F.lit(HEADER), F.array_join(F.transform("_rows", lambda r: r["_html"]), ""), F.lit("</table>")).alias("body"),
    )


def write_outbox(mail: DataFrame, out_dir: str) -> DataFrame:
    """Write outbox rows to ``<out_dir>/outbox`` (replacing them) for a separate sender."""
    return replace_table(mail, f"{out_dir}/outbox")
