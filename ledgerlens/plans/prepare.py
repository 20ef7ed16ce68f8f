"""Preparation jobs that turn delivered rows into clean, derived warehouse tables.

Ingest jobs deduplicate, normalise and quarantine; derivation jobs compute what
the warehouse otherwise receives precomputed (sentiment labels, interaction
facts, running balances, anomaly flags, risk bands, surrogate keys and versioned
dimension history).  Jobs that write take an output folder and replace their
targets, so a rerun never duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_to_key, key_to_date
from ledgerlens.functions.text import blank_to_null, normalized_type, squeeze_spaces, tokens
from ledgerlens.operators.latest import latest_per_key
from ledgerlens.operators.lookups import attach_per_key, validity_spans
from ledgerlens.operators.ranking import number_rows
from ledgerlens.operators.running import segmented_running_sum
from ledgerlens.sources.sinks import clustered_write, replace_table

STAGED_CALL_COLUMNS = (
    "call_id",
    "rep_id",
    "rep_name",
    "customer_id",
    "customer_name",
    "customer_email",
    "call_datetime",
    "call_description",
    "call_transcript",
    "load_timestamp",
)

# Sentiment lexicon: words that make a call more positive (+1) or more negative (-1).
POSITIVE_WORDS = ("thank", "thanks", "great", "happy", "excellent", "resolved", "good", "quick", "fine", "approved")
NEGATIVE_WORDS = (
    "frustrated",
    "terrible",
    "bad",
    "sorry",
    "waiting",
    "locked",
    "declined",
    "fraud",
    "slow",
    "missing",
    "late",
)

# Credit score bands: (lowest score of the band, label), highest band last.
SCORE_BANDS = ((0, "Poor"), (580, "Fair"), (670, "Good"), (740, "Very Good"), (800, "Excellent"))


def latest_staged_calls(stg: DataFrame) -> DataFrame:
    """One row per call_id: the copy with the latest load_timestamp.

    Copies equal in call_id and load_timestamp are identical, so which one wins a
    tie does not matter.  Copies are compared by sorting, transcripts included, so the
    rows are dealt into parts of limited size first: a large file would otherwise be
    sorted by one task.  Each part keeps one copy of a call, however often it was staged.
    """
    payload = [c for c in STAGED_CALL_COLUMNS if c not in ("call_id", "load_timestamp")]
    dealt = stg.hint("rebalance", "call_id", "load_timestamp")
    return latest_per_key(dealt, ["call_id"], ["load_timestamp"], payload).select(*STAGED_CALL_COLUMNS)


# --- ingest -------------------------------------------------------------------------------


def clean_transactions(txn: DataFrame, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Deduplicated, normalised transactions and the quarantined rows with a reason.

    Exact repeats count once (rows equal in transaction_key are copies).  The type
    is trimmed and upper-cased.  A row is quarantined when its amount is NULL or
    negative, its branch is NULL or its type is NULL.  Both outputs are
    range-partitioned by transaction date, and deduplication reuses that
    partitioning, so the whole job shuffles once.
    """
    n = partitions or int(txn.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (
        txn.withColumn("transaction_type", normalized_type(F.col("transaction_type")))
        .withColumn("transaction_date", key_to_date(F.col("transaction_date_key")))
        .repartitionByRange(n, "transaction_date", "transaction_key")
        .dropDuplicates(["transaction_date", "transaction_key"])
    )
    reason = (
        F.when(F.col("transaction_amount").isNull(), "amount_null")
        .when(F.col("transaction_amount") < 0, "amount_negative")
        .when(F.col("branch_key").isNull(), "branch_null")
        .when(F.col("transaction_type").isNull(), "type_null")
    )
    tagged = rows.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    quarantined = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "quarantine_reason")
    return clean, quarantined


def transaction_ingest(txn: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean transaction table clustered by date, and the quarantine beside it.

    Targets are ``<out_dir>/clean`` and ``<out_dir>/quarantine``; both are
    replaced, so a rerun never duplicates rows.  Returns the clean table as stored.
    """
    clean, quarantined = clean_transactions(txn)
    replace_table(quarantined.sortWithinPartitions("transaction_date", "transaction_key"), f"{out_dir}/quarantine")
    return clustered_write(clean, f"{out_dir}/clean", ["transaction_date"], ["transaction_key"])


def tidy_calls(stg: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest copy of each staged call with tidy text, and the calls without a customer.

    customer_name is trimmed with inner space runs squeezed (case kept),
    call_description trimmed and lower-cased, and a blank transcript becomes NULL.
    """
    calls = latest_staged_calls(stg).select(
        "call_id",
        "rep_id",
        "rep_name",
        "customer_id",
        squeeze_spaces(F.col("customer_name")).alias("customer_name"),
        "customer_email",
        "call_datetime",
        F.lower(F.trim(F.col("call_description"))).alias("call_description"),
        blank_to_null(F.col("call_transcript")).alias("call_transcript"),
        "load_timestamp",
    )
    return calls.where(F.col("customer_id").isNotNull()), calls.where(F.col("customer_id").isNull())


def call_log_ingest(stg: DataFrame, out_dir: str) -> DataFrame:
    """Write the deduplicated call table and its quarantine; return the stored call table."""
    calls, quarantined = tidy_calls(stg)
    replace_table(quarantined.withColumn("quarantine_reason", F.lit("customer_null")), f"{out_dir}/quarantine")
    return replace_table(calls, f"{out_dir}/calls")


# --- sentiment and interaction facts ------------------------------------------------------


def lexicon_score(text: Column) -> Column:
    """Sum of lexicon weights over the text's tokens (0 for NULL or blank text).

    The lexicon is a literal map inside the expression, so scoring runs in the
    JVM, row by row, with no shuffle or join.
    """
    weights = F.create_map(
        *[x for w in POSITIVE_WORDS for x in (F.lit(w), F.lit(1))],
        *[x for w in NEGATIVE_WORDS for x in (F.lit(w), F.lit(-1))],
    )
    return F.aggregate(
        tokens(text),
        F.lit(0).cast("bigint"),
        lambda acc, t: acc + F.coalesce(F.try_element_at(weights, t), F.lit(0)).cast("bigint"),
    )


def label_for(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def call_sentiment(stg: DataFrame) -> DataFrame:
    """Sentiment score and label of each staged call's latest transcript."""
    calls = latest_staged_calls(stg).select("call_id", lexicon_score(F.col("call_transcript")).alias("sentiment_score"))
    return calls.withColumn("sentiment_label", label_for(F.col("sentiment_score")))


def valid_versions(
    events: DataFrame,
    id_col: str,
    date_col: str,
    dim: DataFrame,
    dim_id: str,
    dim_key: str,
    payload: tuple[str, ...] = (),
) -> DataFrame:
    """Each event with the dimension version valid on its date: its key as ``valid_key``, and the payload.

    A version is valid when effective_date <= date < expiry_date; among several,
    the latest effective_date wins, then the higher key; NULLs when there is none.
    Versions are cut into spans that do not overlap, so every event meets one at
    most and stays where the join puts it.
    """
    spans = validity_spans(dim, dim_id, dim_key, payload).select(
        F.col(dim_id).alias("_vid"),
        "valid_from",
        "valid_until",
        F.col(dim_key).alias("valid_key"),
        *[F.col(p).alias(f"_v_{p}") for p in payload],
    )
    date = F.col(date_col)
    holds = (F.col(id_col) == F.col("_vid")) & (F.col("valid_from") <= date) & (F.col("valid_until") > date)
    return events.join(spans, holds, "left").select(
        *events.columns, "valid_key", *[F.col(f"_v_{p}").alias(p) for p in payload]
    )


def scd2_point_in_time(interactions: DataFrame, csr: DataFrame) -> DataFrame:
    """Each interaction with the representative version valid on the call's date."""
    calls = interactions.select(
        "csr_interaction_key", F.to_date("call_datetime").alias("call_date"), "csr_key"
    ).join(csr.select("csr_key", "csr_id"), "csr_key", "left")
    found = valid_versions(calls, "csr_id", "call_date", csr, "csr_id", "csr_key", ("department",))
    return found.select(
        "csr_interaction_key", "call_date", "csr_id", F.col("valid_key").alias("valid_csr_key"), "department"
    )


def interaction_fact_build(stg: DataFrame, csr: DataFrame, customers: DataFrame) -> DataFrame:
    """Interaction fact rows built from the latest copy of each staged call.

    The representative key is the version of ``rep_id`` valid on the call date;
    the customer key is kept only when a customer row has it.  Counters are one-hot
    on the lexicon label.
    """
    calls = latest_staged_calls(stg).select(
        "call_id",
        "rep_id",
        "customer_id",
        "call_datetime",
        F.to_date("call_datetime").alias("_call_date"),
        F.lower(F.trim(F.col("call_description"))).alias("call_description"),
        label_for(lexicon_score(F.col("call_transcript"))).alias("sentiment_label"),
    )
    with_csr = valid_versions(calls, "rep_id", "_call_date", csr, "csr_id", "csr_key")
    known = customers.select(F.col("customer_key").alias("customer_id"), F.col("customer_key").alias("_ck")).distinct()
    with_customer = attach_per_key(with_csr, known, "customer_id")
    label = F.col("sentiment_label")
    return with_customer.select(
        "call_id",
        F.col("valid_key").alias("csr_key"),
        F.col("_ck").alias("customer_key"),
        date_to_key(F.col("call_datetime")).alias("interaction_date_key"),
        "call_datetime",
        "call_description",
        "sentiment_label",
        F.lit(1).alias("call_count"),
        (label == "positive").cast("int").alias("positive_call_count"),
        (label == "neutral").cast("int").alias("neutral_call_count"),
        (label == "negative").cast("int").alias("negative_call_count"),
    )


def sentiment_payload_extract(interactions: DataFrame) -> DataFrame:
    """Label and score read from each interaction's JSON sentiment payload, checked against the stored label."""
    payload = F.try_parse_json(F.col("call_sentiment"))
    label = F.try_variant_get(payload, "$.label", "string")
    score = F.try_variant_get(payload, "$.score", "double")
    return interactions.select(
        "csr_interaction_key",
        label.alias("payload_label"),
        score.alias("payload_score"),
        (label == F.col("sentiment_label")).alias("label_agrees"),
    )


# --- balances, anomalies, bands, keys -----------------------------------------------------

# Transaction types that add to an account's balance; all others subtract.
CREDIT_TYPES = ("DEPOSIT", "TRANSFER_IN")
# Transaction keys per running-sum segment within one account-day.
_KEYS_PER_SEGMENT = 1 << 20


def running_balance(txn: DataFrame, accounts: DataFrame, credit_types: tuple[str, ...] = CREDIT_TYPES) -> DataFrame:
    """Each account's balance after every transaction: opening balance plus signed amounts.

    Only accounts present in ``accounts`` count; exact repeats count once.  Order
    is transaction date key, then transaction key.  Running sums are split into
    per-day segments so that an account holding a large share of all rows is
    still summed by many tasks; the opening balance joins the small table of
    segment offsets, never the transactions.
    """
    kind = normalized_type(F.col("transaction_type"))
    amount = F.coalesce(F.col("transaction_amount"), F.lit(0)).cast("decimal(18,2)")
    signed = F.when(kind.isin(*credit_types), amount).otherwise(-amount)
    rows = txn.select("transaction_key", "account_key", "transaction_date_key", signed.alias("_signed"))
    opening = accounts.groupBy("account_key").agg(
        F.first(F.coalesce(F.col("opening_balance"), F.lit(0)).cast("decimal(18,2)")).alias("_initial")
    )
    summed = segmented_running_sum(
        rows,
        "account_key",
        ["transaction_date_key", "transaction_key"],
        F.col("_signed"),
        [F.col("transaction_date_key"), F.floor(F.col("transaction_key") / _KEYS_PER_SEGMENT)],
        "_running",
        initial=opening,
        dedupe_on=["transaction_key"],
    )
    return summed.select(
        "transaction_key", "account_key", F.col("_running").cast("decimal(38,2)").alias("running_balance")
    )


def anomaly_flagging(txn: DataFrame, by: str = "customer_key", z: float = 3.0) -> DataFrame:
    """Flag amounts more than ``z`` sample standard deviations from their group's mean.

    Group statistics come from a partial aggregation, and those of the largest groups
    are broadcast to their rows, so no group's rows gather in one task.  False when
    the amount is NULL or the deviation is NULL or 0.
    """
    rows = txn.select("transaction_key", by, "transaction_amount").dropDuplicates(["transaction_key"])
    amount = F.col("transaction_amount").cast("double")
    rows = rows.where(F.col(by).isNotNull())
    stats = rows.groupBy(by).agg(
        F.avg(amount).alias("group_mean"), F.stddev_samp(amount).alias("group_stddev"), F.count(F.lit(1)).alias("_rows")
    )
    flagged = attach_per_key(rows, stats, by, size="_rows").withColumn(
        "is_anomaly",
        F.coalesce(
            (F.col("group_stddev") > 0) & (F.abs(amount - F.col("group_mean")) > F.lit(z) * F.col("group_stddev")),
            F.lit(False),
        ),
    )
    return flagged.select("transaction_key", by, "transaction_amount", "group_mean", "group_stddev", "is_anomaly")


def risk_band(score: Column, bands=SCORE_BANDS) -> Column:
    """The label of the highest band whose lowest score the score reaches; NULL for NULL."""
    out = None
    for low, label in bands:
        cond = score >= low if out is not None else score.isNotNull()
        out = F.when(cond, F.lit(label)) if out is None else F.when(cond, F.lit(label)).otherwise(out)
    return out


def credit_risk_banding(scores: DataFrame) -> DataFrame:
    """Each reading's band and whether the stored category (trimmed, any case) agrees."""
    band = risk_band(F.col("credit_score"))
    return scores.select(
        "credit_score_key",
        "credit_score",
        band.alias("risk_band"),
        (F.upper(F.trim(F.col("credit_risk_category"))) == F.upper(band)).alias("category_matches"),
    )


def surrogate_keys(stg: DataFrame) -> DataFrame:
    """Number the distinct staged calls 1..N by call_datetime, then call_id."""
    calls = latest_staged_calls(stg).select("call_id", "call_datetime")
    numbered, _ = number_rows(calls, ["call_datetime", "call_id"], "call_number")
    return numbered.select("call_id", F.col("call_number").cast("bigint"))


# --- versioned dimensions -----------------------------------------------------------------

CUSTOMER_TRACKED = (
    "first_name",
    "last_name",
    "age",
    "gender",
    "address",
    "city",
    "contact_number",
    "email",
    "private_banker_key",
)
OPEN_END = dt.date(9999, 12, 31)


def scd2_apply(
    dim: DataFrame,
    changes: DataFrame,
    id_col: str,
    key_col: str,
    tracked: tuple[str, ...],
    change_date: dt.date,
) -> DataFrame:
    """Apply attribute changes to a versioned dimension and return the new dimension.

    ``changes`` holds ``id_col`` and the tracked columns.  A change equal to the
    current version (NULLs compare equal) is a no-op.  A real change closes the
    current version (expiry ``change_date``, not current) and adds a version with
    a new key above every existing key, open until 9999-12-31.  Applying the
    same batch again changes nothing.
    """
    current = dim.where(F.col("is_current") == F.lit(True))
    cur = current.select(id_col, key_col, *[F.col(c).alias(f"_old_{c}") for c in tracked])
    joined = changes.join(cur, id_col)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        same = eq if same is None else same & eq
    real = joined.where(~same)
    closing = real.select(F.col(key_col).alias("_closing")).distinct()
    high_water = dim.agg(F.max(key_col)).first()[0] or 0
    new_rows = real.select(id_col, key_col, *tracked)
    numbered, _ = number_rows(new_rows, [key_col, id_col], "_n")
    other_cols = [c for c in dim.columns if c not in (id_col, key_col, *tracked)]
    template = current.select(key_col, *other_cols)
    additions = (
        numbered.join(template, key_col)
        .withColumn(key_col, F.lit(high_water) + F.col("_n"))
        .withColumn("effective_date", F.lit(change_date))
        .withColumn("expiry_date", F.lit(OPEN_END))
        .withColumn("is_current", F.lit(True))
        .select(*dim.columns)
    )
    closed = (
        dim.join(closing, F.col(key_col) == F.col("_closing"), "left")
        .withColumn("expiry_date", F.when(F.col("_closing").isNotNull(), F.lit(change_date)).otherwise(F.col("expiry_date")))
        .withColumn("is_current", F.when(F.col("_closing").isNotNull(), F.lit(False)).otherwise(F.col("is_current")))
        .select(*dim.columns)
    )
    return closed.unionByName(additions)


def write_dimension_snapshot(dim: DataFrame, snapshots_dir: str) -> DataFrame:
    """Write a dimension as a new snapshot folder under ``snapshots_dir`` and return it.

    Earlier snapshots stay untouched, so readers of the previous version are not
    disturbed and history can be compared.
    """
    import uuid

    return replace_table(dim, f"{snapshots_dir}/snapshot-{uuid.uuid4().hex}")
