"""Declared schemas and constraints of the bank warehouse.

Every table is declared here once: its columns in load order with their Spark
types, the columns it requires, its primary and unique keys, and the many-to-one
relationships between tables.  Loaders read with these schemas (nothing is
inferred) and the audit jobs check the constraints, because Parquet tables do not
enforce them.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql.types import StructType

# Column lists in load order, as Spark DDL.  Keys are 64-bit, money is decimal with
# two places, *_date_key columns are YYYYMMDD integers, and timestamps carry no
# zone except the transaction creation instant.
TABLE_DDL: dict[str, str] = {
    "dim_geography": (
        "geography_key bigint, city_name string, state_code string, state_name string, "
        "region_name string, country_code string, country_name string, created_timestamp timestamp_ntz"
    ),
    "dim_branch": (
        "branch_key bigint, branch_id string, branch_name string, geography_key bigint, "
        "branch_type string, created_timestamp timestamp_ntz, branch_city string"
    ),
    "dim_product": (
        "product_key bigint, product_id string, product_type string, product_subtype string, "
        "product_name string, product_category string, created_timestamp timestamp_ntz, "
        "product_description string, min_credit_score int"
    ),
    "dim_csr": (
        "csr_key bigint, csr_id string, first_name string, last_name string, full_name string, "
        "hire_date date, department string, specialization string, effective_date date, "
        "expiry_date date, is_current boolean, created_timestamp timestamp_ntz, updated_timestamp timestamp_ntz"
    ),
    "dim_private_banker": (
        "private_banker_key bigint, banker_id string, first_name string, last_name string, "
        "full_name string, branch_key bigint, title string, specialization string, hire_date date, "
        "phone string, email string, license_series string, years_experience bigint, "
        "effective_date date, expiry_date date, is_current boolean, created_timestamp timestamp_ntz, "
        "updated_timestamp timestamp_ntz"
    ),
    "dim_customer": (
        "customer_key bigint, customer_id string, first_name string, last_name string, age bigint, "
        "gender string, address string, city string, contact_number string, email string, "
        "effective_date date, expiry_date date, is_current boolean, created_timestamp timestamp_ntz, "
        "updated_timestamp timestamp_ntz, private_banker_key bigint"
    ),
    "dim_account": (
        "account_key bigint, customer_id string, account_type string, date_of_account_opening date, "
        "account_opening_date_key bigint, effective_date date, expiry_date date, is_current boolean, "
        "created_timestamp timestamp_ntz, opening_balance decimal(15,2), customer_key bigint"
    ),
    "fact_transaction": (
        "transaction_key bigint, transaction_id string, customer_key bigint, account_key bigint, "
        "branch_key bigint, transaction_date_key bigint, transaction_amount decimal(18,2), "
        "account_balance_after_transaction decimal(18,2), transaction_type string, "
        "anomaly_flag boolean, created_timestamp timestamp"
    ),
    "fact_credit_card": (
        "card_snapshot_key bigint, card_id string, customer_key bigint, product_key bigint, "
        "snapshot_date_key bigint, payment_due_date_key bigint, last_payment_date_key bigint, "
        "credit_limit decimal(15,2), credit_card_balance decimal(15,2), minimum_payment_due decimal(15,2), "
        "rewards_points bigint, created_timestamp timestamp_ntz"
    ),
    "fact_credit_score": (
        "credit_score_key bigint, customer_key bigint, score_date date, credit_score int, "
        "credit_risk_category string, source_system string, created_timestamp timestamp_ntz"
    ),
    "fact_csr_interaction": (
        "csr_interaction_key bigint, csr_key bigint, customer_key bigint, interaction_date_key bigint, "
        "call_id string, call_datetime timestamp_ntz, call_description string, call_sentiment string, "
        "sentiment_label string, call_count int, positive_call_count int, neutral_call_count int, "
        "negative_call_count int, created_timestamp timestamp_ntz"
    ),
    "stg_call_center_log": (
        "call_id string, rep_id string, rep_name string, customer_id bigint, customer_name string, "
        "customer_email string, call_datetime timestamp_ntz, call_description string, "
        "call_transcript string, load_timestamp timestamp_ntz"
    ),
    # Tables the warehouse declares but the delivered extracts do not carry.
    "fact_loan": (
        "loan_key bigint, loan_id string, customer_key bigint, product_key bigint, "
        "approval_date_key bigint, loan_amount decimal(15,2), interest_rate decimal(5,4), "
        "loan_term_months bigint, loan_status string, approval_rejection_date date, "
        "created_timestamp timestamp_ntz"
    ),
    "fact_feedback": (
        "feedback_key bigint, feedback_id string, customer_key bigint, feedback_date_key bigint, "
        "resolution_date_key bigint, resolution_days bigint, feedback_type string, "
        "resolution_status string, created_timestamp timestamp_ntz"
    ),
}

# The twelve tables delivered to the warehouse, in load order.
DELIVERED_TABLES: tuple[str, ...] = (
    "dim_geography",
    "dim_branch",
    "dim_product",
    "dim_csr",
    "dim_private_banker",
    "dim_customer",
    "dim_account",
    "fact_transaction",
    "fact_credit_card",
    "fact_credit_score",
    "fact_csr_interaction",
    "stg_call_center_log",
)


def schema(table: str) -> StructType:
    """The declared StructType of a warehouse table."""
    return StructType.fromDDL(TABLE_DDL[table])


# Declared column defaults.  ``NOW`` is the load time, ``TODAY`` the load date
# and ``OPEN_ENDED`` the expiry date of a version that is still current.
NOW = "now"
TODAY = "today"
OPEN_ENDED = datetime.date(9999, 12, 31)
_AUDIT_TIMESTAMPS = ("created_timestamp", "updated_timestamp", "load_timestamp")
_TABLE_DEFAULTS: dict[str, dict[str, object]] = {
    "dim_geography": {"country_code": "US", "country_name": "United States"},
    "fact_credit_score": {"score_date": TODAY},
}


def column_defaults(table: str) -> dict[str, object]:
    """The declared default of each column of ``table`` that has one.

    Audit timestamps (zone-less) default to the load time; versioned dimensions
    open on the load date, stay current and expire at the open-ended date.
    Transactions declare no defaults.
    """
    found: dict[str, object] = {}
    for column in TABLE_DDL[table].split(", "):
        name, type_name = column.split(" ", 1)
        if name in _AUDIT_TIMESTAMPS and type_name == "timestamp_ntz":
            found[name] = NOW
        elif name == "effective_date":
            found[name] = TODAY
        elif name == "expiry_date":
            found[name] = OPEN_ENDED
        elif name == "is_current":
            found[name] = True
    found.update(_TABLE_DEFAULTS.get(table, {}))
    return found


# Columns declared NOT NULL, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_geography": ("geography_key", "city_name"),
    "dim_branch": ("branch_key", "branch_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_csr": ("csr_key", "csr_id", "full_name"),
    "dim_private_banker": ("private_banker_key", "banker_id", "full_name"),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_account": ("account_key", "customer_id"),
    "fact_credit_card": ("card_snapshot_key", "card_id", "customer_key", "product_key", "snapshot_date_key"),
    "fact_credit_score": ("credit_score_key", "customer_key"),
    "fact_csr_interaction": (
        "csr_interaction_key",
        "csr_key",
        "customer_key",
        "interaction_date_key",
        "call_id",
        "call_datetime",
    ),
}

# Primary and unique keys, as (table, column).
UNIQUE_KEYS: tuple[tuple[str, str], ...] = (
    ("dim_geography", "geography_key"),
    ("dim_branch", "branch_key"),
    ("dim_branch", "branch_id"),
    ("dim_product", "product_key"),
    ("dim_csr", "csr_key"),
    ("dim_private_banker", "private_banker_key"),
    ("dim_customer", "customer_key"),
    ("dim_account", "account_key"),
    ("fact_transaction", "transaction_key"),
    ("fact_credit_card", "card_snapshot_key"),
    ("fact_credit_score", "credit_score_key"),
    ("fact_csr_interaction", "csr_interaction_key"),
)


@dataclass(frozen=True)
class Relationship:
    """A many-to-one reference: every non-NULL child value should name a parent row."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# Declared foreign keys, child to parent.
FOREIGN_KEYS: tuple[Relationship, ...] = (
    Relationship("dim_branch", "geography_key", "dim_geography", "geography_key"),
    Relationship("dim_private_banker", "branch_key", "dim_branch", "branch_key"),
    Relationship("dim_customer", "private_banker_key", "dim_private_banker", "private_banker_key"),
    Relationship("dim_account", "customer_key", "dim_customer", "customer_key"),
    Relationship("fact_credit_card", "customer_key", "dim_customer", "customer_key"),
    Relationship("fact_credit_score", "customer_key", "dim_customer", "customer_key"),
    Relationship("fact_csr_interaction", "customer_key", "dim_customer", "customer_key"),
    Relationship("fact_transaction", "customer_key", "dim_customer", "customer_key"),
    Relationship("fact_credit_card", "product_key", "dim_product", "product_key"),
    Relationship("fact_csr_interaction", "csr_key", "dim_csr", "csr_key"),
    Relationship("fact_transaction", "account_key", "dim_account", "account_key"),
    Relationship("fact_transaction", "branch_key", "dim_branch", "branch_key"),
)

# Tables whose size does not grow with the business: safe to broadcast once their
# plan statistics confirm it.
FIXED_SIZE_TABLES: frozenset[str] = frozenset(
    {"dim_geography", "dim_branch", "dim_product", "dim_csr", "dim_private_banker"}
)
