"""Entry points that run one query over a warehouse location.

Each function takes a SparkSession and the base path holding the warehouse
tables (``<base>/<table>.parquet``) and returns the query's lazy DataFrame.
Jobs that write tables put them under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.search import LexicalIndex
from ledgerlens.plans import audits, calendar, customers, lending, marts, metrics, network, outbox, prepare, reports, scenarios, search, views
from ledgerlens.sources import loaders
from ledgerlens.streaming import daily, passages, upserts
from ledgerlens.sources.sinks import replace_table
from ledgerlens.warehouse import Warehouse, job_output_dir


def _wh(spark: SparkSession, base_path: str) -> Warehouse:
    return Warehouse(spark, base_path)


# Views
def account_balance(spark: SparkSession, base_path: str) -> DataFrame:
    return views.account_balance(_wh(spark, base_path))


def anomaly_monitoring(spark: SparkSession, base_path: str) -> DataFrame:
    return views.anomaly_monitoring(_wh(spark, base_path))


def branch_performance(spark: SparkSession, base_path: str) -> DataFrame:
    return views.branch_performance(_wh(spark, base_path))


def credit_card_metrics(spark: SparkSession, base_path: str) -> DataFrame:
    return views.credit_card_metrics(_wh(spark, base_path))


def high_utilization_cards(spark: SparkSession, base_path: str) -> DataFrame:
    return views.high_utilization_cards(_wh(spark, base_path))


def customer_transaction_summary(spark: SparkSession, base_path: str) -> DataFrame:
    return views.customer_transaction_summary(_wh(spark, base_path))


def monthly_transaction_trends(spark: SparkSession, base_path: str) -> DataFrame:
    return views.monthly_transaction_trends(_wh(spark, base_path))


def regional_analysis(spark: SparkSession, base_path: str) -> DataFrame:
    return views.regional_analysis(_wh(spark, base_path))


# Verified reports
def private_banking_prospects(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.private_banking_prospects(_wh(spark, base_path))


def csr_monthly_performance(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.csr_monthly_performance(_wh(spark, base_path))


def utilization_by_age_group(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.utilization_by_age_group(_wh(spark, base_path))


def call_center_summary(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.call_center_summary(_wh(spark, base_path))


def banker_negative_calls(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.banker_negative_calls(_wh(spark, base_path))


def pass_through_by_risk(spark: SparkSession, base_path: str) -> DataFrame:
    return reports.pass_through_by_risk(_wh(spark, base_path))


# Preparation
def transaction_ingest(spark: SparkSession, base_path: str) -> DataFrame:
    out = job_output_dir(spark, "transaction_ingest", base_path)
    return prepare.transaction_ingest(_wh(spark, base_path).fact_transaction, out)


def call_log_ingest(spark: SparkSession, base_path: str) -> DataFrame:
    out = job_output_dir(spark, "call_log_ingest", base_path)
    return prepare.call_log_ingest(_wh(spark, base_path).stg_call_center_log, out)


def call_sentiment(spark: SparkSession, base_path: str) -> DataFrame:
    return prepare.call_sentiment(_wh(spark, base_path).stg_call_center_log)


def interaction_fact_build(spark: SparkSession, base_path: str) -> DataFrame:
    wh = _wh(spark, base_path)
    built = prepare.interaction_fact_build(wh.stg_call_center_log, wh.dim_csr, wh.dim_customer)
    return replace_table(built, f"{job_output_dir(spark, 'interaction_fact_build', base_path)}/fact")


def scd2_point_in_time(spark: SparkSession, base_path: str) -> DataFrame:
    wh = _wh(spark, base_path)
    return prepare.scd2_point_in_time(wh.fact_csr_interaction, wh.dim_csr)


def running_balance(spark: SparkSession, base_path: str) -> DataFrame:
    wh = _wh(spark, base_path)
    return prepare.running_balance(wh.fact_transaction, wh.dim_account)


def anomaly_flagging(spark: SparkSession, base_path: str) -> DataFrame:
    return prepare.anomaly_flagging(_wh(spark, base_path).fact_transaction)


def credit_risk_banding(spark: SparkSession, base_path: str) -> DataFrame:
    return prepare.credit_risk_banding(_wh(spark, base_path).fact_credit_score)


def surrogate_keys(spark: SparkSession, base_path: str) -> DataFrame:
    return prepare.surrogate_keys(_wh(spark, base_path).stg_call_center_log)


def sentiment_payload_extract(spark: SparkSession, base_path: str) -> DataFrame:
    return prepare.sentiment_payload_extract(_wh(spark, base_path).fact_csr_interaction)


# Loads and audits
def warehouse_load(spark: SparkSession, base_path: str) -> DataFrame:
    target = job_output_dir(spark, "warehouse_load", base_path)
    return loaders.warehouse_load(spark, base_path, target)


def csv_load(spark: SparkSession, base_path: str) -> DataFrame:
    """Load the delivered call-centre CSV files into a staging table of their own; returns the delivered columns."""
    files = spark.read.parquet(f"{base_path}/call_log_extract.parquet")
    return loaders.load_call_files(files, f"{job_output_dir(spark, 'csv_load', base_path)}/calls").drop("load_timestamp")


def not_null_audit(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.not_null_audit(_wh(spark, base_path))


def unique_key_audit(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.unique_key_audit(_wh(spark, base_path))


def foreign_key_audit(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.foreign_key_audit(_wh(spark, base_path))


def type_audit(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.type_audit(_wh(spark, base_path))


def warehouse_audit(spark: SparkSession, base_path: str) -> DataFrame:
    return audits.warehouse_audit(_wh(spark, base_path), job_output_dir(spark, "warehouse_audit", base_path))


# Scenario analytics
def column_sample_values(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.column_sample_values(_wh(spark, base_path))


def sentiment_by_product_type(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.sentiment_by_product_type(_wh(spark, base_path))


def common_call_issues(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.common_call_issues(_wh(spark, base_path))


def recent_negative_calls(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.recent_negative_calls(_wh(spark, base_path))


def sentiment_trend(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.sentiment_trend(_wh(spark, base_path))


def sentiment_by_csr(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.sentiment_by_csr(_wh(spark, base_path))


def credit_score_changes(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.credit_score_changes(_wh(spark, base_path))


def declining_credit_scores(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.declining_credit_scores(_wh(spark, base_path))


def cross_sell_candidates(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.cross_sell_candidates(_wh(spark, base_path))


def fraud_candidates(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.fraud_candidates(_wh(spark, base_path))


def transaction_patterns(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.transaction_patterns(_wh(spark, base_path))


def recent_transaction_trend(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.recent_transaction_trend(_wh(spark, base_path))


def high_value_customers(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.high_value_customers(_wh(spark, base_path))


def customer_lifetime_value(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.customer_lifetime_value(_wh(spark, base_path))


def underperforming_branches(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.underperforming_branches(_wh(spark, base_path))


def geography_rollup(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.geography_rollup(_wh(spark, base_path))


def product_adoption(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.product_adoption(_wh(spark, base_path))


def date_dimension(spark: SparkSession, base_path: str) -> DataFrame:
    """The calendar covering every date the facts are keyed on (fiscal year from April)."""
    return calendar.calendar_for_facts(_wh(spark, base_path))


def loan_portfolio_risk(spark: SparkSession, base_path: str) -> DataFrame:
    """Needs ``fact_loan`` in the warehouse."""
    return scenarios.loan_portfolio_risk(_wh(spark, base_path))


def feedback_resolution(spark: SparkSession, base_path: str) -> DataFrame:
    """Needs ``fact_feedback`` in the warehouse."""
    return scenarios.feedback_resolution(_wh(spark, base_path))


def branch_overlap(spark: SparkSession, base_path: str) -> DataFrame:
    return network.branch_overlap(_wh(spark, base_path))


def first_contact_resolution(spark: SparkSession, base_path: str) -> DataFrame:
    return customers.first_contact_resolution(_wh(spark, base_path))


def loan_repayment_forecast(spark: SparkSession, base_path: str) -> DataFrame:
    return lending.loan_repayment_forecast(_wh(spark, base_path))


def customer_360(spark: SparkSession, base_path: str) -> DataFrame:
    """Writes the profile table, replacing an earlier copy, and returns it."""
    return replace_table(customers.customer_360(_wh(spark, base_path)), f"{job_output_dir(spark, 'customer_360', base_path)}/profiles")


def deposit_balance_history(spark: SparkSession, base_path: str) -> DataFrame:
    return customers.deposit_balance_history(_wh(spark, base_path))


def banker_portfolio(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.banker_portfolio(_wh(spark, base_path))


def card_payment_rewards(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.card_payment_rewards(_wh(spark, base_path))


def account_opening_cohorts(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.account_opening_cohorts(_wh(spark, base_path))


def utilization_by_segment(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.utilization_by_segment(_wh(spark, base_path))


def utilization_trend(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.utilization_trend(_wh(spark, base_path))


def branch_customers_approx(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.branch_customers_approx(_wh(spark, base_path))


def amount_quantiles_approx(spark: SparkSession, base_path: str) -> DataFrame:
    return scenarios.amount_quantiles_approx(_wh(spark, base_path))


# Search
CALL_QUERY = "card declined fraud"
DOCUMENT_QUERY = "thing thble"


def _call_index(spark: SparkSession, base_path: str) -> LexicalIndex:
    """The stored index of call transcripts, which all call searches answer from."""
    stg = _wh(spark, base_path).stg_call_center_log
    return search.kept_index(stg, search.call_index, job_output_dir(spark, "search_index_build", base_path))


def search_index_build(spark: SparkSession, base_path: str) -> DataFrame:
    return _call_index(spark, base_path).postings


def search_calls(spark: SparkSession, base_path: str) -> DataFrame:
    return search.ranked_hits(_call_index(spark, base_path), CALL_QUERY, 10)


def search_filtered(spark: SparkSession, base_path: str) -> DataFrame:
    return search.ranked_hits(_call_index(spark, base_path), CALL_QUERY, 10, search.rep_month_filter("REP0001", 2025, 9))


def issue_transcript_search(spark: SparkSession, base_path: str) -> DataFrame:
    return search.search_issues(_call_index(spark, base_path), _wh(spark, base_path).stg_call_center_log)


def search_results_json(spark: SparkSession, base_path: str) -> DataFrame:
    return search.search_results_json(search_calls(spark, base_path))


def document_chunking(spark: SparkSession, base_path: str) -> DataFrame:
    return search.document_chunks(_wh(spark, base_path).documents)


def search_marketing(spark: SparkSession, base_path: str) -> DataFrame:
    index = search.kept_document_index(_wh(spark, base_path).documents, job_output_dir(spark, "document_index", base_path))
    return search.ranked_hits(index, DOCUMENT_QUERY, 10)


def search_vector_top_k(spark: SparkSession, base_path: str) -> DataFrame:
    return search.nearest_vectors(_wh(spark, base_path).embeddings)


# Streaming
def search_index_refresh(spark: SparkSession, base_path: str) -> DataFrame:
    wh = _wh(spark, base_path)
    return upserts.search_index_refresh(
        spark, wh.path("stg_call_center_log"), job_output_dir(spark, "search_index_refresh", base_path)
    )


def marketing_search_service(spark: SparkSession, base_path: str) -> DataFrame:
    out = job_output_dir(spark, "marketing_search_service", base_path)
    index = passages.refresh_passages(spark, _wh(spark, base_path).path("documents"), out)
    return passages.best_per_source(index, DOCUMENT_QUERY, where=F.col("lang") == "en")


def call_stream_dedup(spark: SparkSession, base_path: str) -> DataFrame:
    wh = _wh(spark, base_path)
    return upserts.call_stream_dedup(spark, wh.path("stg_call_center_log"), job_output_dir(spark, "call_stream_dedup", base_path))


def transaction_stream_daily(spark: SparkSession, base_path: str) -> DataFrame:
    wh = _wh(spark, base_path)
    return daily.transaction_stream_daily(
        spark, wh.path("fact_transaction"), job_output_dir(spark, "transaction_stream_daily", base_path)
    )


# Metric queries
def metric_query(spark: SparkSession, base_path: str) -> DataFrame:
    return metrics.regional_account_mix(_wh(spark, base_path))


def metric_query_multi_fact(spark: SparkSession, base_path: str) -> DataFrame:
    return metrics.metric_query_multi_fact(_wh(spark, base_path))


def metric_query_time_grain(spark: SparkSession, base_path: str) -> DataFrame:
    return metrics.metric_query_time_grain(_wh(spark, base_path))


def metric_query_lending(spark: SparkSession, base_path: str) -> DataFrame:
    return metrics.metric_query_lending(_wh(spark, base_path))


def metric_query_views(spark: SparkSession, base_path: str) -> DataFrame:
    return metrics.metric_query_views(_wh(spark, base_path))


# Published tables
def reporting_marts_refresh(spark: SparkSession, base_path: str) -> DataFrame:
    return marts.publish_marts(_wh(spark, base_path), job_output_dir(spark, "reporting_marts_refresh", base_path))


# Outbox
def report_outbox(spark: SparkSession, base_path: str) -> DataFrame:
    mail = outbox.banker_negative_call_mail(_wh(spark, base_path))
    return outbox.write_outbox(mail, job_output_dir(spark, "report_outbox", base_path))
