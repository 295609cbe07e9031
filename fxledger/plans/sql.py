"""Rule SQL of the queries, gathered by name for checking.

Each statement is DuckDB SQL over views named customers_raw, transactions_raw
and exchange_rates_raw and states what the job of the same name returns.  Jobs
whose result is approximate or not fixed have no statement.
"""

from __future__ import annotations

from fxledger.plans import (
    accounting,
    batch_job,
    checks,
    cleansing,
    reporting,
    streams,
    warehouse,
)
from fxledger.plans.reporting import MONTHLY_COUNTRY_SUMMARY_SQL, RATE_EVOLUTION_SQL


def rule_statements() -> dict[str, str]:
    """DuckDB statements by query name."""
    return {
        "clean_customers": cleansing.CLEAN_CUSTOMERS_SQL,
        "clean_transactions": cleansing.CLEAN_TRANSACTIONS_SQL,
        "clean_exchange_rates": cleansing.CLEAN_EXCHANGE_RATES_SQL,
        "cast_transaction_amounts": cleansing.CAST_TRANSACTION_AMOUNTS_SQL,
        "cast_exchange_rates": cleansing.CAST_EXCHANGE_RATES_SQL,
        "cross_rates_eur": cleansing.CROSS_RATES_EUR_SQL,
        "cross_rates_usd": cleansing.CROSS_RATES_USD_SQL,
        "cross_rate_matrix": cleansing.CROSS_RATE_MATRIX_SQL,
        "invert_rates": cleansing.INVERT_RATES_SQL,
        "convert_amounts_eur": cleansing.CONVERT_AMOUNTS_EUR_SQL,
        "convert_amounts_eur_unrounded": cleansing.CONVERT_AMOUNTS_EUR_UNROUNDED_SQL,
        "enrich_transactions_country": cleansing.ENRICH_TRANSACTIONS_COUNTRY_SQL,
        "transaction_validity_intervals": cleansing.TRANSACTION_VALIDITY_INTERVALS_SQL,
        "customer_ledger": cleansing.CUSTOMER_LEDGER_SQL,
        "monthly_country_summary": reporting.MONTHLY_COUNTRY_SUMMARY_SQL,
        "monthly_inflow_outflow": reporting.MONTHLY_INFLOW_OUTFLOW_SQL,
        "daily_country_net_flow": reporting.DAILY_COUNTRY_NET_FLOW_SQL,
        "monthly_summary_by_currency": reporting.MONTHLY_SUMMARY_BY_CURRENCY_SQL,
        "monthly_summary_by_demographic": reporting.MONTHLY_SUMMARY_BY_DEMOGRAPHIC_SQL,
        "country_currency_mix": reporting.COUNTRY_CURRENCY_MIX_SQL,
        "monthly_new_and_active_customers": reporting.MONTHLY_NEW_AND_ACTIVE_CUSTOMERS_SQL,
        "customer_retention_cohorts": reporting.CUSTOMER_RETENTION_COHORTS_SQL,
        "amount_percentiles_by_country": reporting.AMOUNT_PERCENTILES_BY_COUNTRY_SQL,
        "customer_lifetime_totals": reporting.CUSTOMER_LIFETIME_TOTALS_SQL,
        "customer_gap_stats": reporting.CUSTOMER_GAP_STATS_SQL,
        "top_customers_by_volume": reporting.TOP_CUSTOMERS_BY_VOLUME_SQL,
        "first_ledger_rows": reporting.FIRST_LEDGER_ROWS_SQL,
        "latest_transaction_per_customer": reporting.LATEST_TRANSACTION_PER_CUSTOMER_SQL,
        "customer_history_as_of": reporting.CUSTOMER_HISTORY_AS_OF_SQL,
        "customer_profile_by_country": reporting.CUSTOMER_PROFILE_BY_COUNTRY_SQL,
        "late_arrival_summary": reporting.LATE_ARRIVAL_SUMMARY_SQL,
        "conversion_coverage_by_currency": reporting.CONVERSION_COVERAGE_BY_CURRENCY_SQL,
        "rate_evolution": reporting.RATE_EVOLUTION_SQL,
        "rate_window_quotes": reporting.RATE_WINDOW_QUOTES_SQL,
        "daily_rate_change": reporting.DAILY_RATE_CHANGE_SQL,
        "rate_jump_alerts": reporting.RATE_JUMP_ALERTS_SQL,
        "rate_gaps": reporting.RATE_GAPS_SQL,
        "rate_monthly_stats": reporting.RATE_MONTHLY_STATS_SQL,
        "raw_column_profile": checks.RAW_COLUMN_PROFILE_SQL,
        "validation_report": checks.VALIDATION_REPORT_SQL,
        "transaction_quarantine": checks.TRANSACTION_QUARANTINE_SQL,
        "duplicate_transaction_report": checks.DUPLICATE_TRANSACTION_REPORT_SQL,
        "orphan_transactions": checks.ORPHAN_TRANSACTIONS_SQL,
        "unconverted_transactions": checks.UNCONVERTED_TRANSACTIONS_SQL,
        "rate_quality_report": checks.RATE_QUALITY_REPORT_SQL,
        "customer_quality_report": checks.CUSTOMER_QUALITY_REPORT_SQL,
        "dormant_customers": checks.DORMANT_CUSTOMERS_SQL,
        "delivery_drift_report": checks.DELIVERY_DRIFT_REPORT_SQL,
        "ledger_batch_job": batch_job.LEDGER_BATCH_JOB_SQL,
        "stage_row_counts": batch_job.STAGE_ROW_COUNTS_SQL,
        "raw_csv_roundtrip": batch_job.RAW_CSV_ROUNDTRIP_SQL,
        "ledger_delimited_export": batch_job.LEDGER_DELIMITED_EXPORT_SQL,
        "ledger_month_partitioned_write": batch_job.LEDGER_MONTH_PARTITIONED_WRITE_SQL,
        "stream_dedup_first_arrival": streams.STREAM_DEDUP_FIRST_ARRIVAL_SQL,
        "stream_transaction_ledger": streams.STREAM_TRANSACTION_LEDGER_SQL,
        "stream_monthly_totals": streams.STREAM_MONTHLY_TOTALS_SQL,
        "stream_daily_country_windows": streams.STREAM_DAILY_COUNTRY_WINDOWS_SQL,
        "stream_customer_balances": streams.STREAM_CUSTOMER_BALANCES_SQL,
        "stream_late_arrival_quarantine": streams.STREAM_LATE_ARRIVAL_QUARANTINE_SQL,
        "stream_rate_feed": streams.STREAM_RATE_FEED_SQL,
        "batch_stream_reconciliation": streams.BATCH_STREAM_RECONCILIATION_SQL,
        "suspected_double_bookings": accounting.SUSPECTED_DOUBLE_BOOKINGS_SQL,
        "rate_evolution_by_start_date": accounting.RATE_EVOLUTION_BY_START_DATE_SQL,
        "rate_feed_reconciliation": accounting.RATE_FEED_RECONCILIATION_SQL,
        "ledger_carry_forward": accounting.LEDGER_CARRY_FORWARD_SQL,
        "month_end_revaluation": accounting.MONTH_END_REVALUATION_SQL,
        "monthly_total_restatements": accounting.MONTHLY_TOTAL_RESTATEMENTS_SQL,
        "customer_attribute_history": warehouse.CUSTOMER_ATTRIBUTE_HISTORY_SQL,
        "ledger_in_usd": reporting.LEDGER_IN_USD_SQL,
        "convert_amounts_eur_carry_forward": reporting.CONVERT_AMOUNTS_EUR_CARRY_FORWARD_SQL,
        "staged_clean_transactions": cleansing.STAGED_CLEAN_TRANSACTIONS_SQL,
        "cast_amount_column": cleansing.CAST_AMOUNT_COLUMN_SQL,
        "ledger_columns": cleansing.LEDGER_COLUMNS_SQL,
        "gbp_quotes": cleansing.GBP_QUOTES_SQL,
        "rates_in_window": cleansing.RATES_IN_WINDOW_SQL,
        "sql_over_views": MONTHLY_COUNTRY_SUMMARY_SQL,
        "rate_evolution_sql": RATE_EVOLUTION_SQL,
    }
