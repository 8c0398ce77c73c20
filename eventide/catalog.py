"""Every job of the library by name: a function of (spark, data_dir) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import alerts, checks, json_lines, landing, records, splitter, users
from eventide.streaming import alerts as alert_streams
from eventide.streaming import landing as landing_stream
from eventide.streaming import capture, live_alerts, live_users, resend
from eventide.streaming import service as alert_service
from eventide.streaming import splitter as splitter_stream
from eventide.streaming import users as users_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # alerts
    "transaction_alerts": alerts.transaction_alerts,
    "alerts_with_contacts": alerts.alerts_with_contacts,
    "alert_update_emissions": alerts.alert_update_emissions,
    "alert_emissions_asof_users": alerts.alert_emissions_asof_users,
    "flagged_window_transactions": alerts.flagged_window_transactions,
    "multi_country_windows": alerts.multi_country_windows,
    "transaction_alerts_backfill": alerts.transaction_alerts_backfill,
    "spelling_only_alerts": alerts.spelling_only_alerts,
    "window_edge_misses": alerts.window_edge_misses,
    "alert_rule_backtest": alerts.alert_rule_backtest,
    "late_alert_losses": alerts.late_alert_losses,
    "alerts_by_user": alerts.alerts_by_user,
    # windows and records
    "window_assignment": alerts.window_assignment,
    "user_window_lists": alerts.user_window_lists,
    "windows_with_countries": alerts.windows_with_countries,
    "transactions_by_user": alerts.transactions_by_user,
    "window_state_size_quantiles": alerts.window_state_size_quantiles,
    "duplicate_records_report": alerts.duplicate_records_report,
    "late_transactions": alerts.late_transactions,
    "capture_first_slice": alerts.capture_first_slice,
    # users
    "users_current_table": users.users_current_table,
    "users_snapshot_at": users.users_snapshot_at,
    "join_known_users": users.join_known_users,
    "join_users_as_of": users.join_users_as_of,
    # splitter
    "split_values": splitter.split_values,
    "splitter_file_batch": splitter.splitter_file_batch,
    # checks
    "expect_alerts_present": checks.expect_alerts_present,
    "expect_alerts_absent": checks.expect_alerts_absent,
    "expect_alert_conditions": checks.expect_alert_conditions,
    "diff_alerts_against_golden": checks.diff_alerts_against_golden,
    "expect_tokens_present": checks.expect_tokens_present,
    "expect_tokens_absent": checks.expect_tokens_absent,
    "diff_tokens_against_golden": checks.diff_tokens_against_golden,
    "acceptance_alert_scenario": checks.acceptance_alert_scenario,
    "acceptance_splitter_scenario": checks.acceptance_splitter_scenario,
    "acceptance_failure_report": checks.acceptance_failure_report,
    # landing and formats
    "conform_transactions": landing.conform_transactions,
    "erase_deleted_users": landing.erase_deleted_users,
    "conform_alerts": landing.conform_alerts,
    "conform_users": landing.conform_users,
    "decode_long_keys": records.decode_long_keys,
    "decode_string_records": records.decode_string_records,
    "splitter_from_records": records.splitter_from_records,
    "publish_token_records": records.publish_token_records,
    "record_schema_usage": records.record_schema_usage,
    "decode_avro_transactions": records.decode_avro_transactions,
    "decode_avro_users": records.decode_avro_users,
    "transactions_under_new_schema": records.transactions_under_new_schema,
    "record_decode_rejects": records.record_decode_rejects,
    "replay_quarantined_records": records.replay_quarantined_records,
    "land_raw_transactions": records.land_raw_transactions,
    "rekey_users_stage": records.rekey_users_stage,
    "users_table_from_records": records.users_table_from_records,
    "publish_alert_records": records.publish_alert_records,
    "transaction_alerts_from_records": records.transaction_alerts_from_records,
    "encode_avro_transactions": records.encode_avro_transactions,
    "encode_avro_users": records.encode_avro_users,
    "avro_round_trip_mismatches": records.avro_round_trip_mismatches,
    "quarantine_summary": records.quarantine_summary,
    "load_users_json_lines": json_lines.load_users_json_lines,
    "load_transactions_json_lines": json_lines.load_transactions_json_lines,
    "json_line_rejects": json_lines.json_line_rejects,
    "export_users_json_lines": json_lines.export_users_json_lines,
    "export_alerts_json_lines": json_lines.export_alerts_json_lines,
    "semi_manual_alert_run": json_lines.semi_manual_alert_run,
    # streams
    "splitter_stream": splitter_stream.splitter_stream,
    "land_transactions_stream": landing_stream.land_transactions_stream,
    "users_table_upsert_stream": users_stream.users_table_upsert_stream,
    "transaction_alerts_stream": alert_streams.transaction_alerts_stream,
    "transaction_alerts_update_stream": alert_streams.transaction_alerts_update_stream,
    "alerts_incremental_upsert": alert_streams.alerts_incremental_upsert,
    "alerts_stream_fresh_users": alert_streams.alerts_stream_fresh_users,
    "capture_running_alerts": capture.capture_running_alerts,
    "resend_missed_alerts": resend.resend_missed_alerts,
    "join_users_live_stream": live_users.join_users_live_stream,
    "transaction_alerts_live": live_alerts.transaction_alerts_live,
    "alert_service_stream": alert_service.alert_service_stream,
}
