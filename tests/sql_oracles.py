"""Pairs of (job, SQL statement of its result) compared by the oracle tests."""

from tradeweave.plans import books, outputs, reconcile, reports
from tradeweave.streaming import jobs as streams

PAIRS = {
    "reconcile_trades": (reconcile.reconcile_trades, reconcile.RECONCILE_TOUCHED_SQL),
    "reconcile_all_trades": (reconcile.reconcile_all_trades, reconcile.RECONCILE_ALL_SQL),
    "reconcile_without_snapshot": (reconcile.reconcile_without_snapshot, reconcile.RECONCILE_WITHOUT_SNAPSHOT_SQL),
    "event_decisions": (reconcile.event_decisions, reconcile.DECISIONS_SQL),
    "running_version": (reconcile.running_version, reconcile.RUNNING_VERSION_SQL),
    "rejection_audit": (reconcile.rejection_audit, reconcile.REJECTION_AUDIT_SQL),
    "reject_past_maturity": (reconcile.reject_past_maturity, reconcile.REJECT_PAST_MATURITY_SQL),
    "reject_lower_version": (reconcile.reject_lower_version, reconcile.REJECT_LOWER_VERSION_SQL),
    "accept_or_replace": (reconcile.accept_or_replace, reconcile.ACCEPT_OR_REPLACE_SQL),
    "split_outputs": (reconcile.split_outputs, reconcile.SPLIT_OUTPUTS_SQL),
    "order_events": (reconcile.order_events, reconcile.ORDER_EVENTS_SQL),
    "dedupe_snapshot": (books.dedupe_snapshot, books.LATEST_STORED_SQL),
    "mark_expiry": (books.mark_expiry, books.MARK_EXPIRY_SQL),
    "lookup_snapshot": (books.lookup_snapshot, books.LOOKUP_SNAPSHOT_SQL),
    "key_and_tag": (books.key_and_tag, books.KEY_AND_TAG_SQL),
    "snapshot_conflicts": (books.snapshot_conflicts, books.SNAPSHOT_CONFLICTS_SQL),
    "book_snapshot_drift": (books.book_snapshot_drift, books.BOOK_SNAPSHOT_DRIFT_SQL),
    "expire_sweep": (books.expire_sweep, books.EXPIRE_SWEEP_SQL),
    "staging_latest_per_trade": (books.staging_latest_per_trade, books.LATEST_STAGED_SQL),
    "merge_upsert": (books.merge_upsert, books.MERGE_UPSERT_SQL),
    "merge_change_log": (books.merge_change_log, books.MERGE_CHANGE_LOG_SQL),
    "book_exposure": (books.book_exposure, books.BOOK_EXPOSURE_SQL),
    "maturity_ladder": (books.maturity_ladder, books.MATURITY_LADDER_SQL),
    "top_counterparties": (books.top_counterparties, books.TOP_COUNTERPARTIES_SQL),
    "dedupe_redelivered_events": (reports.dedupe_redelivered_events, reports.DEDUPE_REDELIVERED_SQL),
    "redelivery_report": (reports.redelivery_report, reports.REDELIVERY_REPORT_SQL),
    "out_of_order_events": (reports.out_of_order_events, reports.OUT_OF_ORDER_SQL),
    "tie_groups": (reports.tie_groups, reports.TIE_GROUPS_SQL),
    "late_events": (reports.late_events, reports.LATE_EVENTS_SQL),
    "hot_trades": (reports.hot_trades, reports.HOT_TRADES_SQL),
    "daily_event_volume": (reports.daily_event_volume, reports.DAILY_EVENT_VOLUME_SQL),
    "group_by_trade": (reports.group_by_trade, reports.GROUP_BY_TRADE_SQL),
    "rejection_summary": (reports.rejection_summary, reports.REJECTION_SUMMARY_SQL),
    "trade_activity_summary": (reports.trade_activity_summary, reports.TRADE_ACTIVITY_SQL),
    "trade_version_history": (reports.trade_version_history, reports.TRADE_VERSION_HISTORY_SQL),
    "expired_trades_report": (reports.expired_trades_report, reports.EXPIRED_TRADES_SQL),
    "version_jumps": (reports.version_jumps, reports.VERSION_JUMPS_SQL),
    "stale_stored_status": (reports.stale_stored_status, reports.STALE_STORED_STATUS_SQL),
    "staging_retries": (reports.staging_retries, reports.STAGING_RETRIES_SQL),
    "sink_valid_jsonl": (outputs.sink_valid_jsonl, outputs.SINK_VALID_SQL),
    "sink_valid_table": (outputs.sink_valid_table, outputs.SINK_VALID_SQL),
    "sink_rejected_jsonl": (outputs.sink_rejected_jsonl, outputs.SINK_REJECTED_SQL),
    "sink_rejected_table": (outputs.sink_rejected_table, outputs.SINK_REJECTED_TABLE_SQL),
    "export_book_snapshot": (outputs.export_book_snapshot, outputs.EXPORT_BOOK_SQL),
    "tumbling_window": (streams.tumbling_window, streams.TUMBLING_WINDOW_SQL),
    "stream_window_portfolio_volume": (streams.stream_window_portfolio_volume, streams.PORTFOLIO_VOLUME_SQL),
    "late_event_drops": (streams.late_event_drops, streams.LATE_DROPS_SQL),
    "exposure_timeline": (reports.exposure_timeline, reports.EXPOSURE_TIMELINE_SQL),
    "scan_event_stream": (streams.scan_event_stream, streams.SCAN_EVENT_STREAM_SQL),
    "stream_dedupe_messages": (streams.stream_dedupe_messages, streams.DEDUPE_MESSAGES_SQL),
}
