"""Registry of jobs that run on a directory of tables and of streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dispatchlens.models import (
    link_states,
    missed_orders,
    missing_status,
    outage_duration,
    recovery,
    segments,
    unusual_orders,
)
from dispatchlens.plans.estimates import distributions, summaries
from dispatchlens.plans.exports import archives, inference, loading, reporting
from dispatchlens.plans.fleet import activity, areas, errors, polling, uptime
from dispatchlens.plans.orders import (
    causes,
    counts,
    drilldown,
    failover,
    nearest,
    pickup,
    status,
    warning_signs,
)
from dispatchlens.plans.quality import (
    arrivals,
    cleanup,
    poll_log,
    profiles,
    retention,
    settling,
)
from dispatchlens.plans.reports import (
    backfill,
    connectivity,
    custom_windows,
    discovery,
    stored,
)
from dispatchlens.streaming import alerts, devices, ingest, orders, polls
from dispatchlens.streaming.job import StreamJob

_JOBS = (
    reporting.archive_to_csv_report,
    reporting.csv_files_to_report,
    reporting.foreign_export_report,
    connectivity.order_connectivity_report,
    connectivity.order_connectivity_report_compat,
    discovery.report_discovered_columns,
    custom_windows.report_custom_windows,
    stored.report_late_log_upsert,
    backfill.report_daily_backfill,
    archives.archive_scan,
    archives.archive_audit,
    loading.csv_scan,
    loading.csv_sink,
    loading.orders_csv_load,
    loading.dataset_load,
    loading.csv_quarantine,
    loading.csv_type_inference,
    inference.inferred_dataset_load,
    profiles.input_quality_profile,
    profiles.device_coverage,
    arrivals.late_arrival_profile,
    arrivals.device_clock_health,
    settling.report_settling_curve,
    arrivals.status_arrival_delays,
    arrivals.delayed_log_rows,
    arrivals.fast_clock_rows,
    cleanup.orders_without_index,
    cleanup.zero_filled_orders,
    cleanup.labelled_statuses,
    cleanup.statuses_under_report_names,
    poll_log.poll_log_merge,
    retention.log_retention,
    counts.poll_counts,
    counts.poll_status_code_counts,
    counts.poll_error_code_counts,
    counts.order_poll_history,
    counts.poll_offset_profile,
    nearest.poll_before_after,
    nearest.asof_join_backward,
    nearest.asof_join_forward,
    nearest.asof_join_nearest,
    nearest.dense_rank_by_time,
    nearest.row_number_by_time,
    drilldown.polls_near_orders,
    drilldown.join_orders_connectivity,
    status.latest_connectivity_status,
    status.status_since,
    status.orders_dispatched_offline,
    status.order_offline_seconds,
    status.order_status_known_at_dispatch,
    pickup.order_pickup_delay,
    pickup.worst_devices_daily,
    pickup.pickup_delay_percentiles,
    pickup.dispatch_health_cube,
    causes.missed_order_causes,
    failover.order_failover_replay,
    warning_signs.warning_sign_effects,
    activity.polls_per_device,
    activity.polls_per_device_and_code,
    activity.device_scorecard,
    activity.statuses_with_register,
    uptime.status_intervals,
    uptime.device_daily_uptime,
    uptime.flapping_devices,
    uptime.concurrent_offline_devices,
    polling.daily_status_code_counts,
    polling.latest_polls,
    polling.polling_sessions,
    polling.poll_failure_streaks,
    polling.alert_cooldown,
    polling.poll_status_agreement,
    polling.polls_around_disconnects,
    errors.fleet_failure_spikes,
    errors.error_code_catalog,
    areas.area_outage_incidents,
    areas.shared_uplink_groups,
    summaries.approx_poll_counts,
    summaries.approx_active_devices,
    distributions.approx_poll_gap_quantiles,
    distributions.approx_frequent_errors,
    ingest.stream_archive_ingest,
    orders.stream_order_report,
    orders.stream_order_poll_counts,
    polls.stream_poll_dedup,
    polls.stream_provider_health,
    alerts.stream_failure_alerts,
    alerts.stream_silence_alerts,
    devices.stream_device_state,
    devices.stream_outages,
    recovery.polls_to_recovery,
    missed_orders.missed_order_model,
    missing_status.infer_missing_status,
    outage_duration.outage_duration_model,
    segments.device_segments,
    link_states.hidden_link_states,
    unusual_orders.unusual_order_contexts,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job for job in _JOBS
}

STREAMS: dict[str, type[StreamJob]] = {
    "archive_ingest": ingest.ArchiveIngest,
    "order_report": orders.OrderReport,
    "order_poll_counts": orders.OrderPollCounts,
    "poll_dedup": polls.PollDedup,
    "provider_health": polls.ProviderHealth,
    "failure_alerts": alerts.FailureAlerts,
    "silence_alerts": alerts.SilenceAlerts,
    "device_state": devices.DeviceState,
    "outages": devices.Outages,
}
