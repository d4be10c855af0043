"""Report jobs: fleet activity, data quality, alarms and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators import reports as R
from telemetra.operators import stats as S
from telemetra.operators.audit import lost_messages, summary_differences
from telemetra.operators.enrich import enrich_summary
from telemetra.operators.episodes import alarm_episodes, reporting_gaps
from telemetra.operators.summary import window_summary
from telemetra.plans.common import accepted_readings, message_table, parsed_messages, sensor_meta
from telemetra.operators.readings import sensor_detail
from telemetra.plans.tables import summary_table_scan_job
from telemetra.session import use_utc
from telemetra.sources.messages import decode_messages


def top_sensors_by_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty sensors sending the most accepted readings, with their share."""
    return R.top_sensors_by_readings(accepted_readings(spark, data_dir), 20)


def top_alarm_sensors_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensors with the most alarm readings on each day."""
    return R.top_alarm_sensors_daily(accepted_readings(spark, data_dir), 10)


def active_sensors_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting sensors, readings and alarming sensors per hour."""
    return R.active_sensors_hourly(accepted_readings(spark, data_dir))


def edge_hourly_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, active sensors and alarms per gateway and hour."""
    return R.edge_hourly_traffic(accepted_readings(spark, data_dir))


def sensor_active_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's reporting coverage per day."""
    return R.sensor_active_minutes(accepted_readings(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings reach the topic, per day of arrival."""
    return R.late_arrival_report(accepted_readings(spark, data_dir))


def clock_skew_sensors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose clocks run ahead of the broker."""
    return R.clock_skew_sensors(accepted_readings(spark, data_dir))


def duplicate_message_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent more than once with identical text."""
    use_utc(spark)
    return R.duplicate_messages(decode_messages(message_table(spark, data_dir)))


def corrected_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings sent again with different measures, and the version the history kept."""
    return R.corrected_readings(accepted_readings(spark, data_dir))


def reject_rate_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of unusable messages per hour of arrival."""
    return R.reject_rate_by_hour(parsed_messages(spark, data_dir))


def serial_case_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose serial number arrives in more than one letter case."""
    return R.serial_case_variants(accepted_readings(spark, data_dir))


def unknown_sensors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial numbers sending readings without metadata."""
    return R.unknown_sensors(accepted_readings(spark, data_dir), sensor_meta(spark, data_dir))


def retired_sensor_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retired sensors that still send readings."""
    return R.retired_sensor_readings(accepted_readings(spark, data_dir), sensor_meta(spark, data_dir))


def silent_sensors_job(spark: SparkSession, data_dir: str,
                       as_of: str = "2026-05-14 00:00:00") -> DataFrame:
    """Described, non-retired sensors with no reading in the day before `as_of`."""
    return R.silent_sensors(accepted_readings(spark, data_dir), sensor_meta(spark, data_dir), as_of)


def alarms_by_wing_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm readings and alarming sensors per building wing and day."""
    return R.alarms_by_wing_daily(accepted_readings(spark, data_dir), sensor_meta(spark, data_dir))


def vendor_type_daily_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and alarms per day by vendor and sensor type, with subtotals."""
    return R.vendor_type_daily_rollup(accepted_readings(spark, data_dir), sensor_meta(spark, data_dir))


def sensor_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-sensor statistics enriched with sensor metadata."""
    daily = window_summary(accepted_readings(spark, data_dir), "1 day")
    return enrich_summary(daily, sensor_meta(spark, data_dir))


def approx_active_sensors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reporting sensors per minute."""
    return S.approx_active_sensors(accepted_readings(spark, data_dir))


def approx_value_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily median, 95th and 99th percentile of each sensor's value."""
    return S.approx_value_percentiles(accepted_readings(spark, data_dir))


def value_zscore_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three deviations from their sensor's daily mean."""
    return S.zscore_outliers(accepted_readings(spark, data_dir))


def robust_sensor_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's normal level after iteratively discarding 3-sigma outliers."""
    return S.robust_baseline(spark, accepted_readings(spark, data_dir))


def alarm_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's runs of consecutive alarm readings, from the reading history."""
    return alarm_episodes(sensor_detail(accepted_readings(spark, data_dir)))


def minute_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor statistics for every minute, enriched with sensor metadata."""
    minutes = window_summary(accepted_readings(spark, data_dir), "1 minute")
    return enrich_summary(minutes, sensor_meta(spark, data_dir))


def sensor_reporting_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pauses longer than 30 minutes between a sensor's consecutive accepted readings."""
    return reporting_gaps(accepted_readings(spark, data_dir), 30.0)


def lost_message_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets that no message of a topic partition has, between its first and last one."""
    return lost_messages(message_table(spark, data_dir))


def summary_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored minute summaries that are missing, unfounded or different from what the messages give."""
    fresh = window_summary(accepted_readings(spark, data_dir), "1 minute")
    return summary_differences(summary_table_scan_job(spark, data_dir), fresh)


def sensor_peer_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's daily average value beside the mean of like sensors in its wing."""
    return R.peer_comparison(sensor_daily_report_job(spark, data_dir))
