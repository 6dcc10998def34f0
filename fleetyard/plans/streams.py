"""Streaming jobs run to completion over the available input, then read back.

Each call processes everything currently under the lake root with an
``availableNow`` trigger into a fresh folder under the shared checkpoint
folder, and returns the job's final table. Calling ``run`` of the streaming
module again with the same output folder resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetyard.session import run_dir
from fleetyard.streaming import incidents, notifications, rollup, vehicle_status


def vehicle_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Live status per vehicle after streaming every telemetry message."""
    out = run_dir(spark, "vehicle_status_stream")
    vehicle_status.run(spark, root, out)
    return vehicle_status.current_status(spark, out)


def vehicle_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-vehicle summary after streaming every telemetry message."""
    out = run_dir(spark, "vehicle_hourly_rollup")
    rollup.run(spark, root, out)
    return rollup.current_rollup(spark, out)


def job_change_notifications(spark: SparkSession, root: str) -> DataFrame:
    """The outbox after streaming every job change event."""
    out = run_dir(spark, "job_change_notifications")
    notifications.run(spark, root, out)
    return notifications.outbox(spark, out)


def alarm_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Alarm incidents per cluster after streaming every metric sample."""
    out = run_dir(spark, "alarm_incidents")
    incidents.run(spark, root, out)
    return incidents.incidents(spark, out)
