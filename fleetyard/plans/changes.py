"""Jobs over the change stream of the live jobs table (``job_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetyard.operators import changes as ch
from fleetyard.sources.lake import read_table


def job_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_changes")


def select_job_changes(spark: SparkSession, root: str) -> DataFrame:
    """Insert, modify and delete events with their id and both images."""
    return ch.select_changes(job_changes(spark, root))


def decode_change_images(spark: SparkSession, root: str) -> DataFrame:
    """Every change event with the typed fields of its images."""
    return ch.decode_images(job_changes(spark, root)).select(
        "event_id", "event_name", "job_id", "created_date", "new_status", "old_status", "new_stops",
        "new_weight_kg", "new_priority", "new_driver_name", "new_tags", "new_bin_sizes", "new_signature",
        "new_checkpoints")


def job_state_from_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current jobs table materialised from its change stream."""
    return ch.current_state(job_changes(spark, root))


def job_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Job status changes per day, from one status to another."""
    return ch.status_transitions(job_changes(spark, root))


def job_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """Minutes each live job spent in each status."""
    return ch.stage_times(job_changes(spark, root))


def job_change_notifications_batch(spark: SparkSession, root: str) -> DataFrame:
    """Notification payloads for the whole stream at once."""
    return ch.notifications(job_changes(spark, root))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

SELECT_JOB_CHANGES_SQL = """
SELECT event_id, event_name, new_image, old_image FROM job_changes
WHERE event_name IN ('INSERT', 'MODIFY', 'DELETE')
"""


def _img(col: str, prefix: str) -> str:
    def j(path):
        return f"json_extract_string({col}, '{path}')"
    return ", ".join([
        f"{j('$.status.S')} AS {prefix}status",
        f"TRY_CAST(TRY_CAST({j('$.stops.N')} AS DECIMAL(38,10)) AS BIGINT) AS {prefix}stops",
        f"TRY_CAST({j('$.weight_kg.N')} AS DECIMAL(38,10)) AS {prefix}weight_kg",
        f"TRY_CAST({j('$.priority.BOOL')} AS BOOLEAN) AS {prefix}priority",
        f"{j('$.driver.M.name.S')} AS {prefix}driver_name",
        f"list_sort(CAST(json_extract({col}, '$.tags.SS') AS VARCHAR[])) AS {prefix}tags",
        f"list_sort(list_transform(CAST(json_extract({col}, '$.bin_sizes.NS') AS VARCHAR[]), "
        f"lambda x: TRY_CAST(TRY_CAST(x AS DECIMAL(38,10)) AS BIGINT))) AS {prefix}bin_sizes",
        f"from_base64({j('$.signature.B')}) AS {prefix}signature",
        f"CAST(json_array_length({col}, '$.checkpoints.L') AS INTEGER) AS {prefix}checkpoints",
    ])


DECODE_CHANGE_IMAGES_SQL = f"""
SELECT event_id, event_name, json_extract_string(keys, '$.job_id.S') AS job_id,
       TRY_CAST(json_extract_string(keys, '$.created_date.S') AS DATE) AS created_date,
       new_status, old_status, new_stops, new_weight_kg, new_priority, new_driver_name, new_tags,
       new_bin_sizes, new_signature, new_checkpoints
FROM (SELECT *, {_img('new_image', 'new_')}, {_img('old_image', 'old_')} FROM job_changes)
"""

JOB_STATE_FROM_CHANGES_SQL = f"""
SELECT job_id, created_date, new_status AS status, new_stops AS stops, new_weight_kg AS weight_kg,
       new_driver_name AS driver_name, approx_creation_time AS last_change
FROM (SELECT *, row_number() OVER (PARTITION BY job_id, created_date
                                   ORDER BY TRY_CAST(sequence_number AS DECIMAL(38,0)) DESC) AS rn
      FROM (SELECT *, json_extract_string(keys, '$.job_id.S') AS job_id,
                   TRY_CAST(json_extract_string(keys, '$.created_date.S') AS DATE) AS created_date,
                   {_img('new_image', 'new_')}
            FROM job_changes WHERE event_name IN ('INSERT', 'MODIFY', 'REMOVE'))
      WHERE job_id IS NOT NULL AND created_date IS NOT NULL)
WHERE rn = 1 AND event_name <> 'REMOVE'
"""

JOB_STATUS_TRANSITIONS_SQL = """
SELECT CAST(approx_creation_time AT TIME ZONE 'UTC' AS DATE) AS day,
       json_extract_string(old_image, '$.status.S') AS from_status,
       json_extract_string(new_image, '$.status.S') AS to_status, count(*) AS transitions
FROM (SELECT DISTINCT ON (event_id) * FROM job_changes WHERE event_name = 'MODIFY')
WHERE json_extract_string(old_image, '$.status.S') IS NOT NULL
  AND json_extract_string(new_image, '$.status.S') IS NOT NULL
  AND json_extract_string(old_image, '$.status.S') <> json_extract_string(new_image, '$.status.S')
GROUP BY 1, 2, 3
"""

JOB_STAGE_TIMES_SQL = """
WITH once AS (
    SELECT DISTINCT ON (event_id) event_id, event_name, approx_creation_time AS entered_at,
           TRY_CAST(sequence_number AS DECIMAL(38,0)) AS seq, json_extract_string(keys, '$.job_id.S') AS job_id,
           TRY_CAST(json_extract_string(keys, '$.created_date.S') AS DATE) AS created_date,
           CASE WHEN event_name <> 'REMOVE' THEN json_extract_string(new_image, '$.status.S') END AS status
    FROM job_changes WHERE event_name IN ('INSERT', 'MODIFY', 'REMOVE')),
edges AS (
    SELECT * FROM once WHERE job_id IS NOT NULL AND created_date IS NOT NULL AND (event_name = 'REMOVE' OR status IS NOT NULL)
    QUALIFY event_name = 'REMOVE'
         OR status IS DISTINCT FROM lag(status) OVER (PARTITION BY job_id, created_date ORDER BY seq, event_id)),
ended AS (
    SELECT *, lead(entered_at) OVER (PARTITION BY job_id, created_date ORDER BY seq, event_id) AS left_at FROM edges)
SELECT job_id, created_date, row_number() OVER (PARTITION BY job_id, created_date ORDER BY seq, event_id) AS stage_no, status,
       entered_at, left_at, (epoch_us(left_at) - epoch_us(entered_at)) / 60000000 AS minutes
FROM ended WHERE status IS NOT NULL
"""
