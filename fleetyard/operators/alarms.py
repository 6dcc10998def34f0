"""Metric alarms over fixed periods, including periods with no samples.

A streaming or batch aggregate only yields periods that hold samples; the
alarms also judge empty periods, so each series gets a grid of every period
from its first to its last sample, and the aggregates are joined onto it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PERIOD_SECONDS = 300


def period_index(ts, seconds: int = PERIOD_SECONDS):
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def period_grid(samples: DataFrame, keys: Sequence[str], seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Every period index from each series' first to last sample."""
    span = samples.groupBy(*keys).agg(F.min("__period").alias("__lo"), F.max("__period").alias("__hi"))
    return span.select(*keys, F.explode(F.sequence("__lo", "__hi")).alias("__period"))


def _start(seconds: int):
    return F.timestamp_micros(F.col("__period") * F.lit(seconds * 1_000_000)).alias("period_start")


def threshold_alarm(metrics: DataFrame, names: Sequence[str], threshold: float = 60.0,
                    seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per (cluster, metric, period): samples, average, and ALARM when average >= threshold or no data."""
    rows = (metrics.filter(F.col("metric_name").isin(*names))
            .withColumn("__period", period_index(F.col("ts"), seconds)))
    keys = ["cluster_name", "metric_name"]
    stats = rows.groupBy(*keys, "__period").agg(F.count("value").alias("samples"), F.avg("value").alias("average"))
    grid = period_grid(rows, keys, seconds)
    joined = grid.join(stats, keys + ["__period"], "left")
    state = F.when(F.col("average").isNull() | (F.col("average") >= threshold), F.lit("ALARM")).otherwise(F.lit("OK"))
    return joined.select(*keys, _start(seconds), F.coalesce("samples", F.lit(0)).alias("samples"),
                         "average", state.alias("state"))


def difference_alarm(metrics: DataFrame, left: str, right: str, periods: int = 2,
                     seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per (cluster, period): left sum minus right sum, ALARM when > 0 for ``periods`` periods in a row."""
    rows = (metrics.filter(F.col("metric_name").isin(left, right))
            .withColumn("__period", period_index(F.col("ts"), seconds)))
    keys = ["cluster_name"]
    sums = rows.groupBy(*keys, "__period").agg(
        F.sum(F.when(F.col("metric_name") == left, F.col("value"))).alias("total"),
        F.sum(F.when(F.col("metric_name") == right, F.col("value"))).alias("ready"))
    grid = period_grid(rows, keys, seconds)
    joined = grid.join(sums, keys + ["__period"], "left").withColumn("not_ready", F.col("total") - F.col("ready"))
    w = Window.partitionBy(*keys).orderBy("__period")
    breach = F.coalesce(F.col("not_ready") > 0, F.lit(False))
    run = breach
    for back in range(1, periods):
        run = run & F.coalesce(F.lag(F.col("not_ready"), back).over(w) > 0, F.lit(False))
    state = (F.when(F.col("not_ready").isNull(), F.lit("INSUFFICIENT_DATA"))
             .when(run, F.lit("ALARM")).otherwise(F.lit("OK")))
    return joined.select(*keys, _start(seconds), "total", "ready", "not_ready", state.alias("state"))


CPU_METRICS = ["node_cpu_utilization", "pod_cpu_utilization"]
NODES, READY = "cluster_node_count", "node_status_condition_ready"


def period_sums(metrics: DataFrame, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """(cluster_name, metric_name, period, samples, total): sums that can be added up over parts of the samples."""
    return (metrics.where(F.col("metric_name").isin(*CPU_METRICS, NODES, READY))
            .groupBy("cluster_name", "metric_name", period_index(F.col("ts"), seconds).alias("period"))
            .agg(F.count("value").alias("samples"), F.sum("value").alias("total")))


def _judged(sums: DataFrame, newest: int | None, threshold: float) -> DataFrame:
    """(cluster_name, alarm, period, last, level, silent, alarming) for every period from an alarm's first sample to its last, or to ``newest``."""
    alarm = F.when(F.col("metric_name").isin(*CPU_METRICS), F.col("metric_name")).otherwise("node_not_ready")
    total = lambda metric: F.sum(F.when(F.col("metric_name") == metric, F.col("total")))
    level = F.when(F.col("alarm") == "node_not_ready", total(NODES) - total(READY)).otherwise(F.sum("total") / F.sum("samples"))
    named = sums.withColumn("alarm", alarm)
    levels = named.groupBy("cluster_name", "alarm", "period").agg(level.alias("level"), F.sum("samples").alias("samples"))
    last = F.max("period") if newest is None else F.lit(newest)
    spans = named.groupBy("cluster_name", "alarm").agg(F.min("period").alias("first"), last.alias("last"))
    grid = spans.select("cluster_name", "alarm", "last", F.explode(F.sequence("first", "last")).alias("period"))
    before = F.lag("level").over(Window.partitionBy("cluster_name", "alarm").orderBy("period"))
    alarming = F.when(F.col("alarm") == "node_not_ready", F.coalesce((F.col("level") > 0) & (before > 0), F.lit(False))).otherwise(
        F.coalesce(F.col("level") >= threshold, F.lit(True)))
    return (grid.join(levels, ["cluster_name", "alarm", "period"], "left")
            .withColumns({"silent": F.coalesce("samples", F.lit(0)) == 0, "alarming": alarming}))


def incidents(sums: DataFrame, newest: int | None = None, threshold: float = 60.0, seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Longest unbroken runs of alarming periods, from ``period_sums`` with one row per period.

    CPU alarms go off at an average of ``threshold`` or more and in silence, the
    node alarm when nodes weren't ready in this period and the one before.
    """
    at = lambda period: F.timestamp_micros(period * F.lit(seconds * 1_000_000))
    order = Window.partitionBy("cluster_name", "alarm").orderBy("period")
    runs = _judged(sums, newest, threshold).where("alarming").withColumn("run", F.col("period") - F.row_number().over(order))
    found = runs.groupBy("cluster_name", "alarm", "last", "run").agg(
        F.min("period").alias("from"), F.max("period").alias("to"), F.count("*").alias("periods"),
        F.count_if("silent").alias("silent_periods"), F.max("level").alias("peak"))
    return found.select("cluster_name", "alarm", at(F.col("from")).alias("opened_at"),
                        F.when(F.col("to") < F.col("last"), at(F.col("to") + 1)).alias("closed_at"), "periods", "silent_periods", "peak")
