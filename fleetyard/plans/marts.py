"""Mart jobs over the raw lake tables of a lake root.

Each job reads the tables it needs from ``root`` (``root/<table>.parquet``),
builds its mart and, for the two published marts, overwrites the mart as one
snapshot before returning it read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetyard.operators import marts, versions
from fleetyard.session import run_dir
from fleetyard.sinks.lake import write_daily, write_snapshot
from fleetyard.sources.lake import read_table


def haul_job_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Haul-job mart over every stored version of the job and vehicle tables."""
    mart = marts.haul_job_mart(read_table(spark, root, "job_facts"),
                               read_table(spark, root, "job_details"),
                               read_table(spark, root, "fleet_vehicles"))
    target = target or run_dir(spark, "haul_job_mart")
    write_snapshot(mart, target)
    return spark.read.parquet(target)


def route_mart(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Route mart over every stored version of the route tables."""
    mart = marts.route_mart(read_table(spark, root, "route_facts"),
                            read_table(spark, root, "calendar_days"),
                            read_table(spark, root, "route_details"))
    target = target or run_dir(spark, "route_mart")
    write_snapshot(mart, target)
    return spark.read.parquet(target)


def current_jobs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Current versions of the job facts and job details."""
    return (versions.current_rows(read_table(spark, root, "job_facts"), ["jobid"]),
            versions.current_rows(read_table(spark, root, "job_details"), ["jobid"]))


def haul_job_mart_current(spark: SparkSession, root: str) -> DataFrame:
    """Haul-job mart from the current version of each fact, detail and vehicle row."""
    facts, details = current_jobs(spark, root)
    vehicles = versions.current_rows(read_table(spark, root, "fleet_vehicles"), ["vehiclekey"])
    return marts.haul_job_mart(facts, details, vehicles, keep_jobid=True)


def haul_mart_changes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rows that each day's load adds to the current haul-job mart or takes out of it, by number of copies.

    All days come from one join: a mart row exists while the spans of its three
    source rows overlap. Changes are stored per day and the resulting mart beside
    them; a day that is worked out again is replaced by the same rows.
    """
    target = target or run_dir(spark, "haul_mart_changes")
    spans = {t: versions.version_spans(read_table(spark, root, t), [key])
             for t, key in (("job_facts", "jobid"), ("job_details", "jobid"), ("fleet_vehicles", "vehiclekey"))}
    changes = marts.haul_job_changes(*spans.values())
    write_daily(changes, f"{target}/changes", mode="overwrite")
    stored = spark.read.schema(changes.schema).parquet(f"{target}/changes").select(*changes.columns)
    copies = stored.groupBy(*changes.columns[1:-1]).agg(F.sum("copies_change").alias("copies")).where("copies > 0")
    write_snapshot(copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copy", "copies"), f"{target}/mart")
    return stored


def current_routes(spark: SparkSession, root: str) -> DataFrame:
    facts = versions.current_rows(read_table(spark, root, "route_facts"), ["routekey"])
    details = versions.current_rows(read_table(spark, root, "route_details"), ["routekey"])
    return marts.route_mart_compact(facts, read_table(spark, root, "calendar_days"), details)


def route_mart_current(spark: SparkSession, root: str) -> DataFrame:
    """Route mart from the current version of each route fact and detail row."""
    return current_routes(spark, root)


def _current_job_rows(spark: SparkSession, root: str) -> DataFrame:
    facts, details = current_jobs(spark, root)
    return facts.alias("f").join(details.alias("j"), "jobid", "inner").select(
        "jobid", "f.workperformeddatekey", "f.hourschargeable", "f.totalcollectedweight",
        "f.iscompleted", "f.customerrevenue", "f.haulrevenue", "j.customersitename", "j.driver")


def site_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly jobs, weight and revenue per customer site."""
    return marts.site_monthly_revenue(_current_job_rows(spark, root))


def driver_monthly_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Monthly jobs and chargeable hours per driver."""
    return marts.driver_monthly_jobs(_current_job_rows(spark, root))


def yard_daily_route_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily route performance per yard."""
    return marts.yard_daily_route_kpis(current_routes(spark, root))


# Reference SQL (DuckDB dialect) over the same tables, used by the tests to
# check the jobs above. Each states what its job returns.

CURRENT_ROWS_SQL = """
SELECT DISTINCT * FROM {table} t
WHERE {key} IS NOT NULL
  AND load_date = (SELECT max(load_date) FROM {table} u WHERE u.{key} = t.{key})
"""


def _current(table: str, key: str) -> str:
    return "(" + CURRENT_ROWS_SQL.format(table=table, key=key) + ")"


HAUL_JOB_MART_SQL = """
SELECT j.customersitename, v.registrationno, f.workperformeddatekey, f.hourschargeable,
       f.totalcollectedweight, f.totalcollectedvolume, j.routeno, j.driver, f.iscompleted,
       f.customerrevenue, f.haulrevenue
FROM job_facts f
JOIN job_details j ON f.jobid = j.jobid
JOIN fleet_vehicles v ON f.vehiclekey = v.vehiclekey
"""

ROUTE_MART_SQL = """
SELECT d.datekey, d.dayofweek, r.areaoforigin AS city, r.notes, r.driver,
       r.vehicleregistration AS truck, f.firstliftdatetime AS start_time,
       f.lastliftdatetime AS end_time, f.totaldowntime AS downtime, f.disposalcosts, f.routeno,
       r.companyoutlet AS yard, f.calloutliftcount AS total_calls,
       f.missedvisitcount AS missed_stops, f.calloutliftcount, f.calloutliftcontainervolume,
       f.invoicedcount, r.vehicletype, r.material, r.destination, f.totalcollectedliftcount,
       f.completedvisitcount, f.completedliftcount, f.routevisitnotecount AS total_route_units,
       f.totaldistance, f.fuelused, r.containervolume AS disposal_tons
FROM route_facts f
JOIN calendar_days d ON f.routedatekey = d.datekey
JOIN route_details r ON f.routedatekey = r.routedate AND f.routeno = r.routeno
                    AND f.routekey = r.routekey
"""

HAUL_JOB_MART_CURRENT_SQL = f"""
SELECT f.jobid, j.customersitename, v.registrationno, f.workperformeddatekey, f.hourschargeable,
       f.totalcollectedweight, f.totalcollectedvolume, j.routeno, j.driver, f.iscompleted,
       f.customerrevenue, f.haulrevenue
FROM {_current('job_facts', 'jobid')} f
JOIN {_current('job_details', 'jobid')} j ON f.jobid = j.jobid
JOIN {_current('fleet_vehicles', 'vehiclekey')} v ON f.vehiclekey = v.vehiclekey
"""

ROUTE_MART_CURRENT_SQL = f"""
SELECT f.routekey, d.datekey, d.dayofweek, f.routeno, r.companyoutlet AS yard,
       r.vehicleregistration AS truck, f.firstliftdatetime AS start_time,
       f.lastliftdatetime AS end_time, f.missedvisitcount AS missed_stops, f.completedliftcount,
       f.totaldistance, f.fuelused
FROM {_current('route_facts', 'routekey')} f
JOIN calendar_days d ON f.routedatekey = d.datekey
JOIN {_current('route_details', 'routekey')} r
  ON f.routedatekey = r.routedate AND f.routeno = r.routeno AND f.routekey = r.routekey
"""

_TRIM = "regexp_replace({c}, '^[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{0B}}\\x{{85}}]+$', '', 'g')"

SITE_MONTHLY_REVENUE_SQL = f"""
SELECT {_TRIM.format(c='j.customersitename')} AS site,
       CAST(date_trunc('month', f.workperformeddatekey) AS DATE) AS month,
       count(*) AS jobs, count(*) FILTER (WHERE f.iscompleted) AS completed_jobs,
       CAST(sum(f.totalcollectedweight) AS DECIMAL(28,2)) AS weight,
       CAST(sum(f.customerrevenue) AS DECIMAL(28,2)) AS customer_revenue,
       CAST(sum(f.haulrevenue) AS DECIMAL(28,2)) AS haul_revenue
FROM {_current('job_facts', 'jobid')} f
JOIN {_current('job_details', 'jobid')} j ON f.jobid = j.jobid
GROUP BY 1, 2
"""

DRIVER_MONTHLY_JOBS_SQL = f"""
SELECT {_TRIM.format(c='j.driver')} AS driver,
       CAST(date_trunc('month', f.workperformeddatekey) AS DATE) AS month,
       count(*) AS jobs, CAST(sum(f.hourschargeable) AS DECIMAL(28,2)) AS hours,
       count(*) FILTER (WHERE f.iscompleted) / count(*) AS completed_share
FROM {_current('job_facts', 'jobid')} f
JOIN {_current('job_details', 'jobid')} j ON f.jobid = j.jobid
WHERE j.driver IS NOT NULL AND f.workperformeddatekey IS NOT NULL
GROUP BY 1, 2
"""

YARD_DAILY_ROUTE_KPIS_SQL = f"""
SELECT yard, datekey, count(*) AS routes, count(start_time) AS routes_run,
       sum(missed_stops) AS missed_stops, sum(completedliftcount) AS lifts,
       CAST(sum(totaldistance) AS DECIMAL(28,2)) AS distance,
       CAST(sum(fuelused) AS DECIMAL(28,2)) AS fuel,
       CASE WHEN sum(totaldistance) IS NULL OR sum(totaldistance) = 0 THEN NULL
            ELSE CAST(sum(fuelused) AS DOUBLE) * 100.0 / CAST(sum(totaldistance) AS DOUBLE) END
         AS fuel_per_100
FROM ({ROUTE_MART_CURRENT_SQL}) m
GROUP BY yard, datekey
"""
