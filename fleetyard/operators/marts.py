"""Reporting marts: denormalised joins of facts and dimensions.

The join order is the one the business wrote down; the physical strategy is
left to Spark. Dimension sides that are small at run time are broadcast by
adaptive execution from their measured size; large ones use a sort-merge join
whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetyard.functions.values import trim_unicode

HAUL_JOB_COLUMNS = [
    "customersitename", "registrationno", "workperformeddatekey", "hourschargeable",
    "totalcollectedweight", "totalcollectedvolume", "routeno", "driver", "iscompleted",
    "customerrevenue", "haulrevenue",
]


def haul_job_mart(fact_job: DataFrame, dim_job: DataFrame, dim_vehicle: DataFrame,
                  keep_jobid: bool = False) -> DataFrame:
    """Each haul job with its site, truck and driver; inner joins on jobid, then vehiclekey."""
    f, j, v = fact_job.alias("f"), dim_job.alias("j"), dim_vehicle.alias("v")
    joined = (f.join(j, F.col("f.jobid") == F.col("j.jobid"), "inner")
              .join(v, F.col("f.vehiclekey") == F.col("v.vehiclekey"), "inner"))
    cols = [
        F.col("j.customersitename"), F.col("v.registrationno"), F.col("f.workperformeddatekey"),
        F.col("f.hourschargeable"), F.col("f.totalcollectedweight"), F.col("f.totalcollectedvolume"),
        F.col("j.routeno"), F.col("j.driver"), F.col("f.iscompleted"), F.col("f.customerrevenue"),
        F.col("f.haulrevenue"),
    ]
    if keep_jobid:
        cols = [F.col("f.jobid").alias("jobid")] + cols
    return joined.select(*cols)


def haul_job_changes(fact_job: DataFrame, dim_job: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """(load_date, mart columns, copies_change) from source rows with the days ``load_date`` to ``until`` in which they are current."""
    f, j, v = fact_job.alias("f"), dim_job.alias("j"), dim_vehicle.alias("v")
    start, end = (pick(*[F.col(f"{t}.{c}") for t in "fjv"]) for pick, c in ((F.greatest, "load_date"), (F.least, "until")))
    joined = (f.join(j, F.col("f.jobid") == F.col("j.jobid")).join(v, F.col("f.vehiclekey") == F.col("v.vehiclekey"))
              .withColumns({"start": start, "end": end}).where("end IS NULL OR start < end"))
    owner = dict(customersitename="j", routeno="j", driver="j", registrationno="v")
    mart = [F.col("f.jobid").alias("jobid"), *[F.col(f"{owner.get(c, 'f')}.{c}").alias(c) for c in HAUL_JOB_COLUMNS]]
    events = joined.select(*mart, F.explode(F.array(F.struct(F.col("start").alias("load_date"), F.lit(1).alias("n")),
                                                    F.struct(F.col("end").alias("load_date"), F.lit(-1).alias("n")))).alias("e"))
    names = ["load_date", "jobid", *HAUL_JOB_COLUMNS]
    return (events.select("e.*", "jobid", *HAUL_JOB_COLUMNS).where("load_date IS NOT NULL")
            .groupBy(*names).agg(F.sum("n").alias("copies_change")).where("copies_change != 0"))


def _route_join(fact_route: DataFrame, dim_date: DataFrame, dim_route: DataFrame) -> DataFrame:
    f, d, r = fact_route.alias("f"), dim_date.alias("d"), dim_route.alias("r")
    return (f.join(d, F.col("f.routedatekey") == F.col("d.datekey"), "inner")
            .join(r, (F.col("f.routedatekey") == F.col("r.routedate"))
                  & (F.col("f.routeno") == F.col("r.routeno"))
                  & (F.col("f.routekey") == F.col("r.routekey")), "inner"))


def route_mart(fact_route: DataFrame, dim_date: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Residential route reporting rows: day, crew, truck, times, lifts, distance and fuel."""
    return _route_join(fact_route, dim_date, dim_route).select(
        F.col("d.datekey"), F.col("d.dayofweek"), F.col("r.areaoforigin").alias("city"),
        F.col("r.notes"), F.col("r.driver"), F.col("r.vehicleregistration").alias("truck"),
        F.col("f.firstliftdatetime").alias("start_time"), F.col("f.lastliftdatetime").alias("end_time"),
        F.col("f.totaldowntime").alias("downtime"), F.col("f.disposalcosts"), F.col("f.routeno"),
        F.col("r.companyoutlet").alias("yard"), F.col("f.calloutliftcount").alias("total_calls"),
        F.col("f.missedvisitcount").alias("missed_stops"), F.col("f.calloutliftcount"),
        F.col("f.calloutliftcontainervolume"), F.col("f.invoicedcount"), F.col("r.vehicletype"),
        F.col("r.material"), F.col("r.destination"), F.col("f.totalcollectedliftcount"),
        F.col("f.completedvisitcount"), F.col("f.completedliftcount"),
        F.col("f.routevisitnotecount").alias("total_route_units"), F.col("f.totaldistance"),
        F.col("f.fuelused"), F.col("r.containervolume").alias("disposal_tons"),
    )


def route_mart_compact(fact_route: DataFrame, dim_date: DataFrame, dim_route: DataFrame) -> DataFrame:
    """The route join with the key and the operational columns only."""
    return _route_join(fact_route, dim_date, dim_route).select(
        F.col("f.routekey"), F.col("d.datekey"), F.col("d.dayofweek"), F.col("f.routeno"),
        F.col("r.companyoutlet").alias("yard"), F.col("r.vehicleregistration").alias("truck"),
        F.col("f.firstliftdatetime").alias("start_time"), F.col("f.lastliftdatetime").alias("end_time"),
        F.col("f.missedvisitcount").alias("missed_stops"), F.col("f.completedliftcount"),
        F.col("f.totaldistance"), F.col("f.fuelused"),
    )


def site_monthly_revenue(jobs: DataFrame) -> DataFrame:
    """Jobs, weight and revenue per (trimmed) customer site and month.

    ``jobs`` holds joined fact and detail rows. The aggregate is partial on
    the map side, so a site with many jobs costs one row per task to shuffle.
    """
    site = trim_unicode(F.col("customersitename"))
    return (jobs.groupBy(site.alias("site"), F.trunc("workperformeddatekey", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.count_if(F.col("iscompleted")).alias("completed_jobs"),
                 F.sum("totalcollectedweight").cast("decimal(28,2)").alias("weight"),
                 F.sum("customerrevenue").cast("decimal(28,2)").alias("customer_revenue"),
                 F.sum("haulrevenue").cast("decimal(28,2)").alias("haul_revenue")))


def driver_monthly_jobs(jobs: DataFrame) -> DataFrame:
    """Jobs, chargeable hours and completed share per (trimmed) driver and month."""
    driver = trim_unicode(F.col("driver"))
    return (jobs.filter(F.col("driver").isNotNull() & F.col("workperformeddatekey").isNotNull())
            .groupBy(driver.alias("driver"), F.trunc("workperformeddatekey", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.sum("hourschargeable").cast("decimal(28,2)").alias("hours"),
                 (F.count_if(F.col("iscompleted")) / F.count(F.lit(1))).alias("completed_share")))


def yard_daily_route_kpis(routes: DataFrame) -> DataFrame:
    """Routes, routes run, missed stops, lifts, distance and fuel per yard and day."""
    distance = F.sum("totaldistance").cast("decimal(28,2)")
    fuel = F.sum("fuelused").cast("decimal(28,2)")
    out = (routes.groupBy("yard", "datekey")
           .agg(F.count(F.lit(1)).alias("routes"),
                F.count("start_time").alias("routes_run"),
                F.sum("missed_stops").alias("missed_stops"),
                F.sum("completedliftcount").alias("lifts"),
                distance.alias("distance"), fuel.alias("fuel")))
    return out.withColumn(
        "fuel_per_100",
        F.when(F.col("distance").isNull() | (F.col("distance") == 0), F.lit(None).cast("double"))
         .otherwise(F.col("fuel").cast("double") * 100.0 / F.col("distance").cast("double")))
