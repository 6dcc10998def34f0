"""What jobs earned against what was invoiced for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(jobs: DataFrame, invoices: DataFrame) -> DataFrame:
    """(jobid, invoices, billed, expected, difference, finding) per job that is completed or has an invoice.

    ``jobs`` holds the current rows of each job; one completed row completes the
    job, and its greatest revenue is expected. ``invoices`` has (jobid, amount) per
    invoice, credits being negative. Both are summed up before they are joined.
    """
    earned = jobs.groupBy("jobid").agg(F.coalesce(F.bool_or("iscompleted"), F.lit(False)).alias("completed"),
                                       F.max("customerrevenue").alias("expected"))
    billed = invoices.groupBy("jobid").agg(F.count("*").alias("invoices"), F.sum("amount").cast("decimal(28,2)").alias("billed"))
    both = earned.join(billed, "jobid", "full").withColumns({
        "invoices": F.coalesce("invoices", F.lit(0)), "billed": F.coalesce("billed", F.lit(0)).cast("decimal(28,2)"),
        "completed": F.coalesce("completed", F.lit(False))}).where("completed OR invoices > 0")
    difference = (F.col("billed") - F.coalesce("expected", F.lit(0))).cast("decimal(28,2)")
    finding = (F.when(~F.col("completed"), "not_completed").when(F.col("invoices") == 0, "not_billed")
               .when(F.col("difference") < 0, "under_billed").when(F.col("difference") > 0, "over_billed").otherwise("matched"))
    return both.withColumn("difference", difference).select("jobid", "invoices", "billed", "expected", "difference", finding.alias("finding"))
