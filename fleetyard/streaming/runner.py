"""Running file-fed streaming jobs with checkpoints and idempotent batch output.

Sources are folders of Parquet files (a table stored as one file is read from
its parent folder with a name filter). Jobs write every micro-batch under a
folder named by its batch id, replacing that folder, so a batch replayed
after a stop leaves the same output as the first attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetyard.session import use_utc


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the table ``name`` under ``root``: ``root/name.parquet`` as a folder or a single file."""
    use_utc(spark)
    path = f"{root.rstrip('/')}/{name}.parquet"
    table = spark.read.parquet(path)
    reader = spark.readStream.schema(table.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # Spark names the file it read, on any file system; a table without rows has nothing to tell apart.
    first = table.select("_metadata.file_path").first()
    if first and first[0].endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch; with ``available_now`` wait for the end."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``path/batch_id=<id>``, replacing only that batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids present under ``path``: the names of its ``batch_id=`` folders.

    One directory listing through the Hadoop file system of ``path``; folders
    appear only when their write commits. Falls back to the dataset's file
    listing where the JVM gateway is not available.
    """
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hadoop_path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(hadoop_path) if status.isDirectory()]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))
    except AttributeError:
        pass
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return []
        raise
    ids = set()
    for f in files:
        for part in f.split("/"):
            if part.startswith("batch_id="):
                ids.add(int(part.split("=", 1)[1]))
    return sorted(ids)
