"""Files as streams, and a sink that writes each row once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

#: Files that a stream reads in one batch, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it, as Hadoop objects."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: folders as they are, a single
    file as a one-file glob (the file source needs a folder or a pattern)."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def make_dir(spark: SparkSession, path: str) -> str:
    p, fs = hadoop_path(spark, path)
    fs.mkdirs(p)
    return path


def text_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lines of the text files in ``path`` as a stream (column ``line``)."""
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path).withColumnRenamed("value", "line")


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType | str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of Parquet files at ``path`` (a folder or one file) as a stream."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(spark, path))


def run_sink(
    results: DataFrame, output: str, checkpoint: str, available_now: bool = True, interval: str = "10 seconds"
) -> StreamingQuery:
    """Append ``results`` to a Parquet sink with a checkpoint.

    With ``available_now`` the query processes what is there and stops;
    otherwise it runs every ``interval`` until stopped, which is also how
    often progress is checkpointed.
    """
    w = results.writeStream.format("parquet").outputMode("append")
    w = w.option("path", output).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
