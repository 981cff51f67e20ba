"""Running streaming jobs with exactly-once results on plain files.

A job reads an append-only folder of Parquet files with Structured Streaming.
Progress (which files each micro-batch took) lives in the checkpoint folder,
so a restarted job resumes where it stopped. Each micro-batch writes its
output to its own ``batch=<id>`` folder, replacing that folder: when a batch
is replayed after a failure it rewrites the same folder, so nothing is
counted twice. Readers combine the batch folders with a grouped aggregation.
From time to time all batches so far are combined the same way into one folder beside
them, so a report reads that and the few batches since, however long the job has run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockscope.session import fresh_dir

#: Batches between two combined folders.
COMBINE_EVERY = 50


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_table(spark: SparkSession, path: str, files_per_batch: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files under ``path``, oldest first.

    The file source watches a folder or a name pattern; a single file is
    watched through a pattern that matches only its own name.
    """
    schema = schema or spark.read.parquet(path).schema
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def batch_folder(sink: str, batch_id: int) -> str:
    return f"{sink}/batch={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int, merge: Mapping[str, Callable[[str], Column]] | None = None) -> None:
    """Write one micro-batch's rows to its own folder, replacing a replay's earlier copy.

    ``merge`` names the aggregate that combines each value column across batches, the other columns
    being the key. With it, every ``COMBINE_EVERY`` batches are combined with all before them.
    """
    df.write.mode("overwrite").parquet(batch_folder(sink, batch_id))
    if merge and (batch_id + 1) % COMBINE_EVERY == 0:
        keys = [c for c in df.columns if c not in merge]
        so_far = read_batches(df.sparkSession, sink, df.schema, before=batch_id).groupBy(*keys)
        combined = so_far.agg(*[how(c).cast(df.schema[c].dataType).alias(c) for c, how in merge.items()])
        combined.select(*df.columns).write.mode("overwrite").parquet(_combined_folder(sink, batch_id))


def _combined_folder(sink: str, last: int | str) -> str:
    return f"{sink}-combined/last={last}"


def _last_combined(spark: SparkSession, sink: str, before: int | None) -> int:
    """The last batch that a complete combined folder holds, or -1."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_combined_folder(sink, '*')}/_SUCCESS")
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath) or []
    ids = [int(status.getPath().getParent().getName().split("=")[1]) for status in found]
    return max((i for i in ids if before is None or i < before), default=-1)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_batches(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All batches of ``sink``, with the batch id as column ``batch``.

    Batches that were combined come as one, under the id of the last. Combined folders that end at batch
    ``before`` or later are not used.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])
    batches = spark.read.schema(full).parquet(sink)
    last = _last_combined(spark, sink, before)
    if last < 0:
        return batches
    combined = spark.read.schema(schema).parquet(_combined_folder(sink, last)).withColumn("batch", F.lit(last).cast("bigint"))
    return combined.unionByName(batches.where(F.col("batch") > last))


#: Rows of a static side in one bucket, and the most buckets that Spark allows a table.
BUCKET_ROWS, MOST_BUCKETS = 1_000_000, 100_000


def bucketed_static(df: DataFrame, key: str, name: str) -> DataFrame:
    """Store a job's static side as catalog table ``name``, bucketed and sorted on ``key``.

    Each micro-batch then joins its (small) per-key aggregate to the table
    without shuffling the table: only the batch side is redistributed to the
    table's buckets. The table is rebuilt whenever the job starts, with one file per
    bucket. Its number of buckets follows from its rows, and is at least the number of tasks that can run at once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "static-side")
    df.write.parquet(path)
    df = spark.read.parquet(path)
    buckets = min(MOST_BUCKETS, max(spark.sparkContext.defaultParallelism, -(-df.count() // BUCKET_ROWS)))
    df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return spark.table(name)
