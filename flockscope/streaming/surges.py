"""Tweets whose retweet count at least doubles within a day, reported as their deliveries arrive.

Each micro-batch stores its deliveries, then looks again at the tweets it touched, within a day of its own
deliveries. So late deliveries are judged as if they had come in time, and may turn stored ones into surges.
What an earlier batch reported is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flockscope.streaming.runner import batch_folder, read_batches, run_until_caught_up, stream_table, write_batch

DELIVERIES = T.StructType([
    T.StructField("tweet_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("retweet_count", T.IntegerType()),
])
DAY = 86_400_000_000  # microseconds


def surges(deliveries: DataFrame) -> DataFrame:
    """The deliveries with at least twice the count, above 0, of an earlier one of the same tweet at most a day before.

    Time is cut into days. The day before a delivery covers the start of its own stretch and the end of the one before,
    and running minimums from both ends of every stretch give the least count of each part. No tweet has to
    be ordered over more than a day, and no delivery is compared with all others.
    """
    rows = deliveries.where("tweet_id IS NOT NULL AND received_at IS NOT NULL AND retweet_count IS NOT NULL")
    counted = rows.groupBy("tweet_id", F.unix_micros("received_at").alias("of")).agg(F.max("retweet_count").alias("count"))
    looks = F.explode(F.array(F.lit(0), F.lit(DAY)))
    placed = counted.withColumn("back", looks).withColumn("at", F.col("of") - F.col("back")).withColumn("stretch", F.floor(F.col("at") / F.lit(DAY)))
    low = F.min(F.when((F.col("back") == 0) & (F.col("count") > 0), F.col("count")))
    stretch = Window.partitionBy("tweet_id", "stretch")
    since_start = low.over(stretch.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    until_end = low.over(stretch.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    seen = placed.select("tweet_id", "of", "count", F.when(F.col("back") == 0, since_start).otherwise(until_end).alias("low"))
    least = seen.groupBy("tweet_id", "of").agg(F.max("count").alias("retweet_count"), F.min("low").cast("bigint").alias("low"))
    return least.where("retweet_count >= 2 * low").select("tweet_id", F.timestamp_micros("of").alias("received_at"), "retweet_count")


def stream_retweet_surges(spark: SparkSession, tweets_path: str, work: str, files_per_batch: int | None = None) -> None:
    """Report each surge once, in the batch that brings the delivery which makes it one."""
    stream = stream_table(spark, tweets_path, files_per_batch).select(*DELIVERIES.fieldNames())
    known, reported = f"{work}/deliveries", f"{work}/out"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("retweet_count IS NOT NULL").dropDuplicates(["tweet_id", "received_at"]), known, batch_id)
        new = spark.read.schema(DELIVERIES).parquet(batch_folder(known, batch_id))
        first, last = new.agg(F.unix_micros(F.min("received_at")), F.unix_micros(F.max("received_at"))).first()
        if first is None:
            write_batch(new, reported, batch_id)
            return
        # The range lets Parquet skip the files of other days.
        near = F.col("received_at").between(F.timestamp_micros(F.lit(first - DAY)), F.timestamp_micros(F.lit(last + DAY)))
        so_far = read_batches(spark, known, DELIVERIES).where((F.col("batch") <= batch_id) & near)
        found = surges(so_far.join(new.select("tweet_id").distinct(), "tweet_id", "left_semi"))
        if batch_id > 0:
            earlier = read_batches(spark, reported, DELIVERIES).where((F.col("batch") < batch_id) & near)
            found = found.join(earlier.select("tweet_id", "received_at"), ["tweet_id", "received_at"], "left_anti")
        write_batch(found.select(*DELIVERIES.fieldNames()), reported, batch_id)

    run_until_caught_up(stream, f"{work}/checkpoint", handle)


def stream_retweet_surges_result(spark: SparkSession, work: str) -> DataFrame:
    """All surges reported so far."""
    return read_batches(spark, f"{work}/out", DELIVERIES).drop("batch")


# Row-by-row SQL (DuckDB dialect) comparing every two deliveries of a tweet.
RETWEET_SURGES_SQL = """
with d as (select distinct tweet_id, received_at, retweet_count::bigint as n from tweets where retweet_count is not null)
select distinct b.tweet_id, b.received_at, b.n::integer as retweet_count
from d a join d b on a.tweet_id = b.tweet_id
  and epoch_us(b.received_at) - epoch_us(a.received_at) between 1 and 86400000000
where a.n > 0 and 2 * a.n <= b.n
"""
