"""Merge newly crawled user files into the stored profiles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.functions.numbers import to_finite_double, to_int32
from flockscope.functions.text import drop_final_cr, empty_to_null, field, split_every, trim_ctl
from flockscope.operators.profiles import one_profile_per_user
from flockscope.plans.quality import QUARANTINE_SQL, checked_lines, fields_sql
from flockscope.sources.schemas import USER_COORDS, USER_COUNTS, USER_FIELDS
from flockscope.sources.tables import profile_table_overwrite


def _crawled(valid: DataFrame) -> DataFrame:
    """One profile per id from valid user lines: that of the last line in the last file, all fields trimmed."""
    columns = []
    for i, name in enumerate(USER_FIELDS):
        text = trim_ctl(field(F.col("_f"), i))
        read = to_int32 if name in USER_COUNTS else to_finite_double if name in USER_COORDS else empty_to_null
        columns.append(read(text).alias(name))
    rows = valid.select("file_name", "line_no", split_every(drop_final_cr(F.col("line"))).alias("_f")).select("file_name", "line_no", *columns)
    last = rows.groupBy("user_id").agg(F.max(F.struct("file_name", "line_no", *USER_FIELDS[1:])).alias("_p"))
    return last.select("user_id", *[F.col(f"_p.{c}").alias(c) for c in USER_FIELDS[1:]])


def merged_profiles(profiles: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """One row per id of either side, the crawl's where it has one, with ``refreshed`` telling which."""
    crawl = _crawled(valid_lines).select(F.col("user_id").alias("_id"), F.struct(*USER_FIELDS[1:]).alias("_new"))
    both = one_profile_per_user(profiles).join(crawl, F.col("user_id") == F.col("_id"), "full_outer")
    new = F.col("_id").isNotNull()
    rest = [F.when(new, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in USER_FIELDS[1:]]
    return both.select(F.coalesce("_id", "user_id").alias("user_id"), *rest, new.alias("refreshed"))


def refresh_profiles(profiles: DataFrame, lines: DataFrame, table: str, out_path: str) -> DataFrame:
    """Replace the rows of ``table`` with ``profiles`` brought up to date by the user files among ``lines``.

    Writes three new folders under ``out_path``: ``merged``, the rows that are returned; ``quarantine``, the
    invalid lines with the reason; and ``counts``, the lines read, merged and rejected. ``profiles`` may be
    the table itself, since the merged rows are complete before it is replaced.
    """
    spark = lines.sparkSession
    checked = checked_lines(lines.where("source = 'users'")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged_profiles(profiles, checked.where("valid")).write.parquet(f"{out_path}/merged")
        checked.where("not valid").select("file_name", "line_no", "line", "reason").write.parquet(f"{out_path}/quarantine")
        counts = checked.agg(
            F.count(F.lit(1)).alias("lines_read"), F.count_if("valid").alias("merged"), F.count_if(~F.col("valid")).alias("rejected")
        )
        counts.write.parquet(f"{out_path}/counts")
    finally:
        checked.unpersist()
    merged = spark.read.parquet(f"{out_path}/merged")
    profile_table_overwrite(spark, merged, table)
    return merged


# Row-by-row SQL (DuckDB dialect) stating the merged rows.
def _refresh_sql() -> str:
    from flockscope.plans.sql_parts import ONE_PROFILE_SQL

    kinds = {**{c: "integer" for c in USER_COUNTS}, **{c: "double" for c in USER_COORDS}}
    read = ", ".join(f"cast(nullif(f[{i}], '') as {kinds.get(c, 'varchar')}) as {c}" for i, c in enumerate(USER_FIELDS, 1))
    rest = ", ".join(f"case when c.user_id is null then s.{c} else c.{c} end as {c}" for c in USER_FIELDS[1:])
    return f"""
with valid as (select file_name, line_no from ({QUARANTINE_SQL}) where valid and source = 'users'),
crawl as (
  select {read}, row_number() over (partition by f[1] order by file_name desc, line_no desc) as place
  from ({fields_sql()}) join valid using (file_name, line_no)),
stored as ({ONE_PROFILE_SQL})
select coalesce(c.user_id, s.user_id) as user_id, {rest}, c.user_id is not null as refreshed
from stored s full join (select * from crawl where place = 1) c on c.user_id = s.user_id
"""


PROFILE_REFRESH_SQL = _refresh_sql()
