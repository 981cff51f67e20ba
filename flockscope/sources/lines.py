"""Parse raw delimited lines into typed rows.

A lines DataFrame has columns ``source, file_name, line_no, line``: one row
per line as received. Three reading styles exist, because the jobs that
consume these files were written against different loaders:

* lenient (``scan_*``): split at every comma, pad with null or cut to the
  schema, empty fields null, bad numbers null;
* table style: like lenient, but empty text stays ``''``;
* strict: drop trailing empty fields and keep only lines with exactly the
  expected number of fields, trimming ids, counts and city.

Everything is a projection and a filter, so parsing runs as one narrow,
code-generated stage per input split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flockscope.functions.numbers import (
    is_decimal_text,
    is_int_text,
    to_decimal_double,
    to_finite_double,
    to_int32,
)
from flockscope.functions.text import (
    drop_final_cr,
    empty_to_null,
    field,
    split_dropping_trailing,
    split_every,
    trim_ctl,
)
from flockscope.sources.schemas import (
    FOLLOW_FIELDS,
    TWEET_FIELDS,
    USER_COORDS,
    USER_COUNTS,
    USER_FIELDS,
)
from flockscope.session import path_exists, read_table

KEYS = ("file_name", "line_no")
SOURCES = ("users", "follows", "tweets", "members", "centroids")


def read_lines(spark: SparkSession, source: str, path: str, numbered: bool = True) -> DataFrame:
    """Read text files as a lines DataFrame tagged with ``source``.

    Numbering sorts all lines; without ``numbered``, ``line_no`` is null and the
    files are only scanned. Line numbers count from 0 within each file. A line's place in its file is
    (start offset of the file block that holds it, position within that
    block), taken from the file source's metadata; the distributed rank then
    numbers each file's lines without gathering a file into one task.
    """
    from flockscope.operators.ranking import rank_within_groups

    if not numbered:
        return spark.read.text(path, lineSep="\n").select(
            F.lit(source).alias("source"),
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("value").alias("line"),
        )
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = rank_within_groups(raw, ["file_name"], [F.col("_block"), F.col("_pos")], rank_col="_rank")
    return numbered.select(
        F.lit(source).alias("source"),
        "file_name",
        (F.col("_rank") - 1).alias("line_no"),
        "line",
    )


def raw_lines(spark: SparkSession, folder: str, numbered: bool = True) -> DataFrame:
    """All raw lines under ``folder``: its ``raw_lines`` table or, where there is none, its text files.

    Text files lie in one subfolder for each source, named after it; a source without
    a subfolder has no lines.
    """
    if path_exists(spark, f"{folder.rstrip('/')}/raw_lines.parquet"):
        return read_table(spark, folder, "raw_lines")
    paths = {source: f"{folder.rstrip('/')}/{source}" for source in SOURCES}
    found = [read_lines(spark, source, path, numbered) for source, path in paths.items() if path_exists(spark, path)]
    if not found:
        raise FileNotFoundError(f"{folder} holds neither raw_lines.parquet nor a folder named {', '.join(SOURCES)}")
    return reduce(DataFrame.unionByName, found)


def lost_values(lines: DataFrame) -> DataFrame:
    """Values that the lenient user and tweet readers turn into null, counted per ``source`` and ``field``.

    ``failed`` counts text that is no number of the field's kind, ``overflowed`` numbers outside its
    range. Empty and missing fields hold no value to lose.
    """
    counts = []
    for source, names, ints in (("users", USER_FIELDS, USER_COUNTS), ("tweets", TWEET_FIELDS, ("retweet_count",))):
        values = []
        for i, name in enumerate(names):
            raw = field(F.col("_f"), i)
            if name in ints:
                number, value = is_int_text(raw), to_int32(raw)
            elif name in USER_COORDS:
                number, value = is_decimal_text(raw), to_finite_double(raw)
            else:
                continue
            lost = (raw != "") & value.isNull()
            values.append(F.struct(F.lit(name).alias("field"), (lost & ~number).alias("failed"), (lost & number).alias("overflowed")))
        fields = of_source(lines, source).select(split_every(F.col("text")).alias("_f"))
        per_value = fields.select(F.explode(F.array(*values)).alias("_v")).select(F.lit(source).alias("source"), "_v.*")
        counts.append(per_value.groupBy("source", "field").agg(
            F.count_if("failed").alias("failed"), F.count_if("overflowed").alias("overflowed")
        ))
    return reduce(DataFrame.unionByName, counts)


def of_source(lines: DataFrame, source: str) -> DataFrame:
    """The lines of one source, with one final carriage return removed as ``text``."""
    return lines.where(F.col("source") == source).select(
        *KEYS, drop_final_cr(F.col("line")).alias("text")
    )


def _users_from_fields(f: Column, text_value, count_value, coord_value) -> list[Column]:
    cols = []
    for i, name in enumerate(USER_FIELDS):
        raw = field(f, i)
        if name in USER_COUNTS:
            cols.append(count_value(raw).alias(name))
        elif name in USER_COORDS:
            cols.append(coord_value(raw).alias(name))
        else:
            cols.append(text_value(name, raw).alias(name))
    return cols


def parse_users_lenient(lines: DataFrame) -> DataFrame:
    """User lines, the lenient way: pad or cut to 11 fields, empty is null."""
    t = of_source(lines, "users").where(F.col("text") != "")
    f = split_every(F.col("text"))
    return t.select(
        *KEYS,
        *_users_from_fields(
            f,
            lambda _n, raw: empty_to_null(raw),
            lambda raw: to_int32(raw),
            lambda raw: to_finite_double(raw),
        ),
    )


def parse_users_table_style(lines: DataFrame) -> DataFrame:
    """User lines as a delimited table reads them: empty text stays ``''``."""
    t = of_source(lines, "users").where(F.col("text") != "")
    f = split_every(F.col("text"))
    return t.select(
        *KEYS,
        *_users_from_fields(
            f,
            lambda _n, raw: raw,
            lambda raw: to_int32(raw),
            lambda raw: to_finite_double(raw),
        ),
    )


_STRICT_TRIMMED = ("user_id", "city")


def parse_users_strict(lines: DataFrame) -> DataFrame:
    """User lines with exactly 11 fields once trailing empty fields are dropped.

    Ids, counts and city are trimmed; other text keeps its exact text.
    """
    t = of_source(lines, "users")
    f = split_dropping_trailing(F.col("text"))
    t = t.withColumn("_f", f).where(F.size("_f") == 11)
    f = F.col("_f")
    return t.select(
        *KEYS,
        *_users_from_fields(
            f,
            lambda n, raw: trim_ctl(raw) if n in _STRICT_TRIMMED else raw,
            lambda raw: to_int32(trim_ctl(raw)),
            lambda raw: to_finite_double(trim_ctl(raw)),
        ),
    )


def parse_follows_lenient(lines: DataFrame, style: str = "lenient") -> DataFrame:
    """Follow-edge lines: field 1 follower, field 2 followee, exact text.

    ``lenient`` reads empty fields as null; ``table`` keeps them ``''``.
    """
    t = of_source(lines, "follows").where(F.col("text") != "")
    f = split_every(F.col("text"))
    value = empty_to_null if style == "lenient" else (lambda c: c)
    return t.select(*KEYS, *[value(field(f, i)).alias(n) for i, n in enumerate(FOLLOW_FIELDS)])


def parse_follows_strict(lines: DataFrame) -> DataFrame:
    """Follow-edge lines with exactly two fields, ids trimmed."""
    t = of_source(lines, "follows")
    t = t.withColumn("_f", split_dropping_trailing(F.col("text"))).where(F.size("_f") == 2)
    return t.select(
        *KEYS, *[trim_ctl(field(F.col("_f"), i)).alias(n) for i, n in enumerate(FOLLOW_FIELDS)]
    )


def parse_tweets_lenient(lines: DataFrame) -> DataFrame:
    """Tweet lines split positionally at every comma, with no quoting.

    A comma inside the text starts a new field, so later fields shift: the
    same as the loader the reports were built on.
    """
    t = of_source(lines, "tweets").where(F.col("text") != "")
    f = split_every(F.col("text"))
    cols = []
    for i, name in enumerate(TWEET_FIELDS):
        raw = field(f, i)
        cols.append((to_int32(raw) if name == "retweet_count" else empty_to_null(raw)).alias(name))
    return t.select(*KEYS, *cols)


def parse_members(lines: DataFrame) -> DataFrame:
    """Cluster-member lines: exactly 6 fields, an int cluster and numeric fields 4, 5."""
    t = of_source(lines, "members")
    t = t.withColumn("_f", split_dropping_trailing(F.col("text"))).where(F.size("_f") == 6)
    f = F.col("_f")
    cluster = to_int32(trim_ctl(field(f, 0)))
    followers = trim_ctl(field(f, 3))
    length = trim_ctl(field(f, 4))
    return t.where(cluster.isNotNull() & is_decimal_text(followers) & is_decimal_text(length)).select(
        *KEYS,
        cluster.alias("cluster"),
        to_finite_double(trim_ctl(field(f, 1))).alias("latitude"),
        to_finite_double(trim_ctl(field(f, 2))).alias("longitude"),
        to_decimal_double(followers).alias("follower_count"),
        to_decimal_double(length).alias("name_length"),
        field(f, 5).alias("user_name"),
    )


def centroid_parts(text: Column) -> tuple[Column, Column]:
    """(text before the first tab, comma fields after it); null fields without a tab."""
    has_tab = F.instr(text, "\t") > 0
    head = F.when(has_tab, F.substring_index(text, "\t", 1))
    rest = F.when(has_tab, F.regexp_extract(text, r"(?s)^[^\t]*\t(.*)\z", 1))
    return head, split_every(rest)


def parse_centroids(lines: DataFrame) -> DataFrame:
    """Centroid lines: cluster, a tab, then latitude,longitude and ignored extras."""
    t = of_source(lines, "centroids")
    head, rest = centroid_parts(F.col("text"))
    t = t.select(
        *KEYS,
        to_int32(trim_ctl(head)).alias("cluster"),
        to_finite_double(trim_ctl(field(rest, 0))).alias("latitude"),
        to_finite_double(trim_ctl(field(rest, 1))).alias("longitude"),
    )
    return t.where(
        F.col("cluster").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


# Row-by-row SQL (DuckDB dialect) stating the parsers line by line.
def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int32(x: str) -> str:
    return f"(case when regexp_full_match({x}, '[+-]?[0-9]+') then try_cast({x} as integer) end)"


def _finite(x: str) -> str:
    v = f"try_cast({x} as double)"
    return (
        f"(case when regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"and not isinf({v}) and not isnan({v}) then {v} end)"
    )


def _decimal(x: str) -> str:
    return f"regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _source_sql(source: str) -> str:
    return (
        "select file_name, line_no, regexp_replace(line, '\\r$', '') as text "
        f"from raw_lines where source = '{source}'"
    )


def _strict_split(text: str) -> str:
    return f"string_split(regexp_replace({text}, ',+$', ''), ',')"


def _users_sql(style: str) -> str:
    if style == "strict":
        split, where = _strict_split("text"), "len(f) = 11"
    else:
        split, where = "string_split(text, ',')", "text <> ''"
    cols = []
    for i, name in enumerate(USER_FIELDS, start=1):
        raw = f"f[{i}]"
        if style == "strict" and (name in USER_COUNTS or name in ("user_id", "city") or name in USER_COORDS):
            raw = _trim(raw)
        if name in USER_COUNTS:
            cols.append(f"{_int32(raw)} as {name}")
        elif name in USER_COORDS:
            cols.append(f"{_finite(raw)} as {name}")
        elif style == "lenient":
            cols.append(f"nullif({raw}, '') as {name}")
        else:
            cols.append(f"{raw} as {name}")
    return f"""
select file_name, line_no, {', '.join(cols)}
from (select *, {split} as f from ({_source_sql('users')})) where {where}
"""


SCAN_USERS_SQL = _users_sql("lenient")
SCAN_USERS_TABLE_STYLE_SQL = _users_sql("table")
SCAN_USERS_STRICT_SQL = _users_sql("strict")


def _follows_sql(style: str) -> str:
    if style == "strict":
        return f"""
select file_name, line_no, {_trim('f[1]')} as follower_id, {_trim('f[2]')} as followee_id
from (select *, {_strict_split('text')} as f from ({_source_sql('follows')})) where len(f) = 2
"""
    value = "nullif({}, '')" if style == "lenient" else "{}"
    return f"""
select file_name, line_no, {value.format('f[1]')} as follower_id, {value.format('f[2]')} as followee_id
from (select *, string_split(text, ',') as f from ({_source_sql('follows')})) where text <> ''
"""


SCAN_FOLLOWS_SQL = _follows_sql("lenient")
SCAN_FOLLOWS_TABLE_STYLE_SQL = _follows_sql("table")
SCAN_FOLLOWS_STRICT_SQL = _follows_sql("strict")

SCAN_TWEETS_SQL = f"""
select file_name, line_no, {', '.join(
    (f"{_int32(f'f[{i}]')} as {n}" if n == 'retweet_count' else f"nullif(f[{i}], '') as {n}")
    for i, n in enumerate(TWEET_FIELDS, start=1))}
from (select *, string_split(text, ',') as f from ({_source_sql('tweets')})) where text <> ''
"""

SCAN_MEMBERS_SQL = f"""
select file_name, line_no, {_int32(_trim('f[1]'))} as cluster, {_finite(_trim('f[2]'))} as latitude,
       {_finite(_trim('f[3]'))} as longitude, try_cast({_trim('f[4]')} as double) as follower_count,
       try_cast({_trim('f[5]')} as double) as name_length, f[6] as user_name
from (select *, {_strict_split('text')} as f from ({_source_sql('members')}))
where len(f) = 6 and {_int32(_trim('f[1]'))} is not null and {_decimal(_trim('f[4]'))}
  and {_decimal(_trim('f[5]'))}
"""

SCAN_CENTROIDS_SQL = f"""
select * from (
  select file_name, line_no, {_int32(_trim("split_part(text, chr(9), 1)"))} as cluster,
         {_finite(_trim('r[1]'))} as latitude, {_finite(_trim('r[2]'))} as longitude
  from (select *, string_split(substr(text, strpos(text, chr(9)) + 1), ',') as r
        from ({_source_sql('centroids')}) where strpos(text, chr(9)) > 0))
where cluster is not null and latitude is not null and longitude is not null
"""
