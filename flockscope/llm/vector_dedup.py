"""Near-duplicate vectors by sorted projection passes.

Every vector gets a sketch: the signs of its projections on random directions. Each
pass sorts the vectors by these signs in an order of its own, one sign after the other.
Vectors at a small angle share long prefixes in some pass, so each is compared with a
window of its neighbours there. Only sketches travel through the passes; the pairs they
suggest are united into loose groups, and within these every pair is compared by its
exact cosine, in blocks of bounded size. Exact links alone make the final groups.

The more vectors a label has and the closer they lie, the longer the prefix that a pair
must share to become neighbours. The first passes measure that length, and each label
then gets as many more passes as the wanted recall takes. Where comparing all pairs of
a label costs less than its further passes, that is done instead. The signs that sort
are taken around the label's mean where its vectors lean to one side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flockscope.operators.components import connected_components
from flockscope.session import fresh_dir

BITS = 256  # signs in a sketch
BLOCK = 2000  # vectors that a task compares at a time
KEY_BITS = 63  # signs that a pass sorts by
SAMPLE = 1000  # vectors that a label's mean is taken from
PASS_COST = 200  # exact comparisons of a vector that cost about as much as one pass


def near_duplicate_vectors(
    vectors: DataFrame, row_id: str, vector: str, label: str, min_cosine: float = 0.98, passes: int = 10, window: int = 64, seed: int = 5,
    recall: float = 0.999,
) -> DataFrame:
    """One row per vector: ``row_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors with equal labels are linked if their cosine, in double precision, is at least
    ``min_cosine``. ``component_id`` is the smallest id that links reach, and ``kept`` is true where
    that is the vector's own. Vectors that are null, empty, zero or hold a null or non-finite
    component, and those without a label, link with nothing. Repeated rows are vectors of their
    own. Equal vectors are compared once, however many copies there are. Other columns are ignored.

    ``passes`` is the least number of passes. Labels get more until a pair at ``min_cosine`` is expected
    to be found with a chance of ``recall``; closer pairs are found more surely.
    """
    spark = vectors.sparkSession
    x = F.col("x")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = finite & F.exists(x, lambda v: v != 0) & F.col("label").isNotNull()
    path = fresh_dir(spark, "vectors")
    vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(row_id).alias("id"), F.col(vector).alias("x"), F.col(label).alias("label")
    ).select(
        "row", "id", "x", F.xxhash64("label", F.size("x")).alias("family"), F.xxhash64("x").alias("digest"), _sketch(seed)(F.when(usable, x)).alias("sketch")
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    same = ["family", "digest", "sketch"]
    copies = rows.where("sketch IS NOT NULL").groupBy(*same)
    path = fresh_dir(spark, "distinct-vectors")
    copies.agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id")).write.parquet(path)
    distinct = spark.read.parquet(path)

    centres = _centres(distinct, rows)
    suggested = _neighbours(_with_signs(distinct, rows, centres, seed), centres, min_cosine, passes, window, seed, recall)
    loose = connected_components(suggested, "a", "b")
    members = distinct.select("node", "copies").join(loose, "node").join(rows.select(F.col("row").alias("node"), "x"), "node")
    path = fresh_dir(spark, "vector-links")
    _links_in_groups(members, min_cosine).write.parquet(path)
    links = spark.read.parquet(path)

    near = connected_components(links, "node", "to").join(distinct.select("node", "first_id"), "node")
    lowest = near.groupBy("component").agg(F.min("first_id").alias("lowest"))
    counts = links.groupBy("node").agg(F.sum("others").alias("others"))
    classes = distinct.join(counts, "node", "left").join(near.select("node", "component").join(lowest, "component"), "node", "left")
    shared = classes.select(
        *same, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("lowest", "first_id").alias("component_id")
    ).where("n_links > 0")
    alone = [F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id")]
    linked = rows.where("sketch IS NOT NULL").select("id", *same).join(shared, same, "left")
    result = linked.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    result = result.unionByName(rows.where("sketch IS NULL").select("id", *alone))
    return result.select(F.col("id").alias(row_id), "n_links", "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept"))


def _unit(x: pd.Series) -> np.ndarray:
    """The vectors as rows of length one; scaling first keeps tiny and huge components in range."""
    rows = np.stack(x.to_numpy()).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _sketch(seed: int):
    """The signs of a vector's projections, eight to a byte; null for a null vector."""

    @F.pandas_udf("binary")
    def sketch(x: pd.Series) -> pd.Series:
        out = np.full(len(x), None, object)
        sizes = x.map(len, na_action="ignore").fillna(0).to_numpy(np.int64)
        for size in np.unique(sizes[sizes > 0]).tolist():
            some = np.flatnonzero(sizes == size)
            out[some] = _signs(_unit(x.iloc[some]), seed)
        return pd.Series(out)

    return sketch


def _signs(x: np.ndarray, seed: int) -> list[bytes]:
    size = x.shape[1]
    directions = np.random.default_rng([seed, size]).standard_normal((size, BITS))
    return [row.tobytes() for row in np.packbits(x @ directions > 0, axis=1)]


def _centres(distinct: DataFrame, rows: DataFrame) -> dict[int, np.ndarray]:
    """The mean unit vector of each of the largest labels whose vectors lean to one side.

    It only makes passes more effective, so a sample of the vectors will do.
    """
    sizes = distinct.groupBy("family").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > SAMPLE)
    large = sizes.orderBy(F.desc("members"), "family").limit(SAMPLE)
    some = distinct.join(F.broadcast(large), "family").where(F.pmod(F.xxhash64("node"), F.col("members")) < SAMPLE).select("node", "family")

    def mean(sample: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"family": sample["family"].iloc[:1].to_numpy(), "centre": [_unit(sample["x"]).mean(axis=0)]})

    vectors = rows.select(F.col("row").alias("node"), "x").join(F.broadcast(some), "node")
    found = vectors.groupBy("family").applyInPandas(mean, "family bigint, centre array<double>").collect()
    return {r.family: np.array(r.centre) for r in found if np.linalg.norm(r.centre) > 0.2}


def _with_signs(distinct: DataFrame, rows: DataFrame, centres: dict[int, np.ndarray], seed: int) -> DataFrame:
    """``distinct`` with the ``signs`` to sort by: those around the label's centre if it has one, else the sketch."""
    if not centres:
        return distinct.withColumn("signs", F.col("sketch"))

    @F.pandas_udf("binary")
    def centred(x: pd.Series, family: pd.Series) -> pd.Series:
        out = np.full(len(x), None, object)
        for label, some in family.reset_index(drop=True).groupby(family.to_numpy()).indices.items():
            out[some] = _signs(_unit(x.iloc[some]) - centres[label], seed)
        return pd.Series(out)

    leaning = rows.where(F.col("sketch").isNotNull() & F.col("family").isin(list(centres)))
    signs = leaning.select(F.col("row").alias("node"), centred("x", "family").alias("signs"))
    path = fresh_dir(distinct.sparkSession, "vector-signs")
    distinct.join(signs, "node", "left").withColumn("signs", F.coalesce("signs", "sketch")).write.parquet(path)
    return distinct.sparkSession.read.parquet(path)


def _orders(first: int, passes: int, seed: int):
    """For each of some passes, a sort key made of a vector's signs in that pass's order."""
    picked = np.stack([np.random.default_rng([seed, k]).permutation(BITS)[:KEY_BITS] for k in range(first, first + passes)])

    @F.pandas_udf("array<bigint>")
    def orders(sketch: pd.Series) -> pd.Series:
        signs = np.unpackbits(np.frombuffer(b"".join(sketch), np.uint8).reshape(len(sketch), -1), axis=1)
        weights = 1 << np.arange(62, -1, -1)
        return pd.Series(list(np.stack([signs[:, some] @ weights for some in picked], axis=1)))

    return orders


def _passes_needed(depths: np.ndarray, counts: np.ndarray, chance: float, recall: float) -> int:
    """Passes that find a share ``recall`` of the pairs whose signs differ with the given chance.

    ``counts`` vectors have a window that holds all others with more than ``depths`` leading signs in common.
    """
    differ = np.arange(BITS + 1)
    ways = np.array([math.comb(BITS, d) for d in differ], float)
    likely = ways * chance**differ * (1 - chance) ** (BITS - differ)
    # A pass finds a pair if none of the differing signs is among the first ones of its order.
    sure = lambda first: [math.comb(BITS - d, first) / math.comb(BITS, first) for d in differ.tolist()]
    missed = 1 - np.array([sure(min(depth + 1, KEY_BITS)) for depth in depths.tolist()])
    lost = lambda passes: counts @ (missed**passes @ likely) / counts.sum()
    high = 1
    while lost(high) > 1 - recall and high < 1 << 40:
        high *= 2
    low = high // 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if lost(middle) > 1 - recall else (low, middle)
    return high


def _neighbours(
    distinct: DataFrame, centres: dict[int, np.ndarray], min_cosine: float, passes: int, window: int, seed: int, recall: float
) -> DataFrame:
    """Pairs ``(a, b)`` that connect the vectors with similar sketches, in as many passes as each label needs."""
    spark = distinct.sparkSession
    # Around a centre, vectors are shorter and the same distance between two of them is a wider angle.
    half = math.sqrt((1 - min_cosine) / 2)
    chance = lambda length: 2 * math.asin(min(1.0, half / max(length, half))) / math.pi
    chances = {family: chance(math.sqrt(max(0.0, 1 - float(c @ c)))) for family, c in centres.items()}

    def need(rows: pd.DataFrame) -> pd.DataFrame:
        family = int(rows["family"].iloc[0])
        needed = _passes_needed(rows["depth"].to_numpy(), rows["vectors"].to_numpy(float), chances.get(family, chance(1.0)), recall)
        return pd.DataFrame({"family": [family], "passes": [needed]})

    found = _run_passes(distinct, min_cosine, 0, passes, window, seed)
    depths = found[1].groupBy("family", "depth").agg(F.sum("vectors").alias("vectors"))
    needs = depths.groupBy("family").applyInPandas(need, "family bigint, passes bigint").where(F.col("passes") > passes)
    members = distinct.groupBy("family").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("b"))
    path = fresh_dir(spark, "passes-needed")
    needs.join(members, "family").withColumn("whole", F.col("members") <= PASS_COST * (F.col("passes") - passes)).write.parquet(path)
    needs = spark.read.parquet(path)
    links = found[0].unionByName(distinct.join(F.broadcast(needs.where("whole")), "family").select(F.col("node").alias("a"), "b"))
    most = needs.where("NOT whole").agg(F.max("passes")).first()[0] or 0
    for first in range(passes, most, passes):
        some = needs.where(~F.col("whole") & (F.col("passes") > first)).select("family", "passes")
        links = links.unionByName(_run_passes(distinct.join(F.broadcast(some), "family"), min_cosine, first, passes, window, seed)[0])
    return links


def _run_passes(distinct: DataFrame, min_cosine: float, first: int, passes: int, window: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b)`` that connect all vectors with similar sketches and at most ``window`` places apart in a pass.

    Each task compares the rows of one sorted partition. The rows at its ends are compared with those of the
    partitions beside it in a second, small step. Also returned is how many leading signs vectors have in common
    with the one at the end of their window, as ``(family, depth, vectors)``. Where that one is similar itself,
    it is not counted: links lead through such a group. A column ``passes``, if there, limits a row's passes.
    """
    # Signs differ with a chance in proportion to the angle; five deviations more lose one pair in a million.
    chance = math.acos(min_cosine) / math.pi
    most = math.ceil(BITS * chance + 5 * math.sqrt(BITS * chance * (1 - chance)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between rows of one order, as few as connect what is similar."""
        signs = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        group, nodes = rows[["pass", "family"]].to_numpy(), rows["node"].to_numpy()
        root, links = np.arange(len(rows)), []
        for step in range(1, min(window, len(rows) - 1) + 1):
            apart = np.bitwise_count(signs[:-step] ^ signs[step:]).sum(axis=1)
            similar = (apart <= most) & (group[:-step] == group[step:]).all(axis=1)
            for i in np.flatnonzero(similar & (root[:-step] != root[step:])).tolist():
                a, b = i, i + step
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                if a != b:
                    root[max(a, b)] = min(a, b)
                    links.append((nodes[i], nodes[i + step]))
            while (root != root[root]).any():
                root = root[root]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def depths(rows: pd.DataFrame) -> pd.DataFrame:
        ahead, behind = rows.iloc[:-window], rows.iloc[window:]
        signs = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
        counted = np.bitwise_count(signs[:-window] ^ signs[window:]).sum(axis=1) > most
        counted &= (ahead[["pass", "family"]].to_numpy() == behind[["pass", "family"]].to_numpy()).all(axis=1)
        common = KEY_BITS - np.frexp((ahead["order"].to_numpy() ^ behind["order"].to_numpy()).astype(float))[1]
        seen = pd.DataFrame({"family": ahead["family"].to_numpy(), "depth": common})[counted]
        return seen.groupby(["family", "depth"]).size().reset_index(name="vectors")

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links inside a partition, and its first and last rows marked with the border they lie at."""
        border, head, tail = TaskContext.get().partitionId(), None, None
        for rows in batches:
            if len(rows):
                rows = rows if tail is None else pd.concat([tail, rows], ignore_index=True)
                head = rows.head(window) if head is None or len(head) < window else head
                tail = rows.tail(window)
                yield compare(rows)
                if len(rows) > window:
                    yield depths(rows)
        if tail is not None:
            yield pd.concat([head.assign(border=border, after=True), tail.assign(border=border + 1, after=False)])

    def across(rows: pd.DataFrame) -> pd.DataFrame:
        return compare(rows.sort_values(["after", "pass", "family", "order", "node"]))

    fields = "a bigint, b bigint, border int, after boolean, pass int, family bigint, order bigint, node bigint, sketch binary, depth int, vectors bigint"
    order = ["pass", "family", "order", "node"]
    limit = F.col("passes") - first if "passes" in distinct.columns else F.lit(passes)
    keys = F.posexplode(_orders(first, passes, seed)(F.col("signs"))).alias("pass", "order")
    keyed = distinct.select("node", "family", "sketch", limit.alias("limit"), keys).where(F.col("pass") < F.col("limit")).drop("limit")
    path = fresh_dir(distinct.sparkSession, "neighbours")
    complete = lambda batches: (rows.reindex(columns=[f.split()[0] for f in fields.split(", ")]) for rows in within(batches))
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(complete, fields).write.parquet(path)
    found = distinct.sparkSession.read.parquet(path)
    borders = found.where("border IS NOT NULL").groupBy("border").applyInPandas(across, "a bigint, b bigint")
    return found.where("a IS NOT NULL").select("a", "b").unionByName(borders), found.where("depth IS NOT NULL").select("family", "depth", "vectors")


def _links_in_groups(members: DataFrame, min_cosine: float) -> DataFrame:
    """``(node, to, others)``: linked vectors of the same group, copies included, other than the node's own copies.

    ``to`` is a vector that links lead to; together these connect all that is linked. A group larger
    than a block is split at random, and each pair of its parts is compared by a task of its own, so a
    node may have several rows; small groups share tasks.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    total = sizes.agg(F.sum("members")).first()[0] or 0
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    sized = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
    others = F.transform(F.sequence(F.lit(0), parts - 1), lambda k: F.struct(F.least("part", k).alias("i"), F.greatest("part", k).alias("j")))
    tasks = F.pmod(F.xxhash64("component"), F.lit(-(-total // BLOCK) or 1))
    unit = F.when(parts > 1, F.col("component")).otherwise(-1 - tasks)
    spread = sized.select("node", "copies", "x", "component", "part", unit.alias("unit"), F.explode(others).alias("pair")).select("*", "pair.*").drop("pair")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        across = rows["i"].iloc[0] != rows["j"].iloc[0]
        rows = rows.sort_values(["component", "node"])
        node, copies, part = (rows[c].to_numpy() for c in ("node", "copies", "part"))
        to, found = node.copy(), np.zeros(len(rows), np.int64)
        starts = np.flatnonzero(np.diff(rows["component"].to_numpy(), prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(rows)], strict=True):
            x = _unit(rows["x"].iloc[start:end])
            links = x @ x.T >= min_cosine
            links &= part[start:end, None] != part[None, start:end] if across else ~np.eye(len(x), dtype=bool)
            found[start:end] = links @ copies[start:end]
            to[start:end] = node[start:end][_first_reached(links)]
        return pd.DataFrame({"node": node, "to": to, "others": found})

    return spread.groupBy("unit", "i", "j").applyInPandas(count, "node bigint, to bigint, others bigint")


def _first_reached(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that links lead to, or itself."""
    first = np.full(len(links), -1)
    for i in range(len(links)):
        if first[i] < 0:
            reached = new = np.arange(len(links)) == i
            while new.any():
                new = links[new].any(axis=0) & ~reached
                reached = reached | new
            first[reached] = i
    return first
