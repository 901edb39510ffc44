"""Near-duplicate vectors by sorted passes over random hashes.

Each pass gives a vector the signs of its products with random directions,
written one after the other, and sorts all vectors by them; near vectors
share a long beginning with a good chance and come to lie close together.
Every vector is compared with its neighbours in the order, and the pairs of all passes
are united.

How many passes a vector needs depends on how crowded its surroundings are, so each
pass also measures how likely a link of the vector was within reach. Vectors leave
once that is near certain; where passes would cost more than comparing all vectors
that are left of a label, these are all compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.llm.stored import stored
from evfleet.operators.graph import connected_components
from evfleet.sources.tables import read_table

#: Least cosine of a link, neighbours compared on either side, vectors in a
#: task's block, and the chance that a pair at the least cosine is missed.
LEAST, REACH, BLOCK, MISSED = 0.98, 64, 4096, 1e-4
#: Vectors on either side of one exact comparison.
CROWD = 1024
#: Signs in a hash.
SIGNS = 64

_GRID = np.linspace(0, 8, 4001)
_LOG_NORMAL = np.log([(1 + math.erf(x / math.sqrt(2))) / 2 for x in _GRID])


def passes_for(rows: int, least: float = LEAST, reach: int = REACH) -> int:
    """Passes that do for vectors spread evenly, where every sign halves them.

    Two vectors are within reach in a pass when they agree on the signs that
    tell blocks of ``reach`` apart.
    """
    signs = math.log2(max(2.0, rows / reach))
    together = (1 - math.acos(least) / math.pi) ** signs
    return math.ceil(math.log(MISSED) / math.log(1 - together))


def _directions(number: int, size: int) -> np.ndarray:
    return np.random.default_rng([number, size]).standard_normal((size, SIGNS))


def _missed(vectors: np.ndarray, directions: np.ndarray, least: float) -> np.ndarray:
    """Logarithm of the chance that a link at the least cosine lay beyond reach, for sorted unit vectors.

    Whatever shares more signs with a vector than the first vector beyond its
    reach on either side lies within reach.
    """
    products = vectors @ directions
    signs, beyond = products > 0, REACH + 1
    shared = np.full(len(vectors), -1)
    if len(vectors) > beyond:
        differ = signs[:-beyond] != signs[beyond:]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), SIGNS)
        shared[:-beyond] = common
        shared[beyond:] = np.maximum(shared[beyond:], common)
    # A link keeps a sign unless the part of it that is at right angles to the vector outweighs the rest.
    margin = np.abs(products) * least / math.sqrt(max(1e-12, 1 - least**2))
    together = np.exp(np.cumsum(np.interp(margin, _GRID, _LOG_NORMAL), axis=1))
    together = np.column_stack([np.ones(len(vectors)), together, np.zeros(len(vectors))])
    return np.log(np.maximum(1 - together[np.arange(len(vectors)), shared + 1], 1e-9))


def _neighbours(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Pairs at most REACH places apart with a cosine of at least ``least``, and each vector's ``missed``."""
    rows = rows.sort_values("_place", ignore_index=True)
    ids, groups = rows["vec_id"].to_numpy(), pd.factorize(rows["_group"])[0]
    sizes = rows["vector"].str.len().to_numpy()
    vectors = np.zeros((len(rows), sizes.max()))
    vectors[np.arange(sizes.max()) < sizes[:, None]] = np.concatenate(rows["vector"].to_list())
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    first, second = [], []
    for step in range(1, min(REACH + 1, len(rows))):
        near = np.einsum("ij,ij->i", vectors[:-step], vectors[step:]) >= least
        at = np.flatnonzero(near & (groups[:-step] == groups[step:]))
        first.append(ids[at])
        second.append(ids[at + step])
    a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (first, second))
    pairs = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    missed, number = np.empty(len(rows)), rows["_pass"].to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(rows)]
    for start, stop in zip(edges[:-1], edges[1:]):
        size = sizes[start]
        missed[start:stop] = _missed(vectors[start:stop, :size], _directions(number[start], size), least)
    own = (rows["_place"] // BLOCK == rows["_block"]).to_numpy()  # the others lack neighbours on one side
    return pd.concat([pairs, pd.DataFrame({"a": ids[own], "missed": missed[own]})]).astype({"b": "Int64"})


def _sorted_passes(vectors: DataFrame, numbers: range, least: float) -> DataFrame:
    """Links (a, b) found by the passes with these numbers, and rows (a, null, missed) for each vector and pass."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for size, own in rows.groupby(rows["vector"].str.len()):
                values = np.stack(own["vector"].to_list())
                values /= np.abs(values).max(axis=1)[:, None]
                for number in numbers:
                    signs = np.packbits(values @ _directions(number, size) > 0, axis=1)
                    yield own.assign(_pass=number, _hash=[row.tobytes() for row in signs])

    every = vectors.select("vec_id", "vector", "_group").mapInPandas(hashed, "vec_id long, vector array<double>, _group string, _pass int, _hash binary")
    order = ["_pass", "_group", "_hash", "vec_id"]
    ordered = stored(every.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id()), "sorted")
    # Ids count up within each part of the sorted table; with the sizes of the parts before, they give places.
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    placed = ordered.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("_place", F.col("_start") + place)
    # A block also gets the vectors within reach of its own, and one more on either side.
    blocks = F.array_distinct(F.array(*(F.floor((F.col("_place") + by) / BLOCK) for by in (-REACH - 1, 0, REACH + 1))))
    dealt = placed.select("vec_id", "vector", "_pass", "_place", F.concat_ws(":", "_pass", "_group").alias("_group"), F.explode(blocks).alias("_block"))
    return dealt.groupBy("_block").applyInPandas(lambda rows: _neighbours(rows, least), "a long, b long, missed double")


def _in_chunk_pairs(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Deal the rows of each ``key`` into chunks, and each two chunks (_low, _high) together; _own is a row's chunk.

    The rows leave spread by all three columns. Else Spark would keep them where the
    join put them, and all chunks of a common key in one task.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / CROWD).cast("int").alias("_chunks"))
    own = F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    dealt = rows.join(sizes, key).withColumn("_own", own).withColumn("_other", other)
    dealt = dealt.withColumns({"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")})
    return dealt.drop("_chunks", "_other").repartition(key, "_low", "_high")


def _near(rows: pd.DataFrame, least: float) -> np.ndarray:
    """Which vectors of two chunks link; those of one chunk meet where it is paired with itself."""
    vectors = np.stack(rows["vector"].to_list())
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    near = vectors @ vectors.T >= least
    own = rows["_own"].to_numpy()
    if rows["_low"].iloc[0] == rows["_high"].iloc[0]:
        np.fill_diagonal(near, False)
    else:
        near &= own[:, None] != own[None, :]
    return near


def _all_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of two chunks: all of vectors with up to REACH, and of the others enough to connect them."""
    near, ids = _near(rows, least), rows["vec_id"].to_numpy()
    few = near & (near.sum(axis=1) <= REACH)[:, None]
    first, second = map(list, np.nonzero(few))
    new = near.any(axis=1)
    while new.any():
        waiting = [int(new.argmax())]
        new[waiting] = False
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(near[at] & new).tolist()
            new[found] = False
            waiting += found
            first += [at] * len(found)
            second += found
    a, b = ids[np.array(first, int)], ids[np.array(second, int)]
    return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()


def near_vector_links(vectors: DataFrame, least: float = LEAST) -> DataFrame:
    """Pairs (a, b), a < b, of one ``label`` whose cosine is at least ``least``.

    ``vectors`` has distinct vec_id, vector (array of finite doubles, not
    all zero) and label. Only vectors of one length are compared. Of a vector
    with more than REACH links, some may be left out if others connect the same vectors.
    """
    left = vectors.select("vec_id", "vector", F.concat_ws(":", F.size("vector"), "label").alias("_group"), F.lit(0.0).alias("_missed"))
    links, done, count = [], 0, left.count()
    while count or not links:
        passes = passes_for(count, least)
        found = stored(_sorted_passes(left, range(done, done + passes), least), "near")
        links.append(found.filter("b IS NOT NULL").select("a", "b"))
        done += passes
        missed = found.filter("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("missed").alias("_more"))
        left = left.join(missed, "vec_id").withColumn("_missed", F.col("_missed") + F.col("_more")).drop("_more")
        left = stored(left.filter(F.col("_missed") > math.log(MISSED)), "left")
        # Comparing all takes a vector to as many tasks as its group has chunks; a pass takes it to one.
        needed = done * (math.log(MISSED) / F.least(F.avg("_missed"), F.lit(-1e-9)) - 1)
        groups = left.groupBy("_group").agg((F.count("*") <= CROWD * F.greatest(needed, F.lit(1.0))).alias("_all"))
        left = left.join(groups, "_group")
        dealt = _in_chunk_pairs(left.filter("_all").select("_group", "vec_id", "vector"), "_group", "vec_id")
        every = dealt.groupBy("_group", "_low", "_high").applyInPandas(lambda rows: _all_links(rows, least), "a long, b long")
        links.append(stored(every, "compared"))
        left = left.filter("NOT _all").drop("_all")
        count = left.count()
    return reduce(DataFrame.unionByName, links).distinct()


def _crowded_links(members: DataFrame, least: float) -> DataFrame:
    """Links of every vector in components too large for the passes' reach: class, others.

    ``members`` has class, copies, vector and component. All members of a
    component are compared, in pairs of chunks, and only sums leave a task.
    """
    crowded = members.groupBy("component").count().filter(F.col("count") > REACH).select("component")
    dealt = _in_chunk_pairs(members.join(crowded, "component"), "component", "class")

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"class": rows["class"], "others": _near(rows, least) @ rows["copies"].to_numpy()})

    dealt = dealt.select("component", "class", "copies", "vector", "_own", "_low", "_high")
    return dealt.groupBy("component", "_low", "_high").applyInPandas(links, "class long, others long").groupBy("class").agg(F.sum("others").alias("others"))


def near_vector_groups(embeddings: DataFrame, least: float = LEAST) -> DataFrame:
    """For every vector: vec_id, n_links, component_id and kept.

    Vectors link when their labels are equal and not null and their cosine,
    in double precision, is at least ``least``. Vectors that are null, zero or
    hold null or non-finite components link with nothing. Equal vectors are compared once, as
    one class, and count as links of each other. Where a component has more
    classes than the passes reach, all of it is compared. ``component_id`` is the
    smallest vec_id reachable by links; it alone is ``kept``.
    """
    vector = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select("vec_id", vector.alias("vector"), "label").filter("label IS NOT NULL").filter(usable)
    classes = rows.groupBy("label", "vector").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")
    pairs = stored(near_vector_links(classes.withColumnRenamed("class", "vec_id"), least), "links")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).withColumnRenamed("b", "class")
    others = both.join(classes.select("class", "copies"), "class").groupBy(F.col("a").alias("class")).agg(F.sum("copies").alias("others"))
    groups = connected_components(pairs.toDF("src", "dst")).toDF("class", "component").checkpoint()
    crowded = _crowded_links(classes.join(groups, "class"), least)
    others = others.unionByName(crowded).groupBy("class").agg(F.max("others").alias("others"))
    known = (
        classes.join(others, "class", "left")
        .join(groups, "class", "left")
        .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "class").alias("component_id"))
    )
    known = stored(known, "known")  # so that Spark can split the rows of a very common vector
    linked = rows.join(known, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return embeddings.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_vector_groups_at(spark: SparkSession, root: str) -> DataFrame:
    return near_vector_groups(read_table(spark, root, "embeddings"))
