"""Near-duplicate documents by weighted MinHash over bags of word shingles.

Two documents are alike when the weighted Jaccard similarity of their
five-word shingles, each counted as often as it occurs, is at least 0.8.
Signatures come from BagMinHash: every shingle runs Poisson processes over a
hierarchy of count intervals (0-1, 1-2, 2-4, 4-8, ...); an event belongs to
one signature place and one count, and counts below the document's own keep
it. Each place holds its earliest event, so two signatures agree in a place
with a probability equal to the weighted Jaccard similarity. A document stops
as soon as its processes have passed the latest event it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from evfleet.llm.stored import stored
from evfleet.llm.words import mix, slices, word_hashes
from evfleet.operators.graph import connected_components
from evfleet.sources.tables import read_table

#: Words in a shingle, and the least similarity of near duplicates.
WORDS, SIMILAR = 5, 0.8
#: Bands of signature places; at the least similarity two documents share
#: no band with a probability below 0.0003.
BANDS, ROWS = 28, 6
PLACES = BANDS * ROWS
#: Share of signature places (as single bytes) that must agree before texts
#: are compared: four standard errors below the least similarity.
AGREE = 0.68
#: Members from which a bucket counts as large, and the members of a large one,
#: and bytes of their texts, that one task compares with as many others.
CROWD, CHUNK, CHUNK_BYTES = 24, 1024, 4 << 20

_GOLD = np.uint64(0x9E3779B97F4A7C15)
#: Odd factors that make a shingle's hash depend on the order of its words.
_FACTORS = [_GOLD ** np.uint64(k) for k in range(1, WORDS + 1)]


def shingle_bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, shingle hash and count of every distinct shingle, in any order.

    A text with fewer words than a shingle has one shingle of all its words;
    one without words has none.
    """
    words, lengths = word_hashes(texts)
    ends = np.cumsum(lengths)
    sizes = np.where(lengths >= WORDS, lengths - WORDS + 1, np.minimum(lengths, 1))
    document = np.repeat(np.arange(len(lengths)), sizes)
    first = np.arange(sizes.sum()) + np.repeat((ends - lengths) - (np.cumsum(sizes) - sizes), sizes)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    shingle = np.zeros(len(first), np.uint64)
    missing = np.repeat(np.maximum(WORDS - lengths, 0), sizes)
    for k, factor in enumerate(_FACTORS):
        shingle += np.where(missing < WORDS - k, padded[first + k], np.uint64(0)) * factor
    return _counted(document, mix(shingle), np.ones(len(shingle), np.int64))


def _counted(document: np.ndarray, element: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum the counts of equal (document, element)."""
    key = mix(element + document.astype(np.uint64) * _GOLD)
    order = np.argsort(key)
    starts = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    total = np.add.reduceat(count[order], starts) if len(starts) else count
    return document[order[starts]], element[order[starts]], total


def signatures(document: np.ndarray, element: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash signatures (n x PLACES) of ``n`` documents' counted elements."""
    earliest = np.full((n, PLACES), np.inf)
    flat = earliest.reshape(-1)
    # One process for each element and count interval that the count reaches into.
    intervals = 1 + np.ceil(np.log2(count)).astype(np.int64)
    owner = np.repeat(np.arange(len(element)), intervals)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(intervals) - intervals, intervals)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)[:, None]
    place, weight = document[owner][:, None], count[owner].astype(float)[:, None]
    state = mix(element[owner] + level.astype(np.uint64) * _GOLD)[:, None]
    time = np.zeros((len(owner), 1))
    while len(state):
        # The fewer processes are left, the more events of each are drawn at once.
        steps = np.arange(1, 1 + np.clip((1 << 16) // len(state), 1, 256), dtype=np.uint64)
        draw = mix(state + steps * _GOLD)
        width = np.maximum(low, 1.0)
        gap = -np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
        times = np.cumsum(np.hstack([time, gap]), axis=1)[:, 1:]
        draw = mix(draw)
        slot = ((draw >> np.uint64(32)) * np.uint64(PLACES) >> np.uint64(32)).astype(np.int64)
        counts = low + width * ((draw & np.uint64(0xFFFFFFFF)).astype(float) * 2.0**-32) < weight
        np.minimum.at(flat, (place * PLACES + slot)[counts], times[counts])
        state, time = state + steps[-1:] * _GOLD, times[:, -1:]
        going = time[:, 0] < earliest.max(axis=1)[place[:, 0]]
        state, time, place, low, weight = (x[going] for x in (state, time, place, low, weight))
    return earliest


_SKETCH = "doc_id long, bag string, bands array<long>, sketch binary"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            document, shingle, count = shingle_bags(part.column("text"))
            found = signatures(document, shingle, count, part.num_rows).view(np.uint64)
            band = np.zeros((part.num_rows, BANDS), np.uint64)
            for k in range(ROWS):
                band = mix(band * _GOLD + found[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
            # Sums of mixed elements name the whole bag, whatever its order.
            bags = []
            for salt in (1, 2):
                total = np.zeros(part.num_rows, np.uint64)
                np.add.at(total, document, mix(shingle + np.uint64(salt)) * mix(count.astype(np.uint64) + np.uint64(salt)))
                bags.append(total)
            some = np.zeros(part.num_rows, bool)
            some[document] = True
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([f"{a:016x}{b:016x}" for a, b in zip(*bags)]),
                    pa.array([row if ok else [] for row, ok in zip(band.view(np.int64), some)], pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in mix(found).astype(np.uint8)], pa.binary()),
                ],
                names=["doc_id", "bag", "bands", "sketch"],
            )


@F.arrow_udf(DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of equal bytes of two sketches."""
    left = np.frombuffer(b"".join(a.to_pylist()), np.uint8).reshape(-1, PLACES)
    right = np.frombuffer(b"".join(b.to_pylist()), np.uint8).reshape(-1, PLACES)
    return pa.array((left == right).mean(axis=1))


@F.arrow_udf(DoubleType())
def bag_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Exact weighted Jaccard similarity of the shingle bags of two texts (0 if one has none)."""
    left, right = shingle_bags(a), shingle_bags(b)
    sizes = sum(np.bincount(pair, count, len(a)) for pair, _, count in (left, right))
    # Summed over shingles, min(x, y) is (x + y - |x - y|) / 2 and max(x, y) is (x + y + |x - y|) / 2.
    pair, _, surplus = _counted(*(np.concatenate([x, y]) for x, y in zip(left[:2], right[:2])), np.concatenate([left[2], -right[2]]))
    apart = np.bincount(pair, np.abs(surplus), len(a))
    return pa.array((sizes - apart) / np.maximum(sizes + apart, 1))


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of every document: doc_id, group_id (its smallest doc_id), copy_of.

    Documents with equal bags of shingles are copies; ``copy_of`` is the
    smallest doc_id of a document's copies, and only that one is compared
    further. Copies that share a band form a bucket. Each is compared with
    the bucket's head, the one that shares the most buckets with others: among
    many edited copies, that is their original. Whoever is then outside the
    bucket's largest group is compared with every member outside its own. So no linked
    pair of a bucket is missed, and a large group of true near duplicates
    costs a few comparisons for each member. Pairs count as links when the
    exact similarity of the whole texts is at least 0.8; groups are the
    connected components. Tables of groups are written before they are joined,
    so that Spark can split the rows of a very large group among tasks. Documents without any word (null, empty or white
    space) are each a group of their own.
    """
    texts = documents.select("doc_id", "text")
    sketches = stored(texts.mapInArrow(_sketches, _SKETCH), "sketches")
    worded = sketches.filter(F.size("bands") > 0)
    copies = worded.groupBy("bag").agg(F.min("doc_id").alias("copy_of"), F.min_by("bands", "doc_id").alias("bands")).checkpoint()
    banded = copies.select("copy_of", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.count("*").alias("size")).filter("size > 1").checkpoint()
    shared = banded.join(buckets, ["band", "value"]).withColumnRenamed("copy_of", "member").checkpoint()
    company = shared.groupBy("member").agg(F.sum("size").alias("company"))
    order = F.struct("company", -F.col("member"))
    heads = shared.join(company, "member").groupBy("band", "value").agg(F.max_by("member", order).alias("head")).checkpoint()
    members = shared.drop("size").join(heads, ["band", "value"]).checkpoint()

    involved = members.select(F.col("member").alias("doc_id")).distinct()
    features = texts.join(involved, "doc_id").join(sketches.select("doc_id", "sketch"), "doc_id")
    features = stored(features.withColumn("bytes", F.octet_length("text")), "features")
    links = _links(_pairs(members.filter("head != member"), "head", "member"), features)
    groups = connected_components(links.toDF("src", "dst")).toDF("member", "group").checkpoint()
    grouped = members.join(groups, "member", "left").select(
        "band", "value", "member", F.coalesce("group", "member").alias("group")
    ).checkpoint()
    sizes = grouped.groupBy("band", "value", "group").count().groupBy("band", "value")
    largest = sizes.agg(F.max(F.struct("count", "group"))["group"].alias("main"), F.count("*").alias("_groups"), F.sum("count").alias("_members"))
    # In a bucket of two, the head has met the other one already.
    largest = largest.filter("_groups > 1 AND _members > 2").select("band", "value", "main", "_members").checkpoint()
    open_members = grouped.join(largest, ["band", "value"])
    small = F.col("_members") <= CROWD
    strays = open_members.filter(small & (F.col("group") != F.col("main")))
    strays = strays.select("band", "value", F.col("member").alias("stray"), F.col("group").alias("stray_group")).checkpoint()
    apart = grouped.join(strays, ["band", "value"]).filter("group != stray_group")
    more = _links(_pairs(apart, "member", "stray"), features)
    crowded = _crowded_links(open_members.filter(~small), features)
    between = more.unionByName(crowded)
    for side in ("a", "b"):
        own = groups.select(F.col("member").alias(side), "group")
        between = between.join(own, side, "left").withColumn(side, F.coalesce("group", side)).drop("group")
    joined = connected_components(between.toDF("src", "dst")).toDF("group", "joined")
    nodes = groups.unionByName(joined.select(F.col("group").alias("member"), "group")).distinct()
    groups = nodes.join(joined, "group", "left").select("member", F.coalesce("joined", "group").alias("group"))

    classes = worded.select("bag", "doc_id").join(copies.select("bag", "copy_of"), "bag").drop("bag")
    placed = classes.join(groups.toDF("copy_of", "group_id"), "copy_of", "left").select(
        "doc_id", F.coalesce("group_id", "copy_of").alias("group_id"), "copy_of"
    )
    alone = sketches.filter(F.size("bands") == 0).select("doc_id", F.col("doc_id").alias("group_id"), F.col("doc_id").alias("copy_of"))
    return placed.unionByName(alone)


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _crowded_links(members: DataFrame, features: DataFrame) -> DataFrame:
    """Links between different groups within large buckets, enough to join all that are linked.

    Many texts may share a long passage without being near duplicates. Whoever
    is outside a bucket's largest group meets all others, chunk by chunk, and
    whole texts are compared where they lie: only links leave a task.
    """
    stray = F.col("group") != F.col("main")
    members = members.join(features.select(F.col("doc_id").alias("member"), "bytes"), "member").checkpoint()

    def chunks(whom: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(whom) / CHUNK, F.sum(F.when(whom, F.col("bytes"))) / CHUNK_BYTES)).cast("int")

    parts = members.groupBy("band", "value").agg(chunks(stray).alias("_strays"), chunks(F.lit(True)).alias("_all")).checkpoint()
    parted = members.join(parts, ["band", "value"])

    def dealt(own: str, other: str, is_stray: bool) -> DataFrame:
        """Each row goes to one chunk of its own side and meets every chunk of the other."""
        return (parted.filter(stray) if is_stray else parted).select(
            "band", "value", "member", "group", stray.alias("_stray"), F.lit(is_stray).alias("_asks"),
            F.pmod(F.xxhash64("member"), own).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
        )

    both = dealt("_strays", "_all", True).unionByName(dealt("_all", "_strays", False))
    told = both.join(features.select(F.col("doc_id").alias("member"), "sketch", "text"), "member")
    return told.groupBy("band", "value", "_strays", "_all").applyInArrow(_linked_groups, "a long, b long").distinct()


def _linked_groups(rows: pa.Table) -> pa.Table:
    """Links that join the groups of the rows that ask to those of the others; one for each two groups."""
    ids, asks, stray = (rows.column(name).to_numpy() for name in ("member", "_asks", "_stray"))
    asking, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, PLACES)
    agree = np.zeros((len(asking), len(others)), np.uint8)
    for one, other in zip(np.ascontiguousarray(sketch[asking].T), np.ascontiguousarray(sketch[others].T)):
        agree += one[:, None] == other
    # Two strays meet twice, and are compared once.
    near = (agree >= AGREE * PLACES) & (~stray[others] | (ids[asking][:, None] < ids[others]))

    document, shingle, count = shingle_bags(rows.column("text"))
    order = np.argsort(document, kind="stable")
    document, count = document[order], count[order]
    shingle = np.unique(shingle[order], return_inverse=True)[1]
    bounds = np.searchsorted(document, np.arange(len(ids) + 1))
    total = np.bincount(document, count, len(ids))
    held = np.zeros(len(shingle), np.int64)
    group = np.unique(rows.column("group").to_numpy(), return_inverse=True)[1]
    links = []
    for one, likely in zip(asking, near):
        met = others[likely & (group[others] != group[one])]
        if not len(met):
            continue
        own = slice(bounds[one], bounds[one + 1])
        held[shingle[own]] = count[own]
        sizes = bounds[met + 1] - bounds[met]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(bounds[met] - starts, sizes)
        common = np.add.reduceat(np.minimum(held[shingle[at]], count[at]), starts)
        held[shingle[own]] = 0
        met = met[common / (total[one] + total[met] - common) >= SIMILAR]
        joined, first = np.unique(group[met], return_index=True)
        links += [(ids[one], ids[other]) for other in met[first]]
        group[np.isin(group, joined)] = group[one]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _links(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""

    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(features.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return pairs

    likely = with_both(pairs, "sketch").filter(agreement("sketch_a", "sketch_b") >= AGREE)
    compared = with_both(likely.select("a", "b"), "text")
    return compared.filter(bag_similarity("text_a", "text_b") >= SIMILAR).select("a", "b").checkpoint()


def near_duplicate_groups_at(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicate_groups(read_table(spark, root, "documents"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """Drop near duplicates: only the smallest doc_id of each group stays."""
    groups = near_duplicate_groups(documents)
    return documents.join(groups.filter("doc_id = group_id").select("doc_id"), "doc_id", "left_semi")
