"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Shingles are hashed and XORed into parity sketches. Two sketches differ in at
most as many places as their sets differ in shingles, which gives both filters:

* Pigeonhole. Sets in one size band that are similar enough differ in at most
  ``d`` shingles, so of ``k`` parity blocks at least ``k - d`` agree. Documents
  meet on these blocks. Each set leaves out its ``k - d - 1`` emptiest ones,
  which unrelated texts share too; one that agrees is always left, so no
  similar pair is missed.
* Hamming distance. A pair whose 1024-bit sketches differ in more places than
  the similarity allows is dropped before its texts are looked at.

What remains is verified on the full shingle sets. Equal sets are merged
first, and a block shared by many sets links them to one of them rather than
to each other, so large groups of copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decisio.llm.common import Kept, SideTables, read_table, row_key, without_rows
from decisio.llm.components import components
from decisio.llm.text_bytes import SpanHash, blocks, mix

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
WORD_HASH = SpanHash(seed=11)
SKETCH_BITS = 1024
BAND_GROWTH = 1.5  # sizes of one band lie within this factor


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text with fewer than ``width`` words is one shingle; one without words
    has none.
    """
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True  # a text's first byte starts a word even if the text before ends in one
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    words = WORD_HASH.spans(WORD_HASH.sums(data), start, end)
    edges = np.searchsorted(start, bounds)
    whole = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        whole = mix(whole + words[k : k + len(whole)])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a >= width:
            yield np.unique(whole[a : b - width + 1])
        else:
            short = np.zeros(min(b - a, 1), np.uint64)
            for k in range(a, b):
                short = mix(short + words[k])
            yield mix(short + np.uint64(b - a))


@Kept
def band_edges(top: int) -> list[int]:
    edges = [1]
    while edges[-1] <= top:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return edges


@partial(Kept, most=4096)
def block_edges(count: int) -> np.ndarray:
    """The hash ranges of ``count`` equal blocks."""
    return np.array([(k << 64) // count for k in range(1, count)], np.uint64)


def most_apart(a: int, b: int, percent: int) -> int:
    """In how many shingles two similar sets of these sizes can differ."""
    return (a + b) * (100 - percent) // (100 + percent)


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the fullest parity blocks in each size band where a similar set may lie.

    A band serves the pairs whose larger set lies in it. A set of size ``n`` joins
    its own band and every band up to the largest size similar to it. Blocks are
    ordered by their number of shingles, then by content. Both sets of a similar
    pair order the blocks that agree alike, so the last of these is kept by both.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.uint64)
    partner = 100 * n // percent
    edges = band_edges(1 << max(20, (2 * partner).bit_length()))
    parity = np.zeros(n + 1, np.uint64)
    np.bitwise_xor.accumulate(shingles, out=parity[1:])
    keys = []
    for band in range(int(np.searchsorted(edges, n, "right")), int(np.searchsorted(edges, partner, "right")) + 1):
        largest = edges[band] - 1
        count = most_apart(largest, largest, percent) * 5 // 4 + 1
        cuts = np.concatenate(([0], np.searchsorted(shingles, block_edges(count)), [n]))
        places = mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 40))
        content = mix((parity[cuts[1:]] ^ parity[cuts[:-1]]) + places)
        order = (np.minimum(np.diff(cuts), 255).astype(np.uint64) << np.uint64(56)) | (content >> np.uint64(8))
        left_out = count - 1 - most_apart(n, min(largest, partner), percent)
        keys.append(np.partition(order, left_out)[left_out:])
    return np.concatenate(keys)


def wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch of at least two bits per shingle, a power of two in all."""
    bits = max(64, 1 << (2 * len(shingles)).bit_length())
    parity = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.uint64)


def set_hashes(sets: list[np.ndarray]) -> pa.Array:
    """A hash of 126 bits for each set of shingles, as a decimal: equal sets share it."""
    def half(salt: int) -> np.ndarray:
        return mix(np.array([mix(s + np.uint64(salt)).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64))

    both = np.column_stack([half(0), half(1) >> np.uint64(2)])
    return pa.Array.from_buffers(pa.decimal128(38, 0), len(sets), [None, pa.py_buffer(both)])


def longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def long_lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), longs(np.concatenate(parts)))


def sketched(batches: Iterator[pa.RecordBatch], width: int, percent: int, what: str) -> Iterator[pa.RecordBatch]:
    """For each text its id columns and, by ``what``, its sketch, its block keys or its shingles.

    Block keys come once for each set that a task meets.
    """
    seen = set()
    for batch in batches:
        ids = batch.select([name for name in batch.schema.names if name != "text"])
        for rows, data, bounds in blocks(batch.column("text")):
            sets = list(shingle_sets(data, bounds, width))
            set_ids = set_hashes(sets)
            columns = {name: ids.column(name)[rows] for name in ids.schema.names} | {"set_id": set_ids}
            if what == "sketch":
                sketch = np.stack([np.packbits((np.bincount((s & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1)
                                               .astype(np.uint8)) for s in sets]).view(np.int64)
                columns["size"] = pa.array([len(s) for s in sets], pa.int64())
                columns |= {f"s{i}": pa.array(sketch[:, i].copy()) for i in range(SKETCH_BITS // 64)}
            elif what == "keys":
                new = [total not in seen and not seen.add(total) for total in set_ids.to_pylist()]
                columns["keys"] = long_lists([block_keys(s if is_new else s[:0], percent) for s, is_new in zip(sets, new, strict=True)])
            else:
                columns["shingles"] = long_lists(sets)
                columns["wide"] = long_lists([wide_sketch(s) for s in sets])
            yield pa.RecordBatch.from_pydict(columns)


SET_ID = "set_id decimal(38,0)"
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]


def may_be_similar(percent: int) -> Column:
    """False where the sizes or the sketches of ``of_a`` and ``of_b`` rule the similarity out."""
    apart = sum((F.bit_count(F.col(f"of_a.{s}").bitwiseXOR(F.col(f"of_b.{s}"))) for s in SKETCH), F.lit(0))
    a, b = F.col("of_a.size"), F.col("of_b.size")
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (apart * (100 + percent) <= (a + b) * (100 - percent))


def similar_pairs(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (set ids ``a, b``) whose full sets are similar enough.

    Sketches as wide as the sets decide first, so that few full sets travel for
    pairs that are not.
    """
    def with_both(pairs: DataFrame, column: str) -> DataFrame:
        for name in ("a", "b"):
            pairs = pairs.join(shingles.select(F.col("set_id").alias(name), F.col(column).alias(f"of_{name}"), F.size("shingles").alias(f"size_{name}")), name)
        return pairs

    def folded(sketch: Column, other: Column) -> Column:
        """The sketch at the width of the other: a parity sketch of half the width is the XOR of its halves."""
        width = F.size(other)
        halves = F.zip_with(F.slice(sketch, 1, width), F.slice(sketch, width + 1, width), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > width, halves).otherwise(sketch)

    a, b = F.col("of_a"), F.col("of_b")
    places = F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(places, F.lit(0), lambda total, some: total + some)
    near = with_both(pairs, "wide").where(apart * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
    shared = F.size(F.array_intersect(a, b))
    return with_both(near.select("a", "b"), "shingles").where(
        shared * 100 >= (F.size(a) + F.size(b) - shared) * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, row, n_shingles, component_id`` for every document.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest doc_id
    reachable by links. NULL and empty texts have no shingles and link with
    nothing. A NULL doc_id takes part, and the component of rows without any id
    is NULL.
    """
    side = SideTables(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", row_key().alias("row"), "text")
    sketches = side.keep(texts.mapInArrow(partial(sketched, width=width, percent=percent, what="sketch"),
                                          f"doc_id long, row binary, {SET_ID}, size long, {' long, '.join(SKETCH)} long"))
    keys = docs.select("text").mapInArrow(
        partial(sketched, width=width, percent=percent, what="keys"), f"{SET_ID}, keys array<long>"
    ).select("set_id", F.explode("keys").alias("key"))
    sets = side.keep(sketches.where("size > 0").groupBy("set_id").agg(
        F.min("row").alias("row"), *(F.first(c).alias(c) for c in sketches.columns[3:])))

    same_key = Window.partitionBy("key")
    shared = keys.select("key", "set_id", F.min("set_id").over(same_key).alias("low"), F.max("set_id").over(same_key).alias("high"))
    met = side.keep(shared.where("low < high").select("key", "set_id").distinct())
    sketched_sets = sets.select("set_id", F.struct("size", *SKETCH).alias("of"))
    # The shingles of every set that shares a block, made again from one document that has them.
    wanted = met.select("set_id").distinct().join(sets, "set_id").select("row")
    shingles = side.keep(texts.select("row", "text").join(wanted.hint("merge"), "row").select("text").mapInArrow(
        partial(sketched, width=width, percent=percent, what="shingles"), f"{SET_ID}, shingles array<long>, wide array<long>"
    ).dropDuplicates(["set_id"]))

    # First every set against the best connected one that it shares a block with: most groups are whole after that.
    # What is known of each block is written before it is joined, so that Spark can split a block of very many sets.
    crowd = side.keep(met.groupBy("key").agg(F.count(F.lit(1)).alias("crowd")))
    reach = met.join(crowd, "key").groupBy("set_id").agg(F.sum("crowd").alias("reach"))
    ranked = side.keep(met.join(reach, "set_id"))
    hubs = side.keep(ranked.groupBy("key").agg(F.max(F.struct("reach", "set_id")).alias("hub")))
    stars = ranked.join(hubs, "key").groupBy(F.col("set_id").alias("a")).agg(F.max("hub").alias("hub"))
    stars = stars.select("a", F.col("hub.set_id").alias("b")).where("a <> b")
    for name in ("a", "b"):
        stars = stars.join(sketched_sets.select(F.col("set_id").alias(name), F.col("of").alias(f"of_{name}")), name)
    links = side.keep(similar_pairs(stars.where(may_be_similar(percent)).select("a", "b"), shingles, percent))

    # Then the pairs that share a block and are not yet connected, as far as their sketches allow.
    roots = side.keep(components(links, side))
    rooted = met.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "key", "set_id", F.coalesce("root", "set_id").alias("root"))
    split = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = rooted.join(split.select("key"), "key").join(sketched_sets, "set_id")
    a, b = (apart.select("key", *(F.col(c).alias(f"{c}_{name}") for c in ("set_id", "root", "of"))) for name in ("a", "b"))
    rest = a.join(b, (a.key == b.key) & (F.col("set_id_a") < F.col("set_id_b")) & (F.col("root_a") != F.col("root_b"))
                  & may_be_similar(percent))
    rest = rest.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()
    links = side.keep(links.union(similar_pairs(rest, shingles, percent)))
    roots = components(links, side)

    grouped = sketches.join(roots, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "row", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("root", "set_id")).alias("group"))
    # Written first, so that the join below can split a group that holds much of the corpus.
    smallest = side.keep(grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest")))
    return side.keep_last(grouped.join(smallest, "group", "left").select(
        "doc_id", "row", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stand for their group: those whose doc_id is the smallest in it."""
    gone = near_duplicate_groups(docs, width, percent).where("doc_id IS NULL AND component_id IS NOT NULL OR doc_id <> component_id")
    return without_rows(docs, gone)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity 0.9."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"), width=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")
