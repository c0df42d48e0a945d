"""Removal of long strings that occur more than once anywhere in a corpus.

The strings are found by building a positional Burrows-Wheeler order column by
column: each round inserts one byte of every text, re-sorts the texts stably by
that byte, and updates the common length of neighbours in the order. Where it
reaches the window length, the window is repeated.

Only windows that may have a partner go there, lined up so that partners share
columns. An anchor is the smallest hash among the long grams of a window; equal
windows choose the same anchor at the same place. Consecutive windows with one
anchor form a segment. A segment whose anchor occurs once in the corpus holds
no repeat. Of segments that are equal as a whole, one takes part and stands for
all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.llm.common import SideTables, read_table, row_key, text_of
from decisio.llm.text_bytes import SpanHash, blocks

WINDOW = 400
ANCHOR = 300  # bytes of an anchor; shorter ones are shared by more texts that differ, longer ones are more numerous
GRAM_HASH, SEGMENT_HASH = SpanHash(seed=1), SpanHash(seed=2)
PAD = 0xFF  # no byte of UTF-8
ROWS_AT_ONCE = 16_384
LARGEST_GROUP = 65_536  # distinct segments with one anchor, 33 MB; larger groups are matched window by window
SEGMENTS = "row binary, start int, windows int, lead int, key long, segment long"


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """For each window of ``reach`` values the place of its smallest, the first of equal ones."""
    best, place, span = values, np.arange(len(values), dtype=np.int32), 1
    while span < reach:
        step = min(span, reach - span)
        left, right = best[:-step], best[step:]
        later = right < left
        place = np.where(later, place[step:], place[:-step])
        best = np.where(later, right, left)
        span += step
    return place


def anchored(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The segments of every text: first window, number of windows, bytes before the anchor, and two hashes."""
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text")):
            if len(data) < window:
                continue
            sums = GRAM_HASH.sums(data)
            grams = GRAM_HASH.windows(sums, anchor)
            places = smallest_in_reach(grams, window - anchor + 1)
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(places)]
            starts = np.flatnonzero(bounds[owner + 1] - np.arange(len(places)) >= window)
            if not len(starts):
                continue
            chosen = places[starts]
            first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
            count = np.diff(np.append(first, len(starts)))
            start, at = starts[first], chosen[first]
            whole = SEGMENT_HASH.spans(SEGMENT_HASH.sums(data), start, start + count + window - 1)
            yield pa.RecordBatch.from_pydict({
                "row": batch.column("row")[rows].take(pa.array(owner[start])),
                "start": pa.array((start - bounds[owner[start]]).astype(np.int32)),
                "windows": pa.array(count.astype(np.int32)),
                "lead": pa.array((at - start).astype(np.int32)),
                "key": pa.array(grams[at].view(np.int64)),
                "segment": pa.array(whole.view(np.int64)),
            })


def cut_out(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed segment, a few thousand rows at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            text = batch.column("text")[i].as_py().encode()
            parts = pa.RecordBatch.from_struct_array(batch.column("parts")[i].values)
            for at in range(0, parts.num_rows, ROWS_AT_ONCE):
                some = parts[at : at + ROWS_AT_ONCE]
                spans = zip(some.column("start").to_pylist(), some.column("windows").to_pylist(), strict=True)
                bytes_ = pa.array([text[a : a + n + window - 1] for a, n in spans], pa.binary())
                row = pa.repeat(batch.column("row")[i], some.num_rows)
                yield pa.RecordBatch.from_arrays([row, *some.columns, bytes_], ["row", *some.schema.names, "bytes"])


def repeated_windows(columns: np.ndarray, window: int) -> np.ndarray:
    """Which windows of which texts have an equal in the same columns of another text.

    ``columns`` holds a text per column and a byte position per row, padded with
    ``PAD``. Row ``s`` of the result is about windows that start at position ``s``.
    """
    length, texts = columns.shape
    found = np.zeros((length - window + 1, texts), bool)
    order = np.arange(texts)
    common = np.zeros(texts + 1, np.int32)  # of each text in the order with the one before; the last is a stop for ranges
    for at, column in enumerate(columns):
        symbols = column[order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != PAD)) + 1
        low, high = moved[same - 1] + 1, moved[same]
        longest = common[high]
        far = np.flatnonzero(low < high)
        if len(far):
            ranges = np.stack([low[far], high[far] + 1], axis=1).ravel()
            longest[far] = np.minimum.reduceat(common, ranges)[::2]
        order = order[moved]
        common[:] = 0
        common[same] = longest + 1
        if at >= window - 1:
            equal = np.flatnonzero(common[:-1] >= window)
            found[at - window + 1, order[equal]] = True
            found[at - window + 1, order[equal - 1]] = True
    return found


def matched(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Repeated stretches of segments that arrive ordered by key: ``row, start, stop`` in bytes."""
    before = window - anchor

    def search(table: pa.Table) -> pa.RecordBatch:
        get = {name: table.column(name).to_numpy() for name in ("start", "lead", "copies")}
        columns = np.full((before + window, table.num_rows), PAD, np.uint8)
        for i, (text, lead) in enumerate(zip(table.column("bytes").to_pylist(), get["lead"], strict=True)):
            columns[before - lead : before - lead + len(text), i] = np.frombuffer(text, np.uint8)
        found = repeated_windows(columns, window)
        found[:, get["copies"] > 1] = False  # known to be repeated as a whole
        edge = np.diff(np.pad(found, ((1, 1), (0, 0))).astype(np.int8), axis=0)
        text, first = np.nonzero(edge.T == 1)
        _, last = np.nonzero(edge.T == -1)
        shift = get["start"][text] + get["lead"][text] - before
        return pa.RecordBatch.from_pydict({
            "row": table.column("row").combine_chunks().take(pa.array(text)), "start": pa.array((shift + first).astype(np.int32)),
            "stop": pa.array((shift + last + window - 1).astype(np.int32))})

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= ROWS_AT_ONCE:
            table = pa.Table.from_batches(waiting)
            keys = table.column("key").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut:
                yield search(table[:cut])
            waiting = table[cut:].to_batches()
    if waiting:
        yield search(pa.Table.from_batches(waiting))


def repeated_spans(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``row, spans`` for each text that has bytes within a string of ``window`` bytes that also starts elsewhere.

    ``spans`` lists ``struct(start, stop)`` in bytes, unordered and overlapping;
    its length is bounded by that of the text.
    """
    side = SideTables(docs.sparkSession, "repeats")
    texts = docs.select(row_key().alias("row"), text_of("text").alias("text"))
    segments = side.keep(texts.mapInArrow(partial(anchored, window=window, anchor=anchor), SEGMENTS))
    # Written before the join, so that Spark can split or broadcast it however many segments share one anchor.
    often = side.keep(segments.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    shared = side.keep(segments.join(often, "key"))
    kinds = side.keep(shared.groupBy("key", "segment").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "windows", "lead")).alias("one")))
    copies = shared.join(kinds.where("copies > 1").select("key", "segment"), ["key", "segment"]).select(
        "row", "start", (F.col("start") + F.col("windows") + window - 1).alias("stop"))

    groups = side.keep(kinds.groupBy("key").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    parts = kinds.join(groups, "key").select("one.*", "key", "copies", "group_size")
    parts = parts.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "lead", "key", "copies", "group_size")).alias("parts"))
    cut = side.keep(texts.join(parts, "row").mapInArrow(
        partial(cut_out, window=window),
        "row binary, start int, windows int, lead int, key long, copies long, group_size long, bytes binary"))
    small = cut.where(F.col("group_size") <= LARGEST_GROUP).repartition("key").sortWithinPartitions("key")
    partly = small.mapInArrow(partial(matched, window=window, anchor=anchor), "row binary, start int, stop int")
    windows = cut.where(F.col("group_size") > LARGEST_GROUP).select(
        "row", "start", "copies", "bytes", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("i"))
    windows = windows.select("row", "copies", (F.col("start") + F.col("i")).alias("start"),
                             F.sha2(F.substring("bytes", F.col("i") + 1, F.lit(window)), 256).alias("content"))
    again = windows.groupBy("content").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("content")
    single = windows.where("copies = 1").join(again, "content").select("row", "start", (F.col("start") + window).alias("stop"))
    return side.keep_last(copies.union(partly).union(single).groupBy("row").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans")))


def taken_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, and how much went."""
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text")):
            out = []
            for i, spans in enumerate(batch.column("spans")[rows].to_pylist()):
                text = data[bounds[i] : bounds[i + 1]].tobytes()
                kept, runs, at, end = [], 0, 0, -1
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if start > end:
                        kept.append(text[at:start])
                        runs += 1
                    at = end = max(end, stop)
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), len(text) - len(kept), runs, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], *map(pa.array, zip(*out, strict=True))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` holds the UTF-8 bytes that lie in no string of ``window`` bytes that
    starts at two places or more, within one document or in several. Strings
    never reach across documents and are judged on the texts as given.
    ``n_spans`` counts maximal removed runs. NULL texts are empty, and texts
    shorter than a window stay whole. Repeated rows count as several documents.
    """
    spans = repeated_spans(docs, window, anchor)
    rows = docs.select("doc_id", row_key().alias("row"), text_of("text").alias("text"))
    return rows.join(spans, "row", "left").drop("row").mapInArrow(
        taken_out, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document after long repeated strings are taken out.

    ``kept_sha256`` is about the exact bytes. In ``text`` a character that was cut
    in two is replaced by U+FFFD.
    """
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
