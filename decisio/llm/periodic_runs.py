"""Periodic runs: stretches of a text that repeat the same words over and over.

A run with period ``q`` holds equal words ``q`` places apart. Runs are found
with a dictionary of basic factors: for every power of two, equal stretches of
that many words share a name, made from the names of their halves. Where a
stretch of length ``L`` occurs again ``L`` to ``2L - 1`` words on, that distance
is a candidate period. Occurrences that follow each other at even distances form
a progression, and both its distance and that from any of its members to the
first occurrence after its end are candidates. Each candidate is extended as far
as the words allow; runs found at several places or with a multiple of their
period are kept once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decisio.llm.common import text_of
from decisio.llm.text_bytes import blocks

SHORTEST = 12
FIRST_LOOK = 16  # words by which all candidates are extended together before the long ones go on alone
RUNS = "runs array<struct<start: long, length: long, period: long>>"


def candidates(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each power of two ``L`` the places of stretches and the distances, ``L`` to ``2L - 1``, at which they recur.

    ``words`` holds a number per word; words of different texts have different numbers.
    """
    names, length = words.astype(np.int64), 1
    at = np.arange(len(words))
    while len(at):
        order = np.argsort(names[at], kind="stable")
        place, name = at[order], names[at[order]]
        new = np.concatenate(([True], name[1:] != name[:-1]))
        gap = np.where(new[1:], 0, np.diff(place))  # to the next occurrence; 0 where there is none
        if not gap.any():
            return
        last = np.append(np.flatnonzero(gap[1:] != gap[:-1]), len(gap) - 1)  # gaps that end a progression
        after = last[np.searchsorted(last, np.arange(len(gap)))] + 1
        goes_on = (gap > 0) & (np.append(gap, 0)[after] > 0)
        beyond = np.where(goes_on, np.append(place, 0)[after + 1] - place[:-1], 0)
        where, apart = np.concatenate((place[:-1], place[:-1])), np.concatenate((gap, beyond))
        fits = (apart >= length) & (apart < 2 * length)
        yield where[fits], apart[fits]

        # Only stretches that occur twice can be halves of longer ones that do.
        again = ~new | ~np.append(new[1:], True)
        number = np.full(len(words) + length, -1)
        number[place[again]] = np.cumsum(new)[again]
        at = np.flatnonzero((number[: len(words)] >= 0) & (number[length:] >= 0))
        names = np.full(len(words), -1)
        names[at] = number[at] * (len(words) + 1) + number[at + length]
        length *= 2


def reach(words: np.ndarray, at: int, apart: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step``, equal those ``apart`` places later."""
    total, look = 0, 64
    while True:
        if step > 0:
            end = min(at + look, len(words) - apart)
            same = words[at:end] == words[at + apart : end + apart]
        else:
            end = max(at - look, -1)
            same = (words[end + 1 : at + 1] == words[end + 1 + apart : at + 1 + apart])[::-1]
        differs = np.flatnonzero(~same)
        if len(differs):
            return total + int(differs[0])
        total += len(same)
        if len(same) < look:
            return total
        at, look = end, look * 4


def find_runs(words: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """``start, length, period`` of every run, ordered by start, then period.

    A run has at least ``shortest`` words and two periods, has no smaller
    period, and can't be extended to either side.
    """
    found: dict[tuple[int, int], int] = {}
    for place, apart in candidates(words):
        order = np.lexsort((place, apart))
        place, apart = place[order], apart[order]
        first = np.ones(len(place), bool)  # neighbours with one distance lie in one run
        first[1:] = (apart[1:] != apart[:-1]) | (place[1:] != place[:-1] + 1)
        place, apart = place[first], apart[first]
        # Most candidates end after a few words; whether they are long enough is settled for all at once.
        length = np.zeros(len(place), np.int64)
        for step in (1, -1):
            going = np.arange(len(place))
            for k in range(FIRST_LOOK):
                here = place[going] + (k if step > 0 else -1 - k)
                there = here + apart[going]
                inside = (here >= 0) & (there < len(words))
                going, here, there = going[inside], here[inside], there[inside]
                going = going[words[here] == words[there]]
                length[going] += 1
        enough = np.maximum(apart, shortest - apart)
        ends = (-1, 0, 0)  # period and stretch of the last run
        likely = length >= np.minimum(enough, FIRST_LOOK)
        for at, period in zip(place[likely].tolist(), apart[likely].tolist(), strict=True):
            if ends[0] == period and at < ends[2]:
                continue
            start = at - reach(words, at - 1, period, -1)
            stop = at + reach(words, at, period, 1)
            ends = (period, start, stop)
            if stop - start >= max(period, shortest - period):
                found.setdefault((start, stop + period), period)  # smaller periods come first
    runs = sorted((start, stop - start, period) for (start, stop), period in found.items())
    return np.array(runs, np.int64).reshape(-1, 3)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, and the bounds of each text in them."""
    lists = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty word
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    bounds = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    return words.filter(filled), before[bounds]


def collapsed(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, _, _ in blocks(batch.column("text")):
            words, bounds = split_words(batch.column("text")[rows])
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = find_runs(codes * (len(bounds) - 1) + owner, shortest)
            text = np.searchsorted(bounds, runs[:, 0], "right") - 1
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            ends = np.concatenate(([0], np.cumsum(kept)))[bounds]
            lists = pa.LargeListArray.from_arrays(pa.array(ends), words.filter(pa.array(kept)))
            each = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - bounds[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)), each),
                 pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id, n_words, runs, text`` for every document: its periodic runs, and its text with each cut to one period.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists
    ``start, length, period`` in words, ordered by start, then period. A word goes
    if some run holds it after that run's first period; the words that stay are
    joined by one space. NULL and empty texts have no words, no runs and an empty
    text. Every row is handled alone, so repeated rows get equal results.
    """
    rows = docs.select("doc_id", text_of("text").alias("text"))
    return rows.mapInArrow(partial(collapsed, shortest=shortest), f"doc_id long, n_words long, {RUNS}, text string")


def run_report(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every document with its number of runs, its longest run, and digests of all runs and of the text that stays."""
    found = collapse_runs(docs, shortest)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"), "n_words")
