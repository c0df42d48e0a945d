"""Shards: equal texts together, sizes near equal, slots without gaps."""

import collections
import zlib

import pytest

from decisio.llm import sharding


def test_longest_first_is_the_greedy_rule():
    sizes = [7, 3, 9, 9, 1, 4, 4, 2]
    loads, want = [0] * 3, [None] * len(sizes)
    for part in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        want[part] = loads.index(min(loads))
        loads[want[part]] += sizes[part]
    assert sharding.longest_first(sizes, 3) == want


@pytest.mark.parametrize("at_once", [100_000, 40])
def test_documents_share_out_evenly(spark, monkeypatch, at_once):
    monkeypatch.setattr(sharding, "ROWS_NUMBERED_AT_ONCE", at_once)
    rows = [(i, "word " * (i % 50 + 1) + str(i), 0) for i in range(900)]
    rows += [(1000 + i, "the same text " * 9, 0) for i in range(60)] + [(2000, None, 0), (2001, "", 0), (None, "no id", 0), (7, "twice", 0), (7, "twice", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(4)
    placed = sharding.shard_documents(docs, 8).collect()
    assert collections.Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == collections.Counter(
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    loads, slots, homes = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in placed:
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(loads) == 8 and max(loads.values()) - min(loads.values()) < 0.01 * sum(loads.values()) / 8
    assert sorted(map(str, placed)) == sorted(map(str, sharding.shard_documents(docs.repartition(2), 8).collect()))


def test_a_text_that_fills_more_than_a_shard_stays_whole(spark):
    docs = spark.createDataFrame([(i, "copied" if i % 3 else f"text {i}") for i in range(600)], "doc_id long, text string")
    placed = sharding.shard_documents(docs, 4).collect()
    copies = {r.shard for r in placed if r.doc_id % 3}
    others = collections.Counter(r.shard for r in placed if r.shard not in copies)
    assert len(copies) == 1 and len(others) == 3 and max(others.values()) - min(others.values()) <= 2


def test_no_documents_no_shards(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0
