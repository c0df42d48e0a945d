"""Periodic runs against a search over all periods."""

import random
import re

import numpy as np
import pytest

from decisio.llm.periodic_runs import collapse_runs, find_runs, run_report


def all_runs(words: list, shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at >= max(period, shortest - period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_equal_a_search_over_all_periods(shortest):
    luck = random.Random(shortest)
    for _ in range(1500):
        words = [luck.randrange(luck.choice([1, 2, 2, 3, 4])) for _ in range(luck.randrange(90))]
        for _ in range(luck.randrange(3)):
            if len(words) > 4:
                start, period = luck.randrange(len(words)), luck.randrange(1, len(words) // 2)
                for i in range(start + period, luck.randrange(start, len(words))):
                    words[i] = words[i - period]
        assert [tuple(r) for r in find_runs(np.array(words, np.int64), shortest).tolist()] == all_runs(words, shortest), words


def test_documents_are_cut_to_one_period(spark):
    texts = [
        "start " + "again and " * 8 + "end", "\t so\x0bso \n" * 9, "", None, "one", "a b c d e f g h i j k l m", "the end the end",
        "ab " * 40 + "x " + "ab " * 40, " ".join(str(i % 100) for i in range(30_000)), "over and over and " * 7]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts) + 1
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words, 12) if len(words) < 1000 else [(0, 30_000, 100)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), runs)
        assert got[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
    report = {r.doc_id: r for r in run_report(docs).collect()}
    assert (report[0].n_runs, report[0].start, report[0].length, report[0].period, report[0].exponent_milli) == (1, 1, 16, 2, 8000)
    assert report[3].n_runs == 0 and report[3].start is None and report[3].runs_sha256 == report[3].collapsed_sha256
    assert collapse_runs(docs.where("false")).count() == 0
