"""Workers without this package, clashing column names, long texts, side parts of pages."""

import os
import subprocess
import sys
import time
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

from decisio.llm import decontamination, exact_dedup, main_text, near_duplicates, personal_data, pieces, repeats, toxicity
from decisio.llm.common import row_key
from decisio.llm.text_bytes import SpanHash
from decisio.session import checkpoint_dir

LONG = "This is a long sentence, with commas, and it goes on for a while. " * 6
SIDES = """user-comments comment-body commentlist ad-container ad-wrapper sidebar-left nav-wrapper footer-inner newsletter-signup
    gdpr-notice related-articles comment-list site-footer""".split()

WORKERS = """
import sys
sys.path.insert(0, {root!r})
from decisio.session import build_session
spark = build_session("local[2]", "workers", 2)
docs = spark.range(6).selectExpr("id AS doc_id", "repeat(concat('some words ', id % 2, ' and more '), 40) AS text")
def has_package(rows):
    import importlib.util
    for row in rows:
        yield row.assign(id=int(importlib.util.find_spec("decisio") is not None))
assert not any(r.id for r in spark.range(2).mapInPandas(has_package, "id long").collect())
from decisio.llm import alignment, near_duplicates, periodic_runs, pieces, repeats
assert repeats.remove_repeats(docs).count() == 6
assert near_duplicates.near_duplicate_groups(docs).count() == 6
assert pieces.encode(docs, pieces.default_model()).count() == 6
assert periodic_runs.collapse_runs(docs).count() == 6
print("all ran")
"""


def test_workers_need_no_copy_of_the_package(tmp_path):
    script = WORKERS.format(root=str(Path(__file__).parents[2]))
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and not (Path(p) / "decisio").exists()]
    env = os.environ | {"PYTHONPATH": os.pathsep.join(paths)}  # workers inherit it
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600, check=False)
    assert "all ran" in done.stdout, done.stderr[-3000:]


def test_filters_take_documents_with_any_columns(spark):
    text = "the passage that a benchmark holds and that a document repeats word for word"
    rows = [(1, text, 1, 1, 1, 1), (2, "quite another text " * 9, 1, 1, 1, 1), (3, "quite another text " * 9, 1, 1, 1, 1), (None, None, 1, 1, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hit int, gone int, row int, item_id int")
    items = spark.createDataFrame([(7, text), (8, "another")], "item_id long, text string")
    for kept, want in [
        (decontamination.drop_contaminated(docs, items, fewest_words=2), {2, 3, None}),
        (decontamination.drop_contaminated(docs, items), {None}),
        (near_duplicates.drop_near_duplicates(docs), {1, 2, None}),
        (exact_dedup.drop_copies(docs), {1, 2, None}),
    ]:
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == want


def test_long_repeated_passages_are_cut_from_their_length_on(spark):
    rows = [(length * 10 + copy, f"{copy} before " + "".join(chr(97 + (k * k + length) % 26) for k in range(length)) + f" {copy} after")
            for length in (390, 396, 410, 2000) for copy in (1, 2)]
    rows += [(1, LONG * 900), (2, "x " + LONG * 900)]  # 360 KB each
    removed = {r.doc_id: r.n_removed for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for length in (410, 2000):
        assert removed[length * 10 + 1] == removed[length * 10 + 2] >= length
    assert removed[3901] == removed[3902] == 0
    assert min(removed[1], removed[2]) >= len(LONG * 900) - 1


def test_what_is_left_of_a_text_is_returned(spark, tmp_path):
    passage = "".join(chr(97 + k * k % 26) for k in range(410))
    # The two last letters begin with the same byte, so each is cut in two.
    rows = [(1, f"one{passage}\u00e9"), (2, f"two{passage}\u00e3"), (3, "whole"), (4, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r.doc_id: r.text for r in repeats.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert texts == {1: "one\ufffd", 2: "two\ufffd", 3: "whole", 4: ""}


@pytest.mark.parametrize("name", SIDES)
def test_side_parts_stay_out_in_and_around_an_article(name):
    side = f"<div class='{name}'><p>{'I liked this a lot, thank you. It was great, really. ' * 4}</p></div>"
    body = f"<h1>Title</h1><p>{LONG}</p>"
    for page in (f"<article>{body}</article>{side}", f"<article>{body}{side}</article>", f"<div>{body}{side}</div>"):
        assert main_text.main_text(f"<body>{page}</body>") == f"Title\n\n{LONG.strip()}"


def test_unclosed_elements_take_linear_time():
    def seconds(count: int) -> float:
        start = time.process_time()
        assert main_text.main_text("".join(f"<div>word {i}, and" for i in range(count))).count("\n\n") == count - 1
        return time.process_time() - start

    seconds(1000)
    assert seconds(32_000) < 40 * max(seconds(2000), 0.01)


def test_card_numbers_carry_a_check_digit():
    assert personal_data.may_be(2, "4111 1111 1111 1111") and not personal_data.may_be(2, "4111 1111 1111 1112")
    assert personal_data.may_be(3, "4111 1111 1111 1112")


def test_tables_without_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert exact_dedup.mark_copies(none).count() == personal_data.find_personal_data(none).count() == 0
    assert pieces.encode(none, pieces.default_model()).count() == toxicity.drop_toxic(none, labels).count() == 0
    assert decontamination.drop_contaminated(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_only_tables_that_a_result_reads_stay(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    docs = spark.createDataFrame([(i, LONG * (1 + i // 3) + str(i)) for i in range(8)], "doc_id long, text string")
    items = spark.createDataFrame([(1, LONG)], "item_id long, text string")
    for run in (lambda: repeats.repeated_spans(docs), lambda: near_duplicates.near_duplicate_groups(docs),
                lambda: decontamination.overlaps(docs, items)):
        before = set(folder.iterdir())
        result = run()
        left = set(folder.iterdir()) - before
        assert len(left) == 1 and result.count() > 0
        assert all(left.copy().pop().name in file for file in result.inputFiles())


def test_row_keys_tell_ids_and_texts_apart(spark):
    rows = [(None, "5"), (5, None), (5, "5"), (55, None), (None, "55"), (None, None)]
    docs = spark.createDataFrame([*rows, *rows, (5, "")], "doc_id long, text string")
    assert docs.select(row_key().alias("row")).distinct().count() == len(rows)
    assert {len(r.row) for r in docs.select(row_key().alias("row")).collect()} == {16}


def test_equal_sets_share_a_hash():
    sets = [np.arange(k, k + 5, dtype=np.uint64) for k in (0, 1, 0)] + [np.zeros(0, np.uint64)]
    one, other, again, none = near_duplicates.set_hashes(sets).to_pylist()
    assert one == again and len({one, other, none}) == 3 and 2**64 < max(one, other) < 2**126


def test_hashing_blocks_of_many_sizes_keeps_little_memory():
    hashes = SpanHash(seed=77)
    tracemalloc.start()
    try:
        for size in range(200_000, 260_000, 5_000):
            hashes.sums(np.zeros(size, np.uint8))
        assert tracemalloc.get_traced_memory()[0] < 20_000_000
    finally:
        tracemalloc.stop()
