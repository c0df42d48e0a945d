"""Corpus operators against brute force, round trips and held-out accuracy, on small rows made here."""

from __future__ import annotations

import collections
import gzip
import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from decisio.llm import (
    decontamination,
    exact_dedup,
    main_text,
    near_duplicates,
    personal_data,
    pieces,
    repeats,
    toxicity,
    url_filter,
    warc,
)
from decisio.llm.components import components

DOCS = "doc_id long, text string, row string"  # the last column clashes with a name used inside


def prose(seed: int, count: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefghij"), 5)) for _ in range(count))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 200)
    near = base.split()
    near[100] = "changed"
    return [
        (1, base, "a"), (2, base, "b"), (3, " ".join(near), "c"), (4, prose(2, 50), "d"), (5, "", "e"), (6, None, "f"),
        (7, prose(3, 20) + "\n" + base[:700], "g"), (8, "one", "h"), (8, "one", "h"), (None, prose(4, 90), None),
        (9, "a" * 1000, "i"), (10, "Über  straße " * 60, "j"), (11, "One", "k"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeats_equal_brute_force(docs, rows, empty):
    texts = [(i, (t or "").encode()) for i, t, _ in rows]
    seen = collections.Counter(t[k : k + 400] for _, t in texts for k in range(len(t) - 399))
    want = []
    for i, t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for k in range(len(t) - 399):
            if seen[t[k : k + 400]] > 1:
                gone[k + 1 : k + 401] = True
        kept = bytes(b for b, g in zip(t, gone[1:-1], strict=True) if not g)
        want.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    got = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    assert repeats.remove_repeats(empty).count() == 0


def test_large_groups_are_matched_window_by_window(docs, monkeypatch):
    want = sorted(map(str, repeats.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "LARGEST_GROUP", 1)
    assert sorted(map(str, repeats.remove_repeats(docs).collect())) == want


@pytest.mark.parametrize("digest", [F.md5, lambda text: F.substring(text, 1, 1)])
def test_copies_survive_a_weak_hash(docs, rows, digest):
    groups = collections.defaultdict(list)
    for i, t, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    for r in exact_dedup.mark_copies(docs, digest).collect():
        ids = groups[r.content]
        first = min((i for i in ids if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (first, len(ids), r.doc_id == first)
    kept = exact_dedup.drop_copies(docs, digest)
    assert kept.columns == docs.columns and kept.count() == len(groups)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, empty, width, percent):
    sets = []
    for i, t, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((i, {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for (a, (_, x)), (b, (_, y)) in itertools.combinations(enumerate(sets), 2):
            if x and 100 * len(x & y) >= percent * len(x | y):
                root[a] = root[b] = min(root[a], root[b])
    want = []
    for at, (i, s) in enumerate(sets):
        ids = [sets[k][0] for k in range(len(sets)) if root[k] == root[at] and sets[k][0] is not None]
        want.append((i, len(s), min(ids, default=None)))
    got = near_duplicates.near_duplicate_groups(docs, width, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(want)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == {k: 0 for k in range(41)} | {100: 100, 101: 100}


def test_changed_passages_are_found_and_others_kept(spark, docs):
    item = prose(9, 30)
    changed = item.split()
    changed[12] = "other"
    more = spark.createDataFrame([(20, prose(10, 40) + ", " + " ".join(changed) + ". " + prose(11, 9), "x"), (21, item[:60], "y")], DOCS)
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs.union(more), items)
    assert kept.columns == docs.columns
    assert kept.count() == docs.count() + 1 and kept.where("doc_id = 20").count() == 0


def test_partial_and_shifted_passages_are_found(spark):
    item, short = prose(30, 59).split(), prose(31, 16).split()
    around = prose(32, 40).split(), prose(33, 40).split()
    changed = [w if i % 5 != 4 else "other" for i, w in enumerate(item)]
    cases = {
        "quoted": item[10:40], "inserted": [*item[:10], "new", *item[10:20]], "left out": [*item[20:30], *item[31:41]],
        "every fifth changed": changed, "half of a short item": short[:8],
        "eight of many": item[:8], "two far phrases": [*item[:8], *around[0][:9], *item[40:48]],
    }
    docs = spark.createDataFrame(
        [(i, " ".join([*around[0], *text, *around[1]])) for i, text in enumerate(cases.values())], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short))], "item_id long, text string")
    found = {list(cases)[r.doc_id]: r.equal_words for r in decontamination.overlaps(docs, items).collect()}
    assert found == {"quoted": 30, "inserted": 20, "left out": 20, "every fifth changed": 48, "half of a short item": 8}


def test_short_items_are_found_whole(spark):
    texts = ["Well: who wrote the  Iliad? Homer.", "who wrote the Odyssey", "the end", "end the", None, "who wrote the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote the Iliad?"), (2, "The end."), (3, "Homer"), (4, ""), (5, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.equal_words) for r in decontamination.overlaps(docs, items).collect()}
    assert found == {(0, 1, 4), (0, 3, 1), (2, 2, 2)}


@pytest.mark.parametrize("seed", range(4))
def test_longest_stretch_equals_brute_force(spark, seed):
    rows = [(i, [bool(b) for b in np.random.default_rng([seed, i]).random(25) < 0.75]) for i in range(40)]
    got = spark.createDataFrame(rows, "id int, same array<boolean>").select(
        "id", decontamination.longest_stretch(F.col("same")).alias("run")).collect()
    for r in got:
        same = rows[r.id][1]
        runs = [(b - a, sum(same[a:b])) for a in range(26) for b in range(a, 26) if 5 * sum(same[a:b]) >= 4 * (b - a)]
        assert tuple(r.run) == max(runs)


def test_pieces_decode_to_the_text_and_repeat(docs, rows, empty):
    model = pieces.default_model()
    coded = pieces.encode(docs, model)
    assert collections.Counter(map(tuple, pieces.decode(coded, model).collect())) == collections.Counter(
        (i, t or "") for i, t, _ in rows)
    assert sorted(map(str, coded.collect())) == sorted(map(str, pieces.encode(docs.repartition(1), model).collect()))
    assert pieces.encode(empty, model).count() == 0


def test_main_text_leaves_the_page_around_out(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><a>Menu</a></nav>
    <div class="cookie-notice">We use cookies.</div><main><article><h1>Head &amp; tail</h1><p>First  <b>bold, text</b>.<p>Second&nbsp;one;
    it goes on.<form>Mail: <input></form></article><div id="comments"><p>Nice post, really!</p></div></main><aside>More</aside>
    <script>var a = "</p>";</script><footer>&copy; me</footer></body></html>"""
    assert main_text.main_text(page) == "Head & tail\n\nFirst bold, text.\n\nSecond one; it goes on."
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "u", "")], "page_id long, url string, html string")
    assert sorted(r.n_chars for r in main_text.extract_main_text(pages).collect()) == [0, 0, len(main_text.main_text(page))]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_short_blocks_of_an_article_stay(tag):
    long = [("Words, " * 60 + str(i) + ".").strip() for i in range(3)]
    page = f"""<body><div><a>Start</a></div><{tag}><header><h1>Title</h1></header><p>{long[0]}</p><ul><li>One item.<li>Two</ul><p>{long[1]}</p>
    <table><caption>Sizes</caption><tr><td>3<td>4</table><section><p>{long[2]}</p></section></{tag}><div><a>Imprint</a></div></body>"""
    title = ["Title"] if tag == "article" else []  # elsewhere a header belongs to the page
    assert main_text.main_text(page).split("\n\n") == [*title, long[0], "One item.", "Two", long[1], "Sizes", "3", "4", long[2]]


@pytest.mark.parametrize("start", [
    '<html><head><title>T</title></head><body class="single no-sidebar"><article>',
    '<html><head></head><body><article class="post comments-open">',
    '<html class="menu"><head></head><body id="widget"><main class="header"><article class="social">',
    '<html><head></head><body><div class="page has-sidebar post-header elementor-widget">',
    "<html><head><title>T</title><meta name=a><body>",
    "<head><title>T</title><script>x</script>",
])
def test_pages_are_not_skipped_for_a_class_word_or_an_open_head(start):
    sides = '<div class="x site-footer">F</div><ul id="comment-list"><li>C</ul><div class="Sidebar">S</div><div role="navigation">N</div>'
    assert main_text.main_text(f"{start}<p>The text, all of it.</p>{sides}") == "The text, all of it."
    assert main_text.main_text("<head><title>T</title> Only text.") == "Only text."


def test_personal_data(spark):
    # Made-up addresses and numbers.
    text = "Ü mail a.b+c@x.example.org, x@y now; 10.0.0.255 and 1.2.3.400; 4111 1111 1111 1111 or 4111111111111112; +49 (30) 123456-7."
    want = {(0, text.index("a.b"), text.index(", x")), (1, text.index("10."), text.index(" and")),
            (2, text.index("4111 "), text.index(" or")), (3, text.index("+49"), len(text) - 1)}
    assert set(personal_data.pattern_spans(text)) == want
    docs = spark.createDataFrame([(i, prose(i, 20) + " " + text) for i in range(60)] + [(100, None), (101, "plain")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert len(found) == 62 and not found[100] and not found[101]
    assert all(sum(s.by_pattern for s in found[i]) == 4 for i in range(60))


def test_values_without_a_pattern_are_found_in_other_texts():
    texts = [prose(i, 40) for i in range(700)]
    train = pa.RecordBatch.from_arrays([pa.array(texts[:400])], ["text"])
    (windows,) = personal_data.labelled_windows([train])
    seen, tags = (np.stack([np.frombuffer(row, kind) for row in windows.column(name).to_pylist()]) for name, kind in (("seen", np.int16), ("tags", np.int8)))
    tagger = personal_data.Tagger(len(personal_data.TAGGED) + 1).train(seen, tags, 400)
    planted = [piece for text in texts[400:] for piece in personal_data.with_made_up_values(text)]
    right, total = collections.Counter(), collections.Counter()
    for (_, spans), found in zip(planted, personal_data.tagged_spans([text for text, _ in planted], tagger), strict=True):
        total[spans[-1][0]] += 1
        right[spans[-1][0]] += spans[-1] in found
    assert len(total) == 3 and all(right[kind] >= 0.9 * total[kind] for kind in total)
    # A made-up token, written as no template above writes it.
    line = 'of the day. SESSION TOKEN = "9f2c11d0a7b3e45566aa01bc93de77f0" was left'
    one = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([line])], ["doc_id", "text"])
    (found,) = next(personal_data.all_spans([one], tagger)).column("spans").to_pylist()
    assert [(s["kind"], line[s["start"] : s["end"]]) for s in found] == [("secret", "9f2c11d0a7b3e45566aa01bc93de77f0")]


def test_tagger_learns_held_out_spans():
    random = np.random.default_rng(0)
    seen = random.integers(97, 123, (1200, 24)).astype(np.int16)
    tags = np.zeros(seen.shape, np.int8)
    for row, tag, at in zip(seen, tags, random.integers(0, 18, len(seen)), strict=True):
        row[at : at + 6] = random.integers(48, 58, 6)
        tag[at : at + 6] = 1
    tagger = personal_data.Tagger(2).train(seen[:1000], tags[:1000], 150)
    scores = tagger.emissions(seen[1000:]).reshape(-1, 2)
    ends = np.arange(24, len(scores) + 1, 24)
    assert (tagger.decode(scores, ends - 24, ends) == tags[1000:].ravel()).mean() > 0.98


def test_toxic_documents_are_told_apart(spark):
    # Made-up insults: every other document has one.
    texts = [(i, prose(i, 30) + (" you numbskull" if i % 2 else "")) for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(300)] + [(300, None, 1)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.toxic for r in toxicity.score_documents(docs, labels).collect()}
    assert sum(found[i] == bool(i % 2) for i in range(300, 400)) >= 98
    assert toxicity.drop_toxic(docs, labels).columns == docs.columns
    assert toxicity.score_documents(docs, labels.limit(0)).where("toxic").count() == 0


def test_url_rules_and_learned_verdicts(spark):
    urls = ["http://a.example.com/en/1", "https://www.example.com/en/2", "http://EXAMPLE.com/de", "http://x.net/es/", "http://x.net/de",
            "http://com?x", None, "nothing", "http://q.org/a://b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert [got[i][2] for i in range(9)] == [
        "example.com/en/", "www.example.com/en/", "com/", "net/es/", None, None, None, None, None]
    assert got[2][:2] == ("example.com", "/de") and got[6][:2] == got[7][:2] == ("", "") and got[8][:2] == ("q.org", "/a://b")
    assert {v[3] for v in got.values()} <= {"allow", "block"}


def test_urls_are_judged_by_their_query_too(spark):
    urls = [f"http://{host}/index.php?cat={cat}&n={i}" for i in range(40) for host, cat in (("a.com", "science"), ("b.net", "casino"))]
    urls += ["http://C.org/index.php?cat=science", "http://c.org/index.php?cat=casino", "c.org/?cat=science", "c.org/?cat=casino"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, (("allow", "a.com/"), ("block", "b.net/"))).collect()}
    assert len(got) == len(urls) and (got[80].host, got[80].path) == (got[81].host, got[81].path) == ("c.org", "/index.php")
    assert got[80].verdict == "allow" and got[80].score > got[81].score and got[82].score > got[83].score
    assert got[81].verdict == "block"


def test_archive_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 100 + "</p>"
    pages = spark.createDataFrame([(3, "u%\n", page), (1, None, page), (2, "v", "tiny"), (4, "v", "tiny"), (5, "w", None)],
                                  "page_id long, url string, html string")
    warc.register(spark)
    path = "file://" + os.path.join(tmp_path, "archive")
    warc.page_records(pages).write.format("warc").mode("append").save(path)
    got = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    assert {k: r.record_type for k, r in got.items()} == {
        "1": "response", "2": "response", "3": "revisit", "4": "response", "5": "response"}
    assert bytes(got["1"].payload) == page.encode() and got["3"].refers_to == "1" and got["3"].target_uri == "u%\n"
    heads = spark.read.format("warc").option("payload", "false").load(path).where("record_type = 'revisit'")
    assert [(r.record_id, r.payload) for r in heads.collect()] == [("3", None)]


def test_archives_of_other_programs_are_read(spark, tmp_path):
    def record(kind: str, block: bytes) -> bytes:
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id:<urn:{kind}>\r\nWARC-Target-URI: http://a/%20\r\nContent-Length: {len(block)}"
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    block = b"HTTP/1.1 200 OK\r\n\r\n" + b"text\r\n\r\n" * 5000
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record("warcinfo", b"")) + gzip.compress(record("response", block)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(record("request", b"GET") + record("metadata", b"m")))
    warc.register(spark)
    archive = spark.read.format("warc").load(f"file://{tmp_path}")
    assert {r.record_id: bytes(r.payload) for r in archive.collect()} == {
        "<urn:warcinfo>": b"", "<urn:response>": block, "<urn:request>": b"GET", "<urn:metadata>": b"m"}
    heads = spark.read.format("warc").option("payload", "false").load(f"file://{tmp_path}").where("record_type = 'metadata'")
    assert [(r.target_uri, r.payload) for r in heads.collect()] == [("http://a/%20", None)]


def test_records_have_the_mandatory_headers():
    text = gzip.decompress(warc.pack_record({"record_id": "1", "record_type": "revisit"}, b"")).decode()
    assert re.search(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text) and "\r\nWARC-Profile: http" in text
