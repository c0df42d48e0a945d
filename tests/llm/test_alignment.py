"""Token alignment against a walk over both token lists of every text."""

import collections
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from decisio.llm import alignment

TEXTS = [
    "The quick brown fox", "The quick brown fox", " leading  and trailing  ", "", None, "naïve café — 東京タワー 🙂", "tabs\tand\r\nlines\n\n",
    "<|endoftext|> <s> </s> are ordinary here", "a block ▁ that is no space", "0123456789" * 40, "x" * 3000 + " end", "the the the the " * 30,
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def spelled(tokenizer: Tokenizer) -> dict[int, bytes]:
    """Bytes of each token; the vocabulary writes bytes without a visible character as characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}
    return {i: bytes(byte[c] for c in token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}


def expected(folder: str, texts: list) -> list[tuple]:
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    of_a = spelled(tokenizer)
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    of_b = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(len(model))]
    rows, counts = [], collections.Counter()
    for number, text in enumerate(texts):
        a = tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if not text or not b"".join(of_a[i] for i in a) == (" " + text).encode() == b"".join(of_b[i] for i in b):
            rows.append((number, [], [], [], []))
            continue
        byte_a, byte_b = [k for k, i in enumerate(a) for _ in of_a[i]], [k for k, i in enumerate(b) for _ in of_b[i]]
        met = sorted(set(zip(byte_a, byte_b, strict=True)))
        ends = [at for at in range(1, len(byte_a) + 1)
                if at == len(byte_a) or (byte_a[at] != byte_a[at - 1] and byte_b[at] != byte_b[at - 1])]
        groups = [([a[k] for k in sorted(set(byte_a[x:y]))], [b[k] for k in sorted(set(byte_b[x:y]))])
                  for x, y in zip([0, *ends], ends, strict=False)]
        links = [(a[x], b[y]) for x, y in met]
        counts.update(links)
        rows.append((number, a, b, groups, links))
    top = collections.Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    out = []
    for number, a, b, groups, links in rows:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((number, len(a), len(b), len(groups), len(links), sum(counts[link] == top[link[1]] for link in links),
                    sum(counts[link] for link in links), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out, counts


def test_alignment_equals_a_walk_over_the_tokens(spark, folder, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, a int").repartition(3)
    want, counts = expected(folder, TEXTS)
    assert want[8][1] == 0  # its block character comes back as a space
    for most in (4096, 8):  # all documents in one block, and a few in each
        monkeypatch.setattr(alignment, "BLOCK_DOCS", most)
        monkeypatch.setattr(alignment, "BITMAP_BYTES", most // 8)
        found, pairs = alignment.align_tokens(docs, f"{folder}/{alignment.BYTE_PAIRS}", f"{folder}/{alignment.PIECES}")
        assert sorted(map(tuple, found.collect())) == want
        assert {(r.a, r.b): r["count"] for r in pairs.collect()} == counts


def test_an_empty_table_has_no_alignment(spark, folder):
    none = spark.createDataFrame([], "doc_id long, text string")
    found, pairs = alignment.align_tokens(none, f"{folder}/{alignment.BYTE_PAIRS}", f"{folder}/{alignment.PIECES}")
    assert found.count() == pairs.count() == 0


def test_bitmaps_return_their_documents():
    random = np.random.default_rng(5)
    sets = [np.flatnonzero(random.random(4096) < share) for share in (0.001, 0.05, 0.0625, 0.07, 0.9, 1)]
    row, doc = np.repeat(np.arange(len(sets)), list(map(len, sets))), np.concatenate(sets)
    first, held, count = alignment.bitmaps(row, doc)
    assert max(map(len, held.to_pylist())) == alignment.BITMAP_BYTES and count.tolist() == list(map(len, sets))
    back = alignment.documents_in(pa.concat_arrays([held]))
    assert sorted(zip(*map(np.ndarray.tolist, back), strict=True)) == list(zip(row.tolist(), doc.tolist(), strict=True))
