"""Which tokens of one tokenizer stand where which tokens of another stand.

Two tokenizers cut the same bytes at different places. A token of one and a
token of the other are linked where their bytes overlap, and places where both
end a token cut a text into aligned groups.

How often a pair of token ids is linked in a whole corpus comes from an inverted
index. Its postings are bitmaps over a block of documents: for each pair one of
the documents that hold it, and for documents that hold it more than once the
bits of the further links, a bitmap ("plane") per bit. Counting set bits gives
the number of documents and of links, and the same postings carry the corpus
counts back to the documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.llm.common import SideTables, read_table, text_of
from decisio.llm.pieces import share_model
from decisio.llm.text_bytes import blocks

BYTE_PAIRS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_DOCS, BLOCK_BYTES = 4096, 1 << 24
BITMAP_BYTES = BLOCK_DOCS // 8

FACTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTINGS = "a int, b int, plane int, docs binary, n int"


class BytePairs:
    """Byte-pair encoding from a file of ranks. Strings of special tokens are ordinary text to it."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.spelled = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.spelled[rank] = token
        self.lengths = np.array(list(map(len, self.spelled)))
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode_ordinary(" " + text)


class Pieces:
    """A SentencePiece model, which puts the space before a text by itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.spelled = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(map(self.model.id_to_piece, range(len(self.model))))]
        self.lengths = np.array(list(map(len, self.spelled)))

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


DIGITS = np.arange(1 << 16)[:, None] // 10 ** np.arange(4, -1, -1)
WRITTEN = np.pad(DIGITS > 0, ((0, 0), (0, 1)), constant_values=True)  # no leading zeros, but a mark after each id
WRITTEN[0, 4] = True
DIGITS = np.pad(DIGITS % 10 + ord("0"), ((0, 0), (0, 1))).astype(np.uint8)


def written_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All aligned groups as ``a1,a2|b1;a3|b2;`` in bytes, and where each group ends in them."""
    groups = group_a[-1] + 1
    of_a, of_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    place_a = np.arange(len(a)) + (np.cumsum(of_b) - of_b)[group_a]
    place_b = np.arange(len(b)) + np.cumsum(of_a)[group_b]
    ids = np.empty(len(a) + len(b), np.int32)
    ids[place_a], ids[place_b] = a, b
    last_a, last_b = place_a[np.cumsum(of_a) - 1], place_b[np.cumsum(of_b) - 1]
    text, shown = DIGITS[ids], WRITTEN[ids]
    text[:, 5] = ord(",")
    text[last_a, 5], text[last_b, 5] = ord("|"), ord(";")
    return text[shown], np.cumsum(shown.sum(axis=1))[last_b]


def bitmaps(row: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The rows that occur, their documents as compressed bitmaps, and the number of bits set.

    Sorted 16-bit numbers serve while they take less room than a bit per document
    of the block does; a reader tells the two forms apart by their length.
    """
    first = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1])))
    count = np.diff(np.append(first, len(row)))
    dense = 2 * count >= BITMAP_BYTES
    rank = np.repeat(np.cumsum(dense) - 1, count)
    in_dense = np.repeat(dense, count)
    bits = np.zeros((int(dense.sum()), BLOCK_DOCS), bool)
    bits[rank[in_dense], doc[in_dense]] = True
    size = np.where(dense, BITMAP_BYTES, 2 * count)
    ends = np.concatenate(([0], np.cumsum(size)))
    data = np.empty(ends[-1], np.uint8)
    is_dense = np.repeat(dense, size)
    data[is_dense] = np.packbits(bits, axis=1).ravel()
    data[~is_dense] = doc[~in_dense].astype("<u2").view(np.uint8)
    held = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
    return first, held, count


def documents_in(held: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``row, doc`` for every bit set in a column of bitmaps; the reverse of ``bitmaps``."""
    size = pc.binary_length(held).to_numpy()
    dense = size == BITMAP_BYTES
    data = np.frombuffer(b"".join(held.to_pylist()), np.uint8)
    is_dense = np.repeat(dense, size)
    row, doc = np.nonzero(np.unpackbits(data[is_dense].reshape(-1, BITMAP_BYTES), axis=1))
    listed = np.repeat(np.flatnonzero(~dense), size[~dense] // 2)
    return np.concatenate((np.flatnonzero(dense)[row], listed)), np.concatenate((doc, data[~is_dense].view("<u2")))


class Block:
    """Aligns texts one after another and keeps the postings of up to ``BLOCK_DOCS`` of them."""

    def __init__(self, number: int):
        self.number, self.docs, self.bytes = number, 0, 0
        self.keys, self.counts = [], []  # pair of ids and document in one number, and how often they are linked

    def add(self, first: BytePairs, second: Pieces, ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        """The facts of some documents, whose links go into the postings."""
        none = np.zeros(0, np.int32)
        a, b, whole = [], [], []
        for text in texts.to_pylist():
            want = (" " + text).encode() if text else b""
            one, two = (first.encode(text), second.encode(text)) if text else ([], [])
            same = b"".join(map(first.spelled.__getitem__, one)) == want == b"".join(map(second.spelled.__getitem__, two))
            a.append(np.array(one, np.int32) if same else none)
            b.append(np.array(two, np.int32) if same else none)
            whole.append(len(want) if same else 0)
        n_a, n_b, size = np.array(list(map(len, a))), np.array(list(map(len, b))), np.array(whole)
        n_groups, n_links, digests = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64), [""] * len(size)
        if size.any():
            a, b, owner = np.concatenate(a), np.concatenate(b), np.repeat(np.arange(len(size)), size)
            # Bytes at which a token ends; between two such places lies exactly one link.
            last_a, last_b = np.cumsum(first.lengths[a]) - 1, np.cumsum(second.lengths[b]) - 1
            ends_a, ends_b = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
            ends_a[last_a], ends_b[last_b] = True, True
            link, both = np.flatnonzero(ends_a | ends_b), ends_a & ends_b
            of_a, of_b, group = (np.cumsum(ends, dtype=np.int32) - ends for ends in (ends_a, ends_b, both))
            pair = (a[of_a[link]].astype(np.int64) << 16) | b[of_b[link]]
            keys, counts = np.unique((pair << 16) | (self.docs + owner[link]), return_counts=True)
            self.keys.append(keys)
            self.counts.append(counts)
            n_links, n_groups = np.bincount(owner[link], minlength=len(size)), np.bincount(owner[both], minlength=len(size))
            written, stops = written_groups(a, b, group[last_a], group[last_b])
            at = 0
            for i, last in zip(np.flatnonzero(size).tolist(), (np.cumsum(n_groups) - 1)[size > 0].tolist(), strict=True):
                digests[i] = hashlib.sha256(written[at : stops[last] - 1]).hexdigest()
                at = stops[last]
        place = np.arange(self.docs, self.docs + len(size))
        self.docs += len(size)
        self.bytes += int(size.sum())
        return self.batch({"place": place, "doc_id": ids, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                           "groups_sha256": digests}, len(size))

    def postings(self) -> pa.RecordBatch | None:
        """A row for each pair of ids and each plane of its bitmaps."""
        if not self.keys:
            return None
        keys, counts = np.concatenate(self.keys), np.concatenate(self.counts)
        order = np.argsort(keys, kind="stable")
        pair, doc, further = keys[order] >> 16, keys[order] & 0xFFFF, counts[order] - 1
        parts = []
        for plane in range(int(further.max()).bit_length() + 1):
            held = slice(None) if plane == 0 else np.flatnonzero(further >> (plane - 1) & 1)
            if not len(pair[held]):
                continue
            first, docs, count = bitmaps(pair[held], doc[held])
            ids = pair[held][first]
            parts.append(self.batch({"a": (ids >> 16).astype(np.int32), "b": (ids & 0xFFFF).astype(np.int32),
                                     "plane": np.full(len(ids), plane, np.int32), "docs": docs, "n": count.astype(np.int32)}, len(ids)))
        return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]

    def batch(self, columns: dict, rows: int) -> pa.RecordBatch:
        """All columns of the block table, those not given as NULL."""
        columns = {"block": np.full(rows, self.number), **columns}
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in BLOCK_TABLE], schema=BLOCK_TABLE)


BLOCK_TABLE = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("docs", pa.binary()), ("n", pa.int32())])


def aligned(batches: Iterator[pa.RecordBatch], byte_pairs: str, pieces: str) -> Iterator[pa.RecordBatch]:
    """Rows with facts about documents and rows with postings, both marked by their block."""
    first, second = BytePairs(SparkFiles.get(byte_pairs)), Pieces(SparkFiles.get(pieces))
    block = Block(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for rows, _, _ in blocks(batch.column("text")):
            ids, texts = batch.column("doc_id")[rows], batch.column("text")[rows]
            for at in range(0, len(texts), BLOCK_DOCS):
                some = slice(at, at + BLOCK_DOCS)
                if block.docs + len(texts[some]) > BLOCK_DOCS or block.bytes > BLOCK_BYTES:
                    if (postings := block.postings()) is not None:
                        yield postings
                    block = Block(block.number + 1)
                yield block.add(first, second, ids[some], texts[some])
    if (postings := block.postings()) is not None:
        yield postings


def scored(key: tuple, postings: pa.Table, scores: pa.Table) -> pa.Table:
    """What the corpus counts of all links of each document of a block add up to."""
    postings = postings.sort_by([("a", "ascending"), ("b", "ascending")])
    scores = scores.sort_by([("a", "ascending"), ("b", "ascending")])
    pair, known = ((t.column("a").to_numpy().astype(np.int64) << 16) | t.column("b").to_numpy() for t in (postings, scores))
    at = np.searchsorted(known, pair)
    plane = postings.column("plane").to_numpy()
    weight = np.int64(1) << np.maximum(plane - 1, 0).astype(np.int64)
    row, doc = documents_in(postings.column("docs").combine_chunks())
    sums, best = np.zeros(BLOCK_DOCS, np.int64), np.zeros(BLOCK_DOCS, np.int64)
    np.add.at(sums, doc, (weight * scores.column("count").to_numpy()[at])[row])
    np.add.at(best, doc, (weight * scores.column("is_best").to_numpy().astype(np.int64)[at])[row])
    held = np.flatnonzero(sums)
    return pa.table({"block": pa.array(np.full(len(held), key[0].as_py())), "place": pa.array(held.astype(np.int32)),
                     "n_best": pa.array(best[held]), "count_sum": pa.array(sums[held])})


def pair_counts(postings: DataFrame) -> DataFrame:
    """``a, b, n_docs, count`` for every linked pair of ids: the documents that link them, and all links."""
    links = F.expr("n * shiftleft(1L, greatest(plane - 1, 0))")
    return postings.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("n_docs"), F.sum(links).alias("count"))


def align_tokens(docs: DataFrame, byte_pairs: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """Links between the tokens of two tokenizers, by document and by pair of ids.

    ``byte_pairs`` (A) and ``pieces`` (B) name a file of byte-pair ranks and a
    SentencePiece model. Both encode the text after one space.

    The first table holds ``doc_id``, the tokens ``n_a`` and ``n_b``, aligned
    groups, links, ``n_best`` (links whose pair is as frequent in the corpus as
    any with the same B id), ``count_sum`` (the corpus counts of all links) and a
    digest of the groups. The second holds ``a, b, n_docs, count``.

    NULL and empty texts, and those that a tokenizer does not spell back byte for
    byte, have no tokens: zeros and an empty digest. Repeated rows count as
    several documents. Each text is encoded as a whole, in one task's memory.
    """
    spark = docs.sparkSession
    side = SideTables(spark, "alignment")
    rows = docs.select("doc_id", text_of("text").alias("text"))
    table = side.keep(rows.mapInArrow(
        partial(aligned, byte_pairs=share_model(spark, byte_pairs), pieces=share_model(spark, pieces)),
        f"block long, place int, {FACTS}, {POSTINGS}"))
    postings = table.where("a IS NOT NULL").select("block", "a", "b", "plane", "docs", "n")
    pairs = side.keep(pair_counts(postings))
    top = pairs.groupBy("b").agg(F.max("count").alias("top"))
    known = pairs.join(top, "b").select("a", "b", "count", (F.col("count") == F.col("top")).alias("is_best"))
    # Only ids and counts travel by pair; the bitmaps go straight to their block.
    scores = postings.where("plane = 0").select("block", "a", "b").join(known, ["a", "b"]).toDF(
        "a", "b", "block", "count", "is_best")
    found = postings.select("block", "a", "b", "plane", "docs").groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(
        scored, "block long, place int, n_best long, count_sum long")
    facts = table.where("place IS NOT NULL").select("block", "place", *(f.split()[0] for f in FACTS.split(", ")))
    linked = side.keep(facts.join(found, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))
    side.drop(linked, pairs)
    return linked, pairs


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the links between its byte-pair tokens and its pieces; the files lie in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, root, "documents"), f"{folder}/{BYTE_PAIRS}", f"{folder}/{PIECES}")[0]
