"""SentencePiece encoding with sampled segmentations, and its lossless decoding.

A text can be cut into pieces in many ways. Encoding draws one of them: forward
filtering adds up the weight of all paths to every byte of the piece lattice,
backward sampling then walks from the end and picks each piece in proportion.
The draw is seeded by a row key, so a row always gets the same pieces. Bytes
that no piece covers have pieces of their own, so every text can be encoded and
decoding returns it byte for byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.llm.common import Kept, read_table, text_of
from decisio.llm.text_bytes import SpanHash, blocks, mix

MODEL = "piece_bpe_32k.model"
PIECE_HASH = SpanHash(seed=4)
SPACE = ord(" ")
SLOTS = 1 << 18


class Pieces:
    """The vocabulary of a model: bytes, weights and a hash table from bytes to ids.

    The pieces of a model made by merging carry their rank as score. A piece of
    rank ``r`` weighs ``-log(r + 2)``, as word frequencies fall with rank; single
    bytes weigh so little that they serve where no piece fits.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(len(model))
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        spelled = [b"" if special[i] else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                   else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.lengths = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        rank = np.array([-model.get_score(i) for i in ids])
        self.byte_ids = np.zeros(256, np.int32)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[spelled[i][0]] = i
                rank[i] = 1e15
        self.weights = -np.log(np.maximum(rank, 0) + 2)
        found = np.array([i for i in ids if not special[i] and not model.is_byte(i)])
        self.longest = int(self.lengths[found].max())
        hashes = PIECE_HASH.spans(PIECE_HASH.sums(self.bytes), self.starts[found], self.starts[found] + self.lengths[found])
        self.tables = []  # a piece whose slot is taken goes to the next table, by other bits of its hash
        while len(found):
            slot = self.slot(hashes, len(self.tables))
            _, first = np.unique(slot, return_index=True)
            held, ids_ = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
            held[slot[first]], ids_[slot[first]] = hashes[first], found[first]
            self.tables.append((held, ids_))
            found, hashes = np.delete(found, first), np.delete(hashes, first)

    @staticmethod
    def slot(hashes: np.ndarray, table: int) -> np.ndarray:
        return ((hashes >> np.uint64(table * 11)) & np.uint64(SLOTS - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The ids of pieces by hash; -1 where there is none."""
        out = np.full(hashes.shape, -1, np.int32)
        for number, (held, ids) in enumerate(self.tables):
            slot = self.slot(hashes, number)
            hit = held[slot] == hashes
            out[hit] = ids[slot[hit]]
        return out


@Kept
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


class Lattice:
    """All ways to spell some words with pieces, with the chance of each last piece.

    Words are ordered from long to short, so that those with a byte at some depth
    come first. For every depth, ``running`` holds a row per piece size with the
    running sum of chances for each of these words, and ``ids`` the pieces.
    """

    def __init__(self, pieces: Pieces, data: np.ndarray, sums: np.ndarray, start: np.ndarray, size: np.ndarray):
        order = np.argsort(-size, kind="stable")
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        start, size = start[order], size[order]
        depths = np.arange(size[0] + 1)
        self.words = np.searchsorted(-size, -depths, "right")  # that are at least so long
        rows = np.minimum(depths, pieces.longest)
        self.base = np.concatenate(([0], np.cumsum(rows * self.words)))[:-1]
        self.running, self.ids = np.empty(int((rows * self.words).sum())), np.empty(int((rows * self.words).sum()), np.int32)
        recent = np.zeros((pieces.longest + 1, len(start)))  # log weight of all paths to the last depths
        for depth in depths[1:]:
            words, back = self.words[depth], np.arange(1, rows[depth] + 1)
            end = start[:words] + depth
            begin = end - back[:, None]
            ids = pieces.find(PIECE_HASH.spans(sums, begin, np.broadcast_to(end, begin.shape)))
            alone = ids[0] < 0
            ids[0, alone] = pieces.byte_ids[data[end[alone] - 1]]
            into = np.where(ids >= 0, recent[(depth - back) % len(recent), :words] + pieces.weights[ids], -np.inf)
            most = into.max(axis=0)
            running = np.cumsum(np.exp(into - most), axis=0)
            recent[depth % len(recent), :words] = most + np.log(running[-1])
            running /= running[-1]
            running[running > 1 - 1e-12] = 2.0  # a draw always ends here
            here = slice(self.base[depth], self.base[depth] + running.size)
            self.running[here], self.ids[here] = running.ravel(), ids.ravel()


def encode_block(pieces: Pieces, data: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of a block of texts, end to end, and the bounds of each text in them."""
    texts = len(bounds) - 1
    filled = np.flatnonzero(np.diff(bounds))
    data = np.insert(data, bounds[filled], SPACE)  # the space before a text that the model's words start with
    begins = np.zeros(len(data), bool)
    begins[bounds[filled] + np.arange(len(filled))] = True
    space = data == SPACE
    start = np.flatnonzero(space & (begins | ~np.concatenate(([False], space[:-1]))))
    end = np.append(start[1:], len(data))
    owner = filled[np.cumsum(begins)[start] - 1] if len(start) else start
    if not len(start):
        return np.zeros(0, np.int32), np.zeros(texts + 1, np.int64)
    sums = PIECE_HASH.sums(data)
    _, one, same = np.unique(PIECE_HASH.spans(sums, start, end), return_index=True, return_inverse=True)
    paths = Lattice(pieces, data, sums, start[one], (end - start)[one])

    number = np.arange(len(start)) - np.searchsorted(owner, owner)  # of the word in its text
    seed = mix(keys[owner] + mix(number.astype(np.uint64)))
    word, place, depth = np.arange(len(start)), paths.place[same], end - start
    drawn, counts, step = [], np.zeros(len(start), np.int64), 0
    while len(word):
        luck = (mix(seed[word] + np.uint64(step)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        at, size = paths.base[depth] + place, np.ones(len(word), np.int64)
        longer = np.flatnonzero(luck >= paths.running[at])
        while len(longer):
            at[longer] += paths.words[depth[longer]]
            size[longer] += 1
            longer = longer[luck[longer] >= paths.running[at[longer]]]
        drawn.append((word, paths.ids[at]))
        counts[word] += 1
        depth = depth - size
        goes_on = depth > 0
        word, place, depth, step = word[goes_on], place[goes_on], depth[goes_on], step + 1
    last = np.cumsum(counts) - 1
    out = np.empty(int(counts.sum()), np.int32)
    for back, (word, ids_) in enumerate(drawn):
        out[last[word] - back] = ids_
    return out, np.concatenate(([0], np.cumsum(np.bincount(owner, counts, texts)))).astype(np.int64)


def decode_block(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that lists of piece ids spell, end to end, and the bounds of each text in them."""
    lengths = pieces.lengths[ids]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    data = pieces.bytes[np.repeat(pieces.starts[ids] - ends[:-1], lengths) + np.arange(ends[-1])]
    filled = np.diff(bounds) > 0
    data = np.delete(data, ends[bounds[:-1][filled]])  # the space before the text
    sizes = np.diff(ends[bounds]) - filled
    return data, np.concatenate(([0], np.cumsum(sizes)))


def encoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    pieces = load_pieces(SparkFiles.get(model))
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text"), 1 << 18):
            keys = batch.column("seed")[rows].to_numpy().view(np.uint64)
            ids, parts = encode_block(pieces, data, bounds, keys)
            back, _ = decode_block(pieces, ids, parts)
            if not np.array_equal(back, data):
                raise ValueError("decoding does not return the texts")
            lists = pa.ListArray.from_arrays(pa.array(parts.astype(np.int32)), pa.array(ids))
            others = [name for name in batch.schema.names if name not in ("seed", "text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(name)[rows] for name in others), lists], [*others, "pieces"])


def share_model(spark: SparkSession, path: str) -> str:
    """Send the model file to every executor; returns the name under which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, pieces`` for every document: the ids of one sampled segmentation of its whole text.

    The draw depends on the document's id and text alone. Each text is decoded
    again at once and must come back unchanged. NULL and empty texts have no
    pieces.
    """
    model = share_model(docs.sparkSession, model_path)
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("seed"), text_of("text").alias("text"))
    return rows.mapInArrow(partial(encoded, model=model), "doc_id long, pieces array<int>")


def decoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    pieces = load_pieces(SparkFiles.get(model))
    for batch in batches:
        lists = batch.column("pieces").fill_null(pa.scalar([], batch.column("pieces").type))
        ids, bounds = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        data, ends = decode_block(pieces, ids, bounds)
        texts = [data[a:b].tobytes().decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])


def decode(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text`` from the ``doc_id, pieces`` that ``encode`` returns; NULL pieces are the empty text."""
    model = share_model(encoded_docs.sparkSession, model_path)
    return encoded_docs.select("doc_id", "pieces").mapInArrow(partial(decoded, model=model), "doc_id long, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document as piece ids."""
    pieces = encode(read_table(spark, root, "documents"), default_model())
    return pieces.select("doc_id", "pieces", F.size("pieces").cast("long").alias("n_pieces"))
