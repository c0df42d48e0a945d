"""Personal data in texts: pattern matches, and what a trained tagger finds beside them.

Patterns with checks (octets, Luhn, digit counts) give exact spans of four
kinds. No pattern covers passwords and access keys, national phone numbers or
IPv6 addresses: such values are made up and set into real text, so their spans are
known. From windows with both sorts of labels a character-level BiLSTM with CRF
transitions learns what such data looks like in context. It reads every
stretch of text around a digit or an ``@``; without one of these no kind can
occur. Its windows overlap: their scores are blended, and each stretch is decoded
as one sequence, so a span on a window's edge is found once and whole.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.llm.common import read_table, text_of
from decisio.llm.tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")  # found by patterns, and by the tagger in other forms
TAGGED = (*KINDS, "secret")  # passwords, tokens and keys have no pattern
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A digit run that failed once fails from each of its digits, so matching starts at its first.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
CODE = re.compile(r"[A-Za-z0-9_-]{12,}")
WINDOW = 64
STRIDE = WINDOW // 2
TRAIN_DOCUMENTS = 20_000  # about so many documents give windows
TRAIN_WINDOWS = 6_000  # at most
MADE_UP = 3  # values set into each training document
TRAIN_STEPS = 500
SHORTEST = 7  # characters of a span that only the tagger finds
SHORTEST_SECRET = 12

Span = tuple[int, int, int]  # kind, start, end in code points


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, looked for around each ``@`` only."""
    taken, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            taken = domain.end()
            yield start, taken
        at = text.find("@", max(at + 1, taken))


def pattern_spans(text: str) -> list[Span]:
    """Spans of all kinds that the patterns find and the checks pass, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    if not TRIGGER.search(text):
        return found
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def may_be(kind: int, text: str) -> bool:
    """Whether a span that only the tagger found can be of its kind.

    Card numbers carry a check digit, and secrets are one word of letters and digits.
    """
    digits = re.sub("[^0-9]", "", text)
    if TAGGED[kind] == "secret":
        return len(text) >= SHORTEST_SECRET and " " not in text and re.search("[A-Za-z]", text) is not None
    return TAGGED[kind] != "card" or 13 <= len(digits) <= 19 and passes_luhn(digits)


def cuts_number(text: str, start: int, end: int) -> bool:
    """Whether a span begins or ends inside a number."""
    return any(0 < at < len(text) and text[at - 1].isdigit() and text[at].isdigit() for at in (start, end))


def points(text: str) -> np.ndarray:
    return symbols(np.frombuffer(text.encode("utf-32-le"), np.uint32))


SECRET_NAMES = ("token", "password", "passwd", "secret", "api_key", "apikey", "access key", "auth", "pwd", "client_secret")


def made_up(luck: random.Random) -> tuple[str, str, str, int]:
    """What stands before a value, the value, what stands after it, and its kind."""
    def some(characters: str, fewest: int, most: int) -> str:
        return "".join(luck.choices(characters, k=luck.randint(fewest, most)))

    kind = luck.choice(("secret", "secret", "secret", "phone", "ip"))
    if kind == "phone":
        area, near, line = some("0123456789", 3, 3), some("0123456789", 3, 3), some("0123456789", 4, 4)
        return " ", luck.choice((f"({area}) {near}-{line}", f"{area}-{near}-{line}", f"0{area}/{near}{line}")), " ", KINDS.index(kind)
    if kind == "ip":
        return " ", ":".join(some("0123456789abcdef", 2, 4) for _ in range(luck.choice((6, 8)))), " ", KINDS.index(kind)
    hexadecimal, letters = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
    value = some(luck.choice((hexadecimal, hexadecimal.upper(), letters + letters.upper() + "01234567890123456789_-")), 16, 44)
    name = luck.choice(SECRET_NAMES)
    quote = luck.choice(('"', '"', "'", ""))
    return f" {luck.choice((name, name.upper()))}{luck.choice((' = ', '=', ': ', ' '))}{quote}", value, f"{quote} ", len(KINDS)


def with_made_up_values(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Pieces of the text with a made-up value set in; the same ones each time."""
    luck = random.Random(zlib.crc32(text.encode()))
    for _ in range(MADE_UP if text else 0):
        before, value, after, kind = made_up(luck)
        at = luck.randrange(len(text))
        left = text[max(0, at - luck.randrange(WINDOW)) : at] + before
        piece = left + value + after + text[at : at + WINDOW]
        known = [s for s in pattern_spans(piece) if s[2] <= len(left) or s[1] >= len(left) + len(value)]
        yield piece, [*known, (kind, len(left), len(left) + len(value))]


def labelled_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows on the fixed grid that hold a digit or ``@``, with the kind of span that covers each character.

    A long word of letters and digits outside all spans may be a secret that nobody
    labelled, so windows with one are left out.
    """
    for batch in batches:
        seen, tags = [], []
        texts = batch.column("text").to_pylist()
        for text, spans in chain(((t, pattern_spans(t)) for t in texts), chain.from_iterable(map(with_made_up_values, texts))):
            row = np.pad(points(text), (0, WINDOW), constant_values=ord(" "))
            tag = np.zeros(len(row), np.int8)
            for kind, start, end in spans:
                tag[start:end] = kind + 1
            unknown = np.zeros(len(row), bool)
            for m in CODE.finditer(text):
                if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and not tag[m.start() : m.end()].any():
                    unknown[m.start() : m.end()] = True
            for at in sorted({m.start() // STRIDE * STRIDE for m in TRIGGER.finditer(text)}):
                if not unknown[at : at + WINDOW].any():
                    seen.append(row[at : at + WINDOW].tobytes())
                    tags.append(tag[at : at + WINDOW].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.binary()), pa.array(tags, pa.binary())], ["seen", "tags"])


def train_tagger(docs: DataFrame) -> Tagger | None:
    """Fit on at most ``TRAIN_WINDOWS`` windows of about ``TRAIN_DOCUMENTS`` documents; None if nothing is labelled.

    Both limits bound the fit alone. Windows with spans come first, the rest
    teaches what digits look like elsewhere.
    """
    share = min(1.0, TRAIN_DOCUMENTS / max(1, docs.count()))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select(text_of("text").alias("text"))
    windows = some.mapInArrow(labelled_windows, "seen binary, tags binary").distinct()
    has_span = F.hex("tags").rlike("[1-9]")
    rows = [row for wanted in (has_span, ~has_span)
            for row in windows.where(wanted).orderBy(F.xxhash64("seen"), "tags").limit(TRAIN_WINDOWS // 2).collect()]
    if not any(any(row.tags) for row in rows):
        return None
    seen = np.stack([np.frombuffer(row.seen, np.int16) for row in rows])
    return Tagger(len(TAGGED) + 1).train(seen, np.stack([np.frombuffer(row.tags, np.int8) for row in rows]), TRAIN_STEPS)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text."""
    rows = [points(text) for text in texts]
    ends = np.cumsum([len(row) + WINDOW for row in rows])
    offsets = ends - [len(row) + WINDOW for row in rows]
    data = np.full(int(ends[-1]), ord(" "), np.int16)
    starts = []
    for row, offset in zip(rows, offsets, strict=True):
        data[offset : offset + len(row)] = row
        near = np.flatnonzero((row == ord("@")) | (row >= ord("0")) & (row <= ord("9"))) // STRIDE
        near = np.unique(near)
        grid = np.unique(np.concatenate([near - 1, near]))  # each such character lies in two windows
        starts.append(grid[grid >= 0] * STRIDE + offset)
    starts = np.concatenate(starts)
    found: list[list[Span]] = [[] for _ in texts]
    if not len(starts):
        return found
    slope = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]).astype(np.float32) + 1  # the middle of a window knows most
    scores, weight = np.zeros((len(data), len(TAGGED) + 1), np.float32), np.zeros(len(data), np.float32)
    for some in np.array_split(starts, -(-len(starts) // 2048)):
        emitted = tagger.emissions(data[some[:, None] + np.arange(WINDOW)]) * slope[:, None]
        for half in (0, 1):  # windows of one half of the grid do not overlap
            own = np.flatnonzero((some - offsets[np.searchsorted(ends, some, "right")]) // STRIDE % 2 == half)
            places = (some[own, None] + np.arange(WINDOW)).ravel()
            scores[places] += emitted[own].reshape(-1, emitted.shape[2])
            weight[places] += np.tile(slope, len(own))
    covered = weight > 0
    scores[covered] /= weight[covered, None]
    covered[ends - 1] = False  # a stretch ends with its text
    edge = np.flatnonzero(np.diff(covered, prepend=False, append=False))
    tags = tagger.decode(scores, edge[::2], edge[1::2])
    change = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for start, end in zip(change[:-1], change[1:], strict=True):
        if tags[start]:
            text = int(np.searchsorted(ends, start, "right"))
            at = start - offsets[text]
            found[text].append((int(tags[start]) - 1, int(at), int(min(end - offsets[text], len(rows[text])))))
    return found


def all_spans(batches: Iterator[pa.RecordBatch], tagger: Tagger | None) -> Iterator[pa.RecordBatch]:
    """Per text its spans, those of the patterns marked as such."""
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            texts, size, first = [], 0, at
            while at < batch.num_rows and (not texts or size < 1 << 19):
                texts.append(batch.column("text")[at].as_py())
                size += len(texts[-1])
                at += 1
            learned = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            rows = []
            for text, more in zip(texts, learned, strict=True):
                base = pattern_spans(text)
                more = [s for s in more if s[2] - s[1] >= SHORTEST and TRIGGER.search(text, s[1], s[2]) and may_be(s[0], text[s[1] : s[2]])
                        and not cuts_number(text, *s[1:])
                        and not any(s[1] < b[2] and b[1] < s[2] for b in base)]
                both = sorted([(*s, True) for s in base] + [(*s, False) for s in more])
                rows.append([{"kind": TAGGED[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in both])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:at], pa.array(rows, pa.list_(kind))], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every document: ``struct(kind, start, end, by_pattern)`` by kind and start.

    Positions count code points, ends are exclusive. Kinds are those of ``TAGGED``,
    in its order; secrets are found by the tagger alone. Spans of the tagger never
    overlap those of the patterns. NULL and empty texts have none. If the
    training documents have no text, the patterns work alone.
    """
    rows = docs.select("doc_id", text_of("text").alias("text"))
    return rows.mapInArrow(partial(all_spans, tagger=train_tagger(docs)),
                           "doc_id long, spans array<struct<kind string, start int, end int, by_pattern boolean>>")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts of pattern matches, their digest, and all spans as ``kind:start:end``."""
    found = find_personal_data(read_table(spark, root, "documents"))
    base = F.filter("spans", lambda s: s.by_pattern)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
