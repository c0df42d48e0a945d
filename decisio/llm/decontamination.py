"""Benchmark decontamination by spaced seeds.

A seed is a fixed mask over a window of words: the hash covers only the
selected positions, so a changed word under a gap does not break the hit.
Training and benchmark texts are joined on these hashes. At every hit the two
texts are then laid side by side and compared word by word, and the longest
stretch in which they agree decides. Items shorter than a mask are looked up
whole. Built-in DataFrame functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decisio.llm.common import SideTables, read_table, row_key, without_rows, text_of

# Each mask selects six of eight words. A changed word leaves at least one mask
# whole in any run of eleven words around it.
MASKS = ("11011011", "10110111")
SPAN = len(MASKS[0])
# A passage is this many words of an item, or half of a shorter item but never under MIN_WORDS.
PASSAGE_WORDS = 13
MIN_WORDS = 8
EQUAL_PER_CHANGED = 4  # four equal words make up for a changed one, so 80% of a passage are equal
DRIFT = 4  # words inserted or left out within a passage
BROADCAST_SEEDS = 2_000_000  # about 50 MB; with more seeds the join shuffles


def words(text: str | Column) -> Column:
    """Lower-case words: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text_of(text)), r"[^\p{L}\p{N}]+"), "")


def with_seeds(rows: DataFrame, tokens: str, at: str) -> DataFrame:
    """``seed`` and its position ``at`` for every mask at every position of an array of word hashes.

    The array is laid beside itself, shifted by one word at a time, so each
    row of the result starts with the ``SPAN`` words under the masks.
    """
    others = [c for c in rows.columns if c != tokens]
    shifted = F.arrays_zip(*(F.slice(tokens, i + 1, F.greatest(F.size(tokens) - SPAN + 1, F.lit(0))).alias(f"w{i}")
                             for i in range(SPAN)))
    places = rows.select(*others, F.posexplode(shifted).alias(at, "under"))
    hashes = [F.xxhash64(F.lit(mask), *(F.col(f"under.w{i}") for i, bit in enumerate(mask) if bit == "1")) for mask in MASKS]
    return places.select(*others, at, F.explode(F.array(*hashes)).alias("seed"))


def longest_stretch(same: Column) -> Column:
    """The longest run of an array of booleans with enough true ones, as struct(words, equal).

    True counts one and false minus ``EQUAL_PER_CHANGED``; a run has enough when
    its sum is not negative. ``starts[k]`` is the first place where the sum from
    the beginning has fallen to ``-k``, so it starts the longest such run that
    ends where the sum is ``-k``.
    """
    def place(at: Column, equal: Column) -> Column:
        return F.struct(at.alias("words"), equal.alias("equal"))

    def step(so_far: Column, is_same: Column) -> Column:
        here = place(so_far["here"]["words"] + 1, so_far["here"]["equal"] + is_same.cast("int"))
        fallen = so_far["fallen"] + F.when(is_same, -1).otherwise(EQUAL_PER_CHANGED)
        starts = so_far["starts"]
        deeper = fallen - F.size(starts) + 1
        start = F.get(starts, F.greatest(fallen, F.lit(0)))
        run = place(here["words"] - start["words"], here["equal"] - start["equal"])
        return F.struct(
            here.alias("here"), fallen.alias("fallen"),
            F.when(deeper > 0, F.concat(starts, F.array_repeat(here, deeper))).otherwise(starts).alias("starts"),
            F.when(deeper > 0, so_far["best"]).otherwise(F.greatest(so_far["best"], run)).alias("best"))

    none = place(F.lit(0), F.lit(0))
    begin = F.struct(none.alias("here"), F.lit(0).alias("fallen"), F.array(none).alias("starts"), none.alias("best"))
    return F.aggregate(same, begin, step, lambda end: end["best"])


def whole_copies(rows: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """Rows that hold all words of an item one after the other, for items of the given ``lengths`` in words."""
    def runs_of(length: int) -> Column:
        return F.transform("doc_words", lambda _, at: F.xxhash64(F.slice("doc_words", at + 1, length)))

    runs = F.flatten(F.array(*map(runs_of, lengths)))
    seeds = items.select("item_id", F.size("item_words").alias("equal_words"), F.xxhash64("item_words").alias("seed"))
    small = seeds.count() <= BROADCAST_SEEDS
    return rows.select("doc_id", "row", F.explode(F.array_distinct(runs)).alias("seed")).join(
        F.broadcast(seeds) if small else seeds, "seed"
    ).select("doc_id", "row", "item_id", "equal_words", F.col("equal_words").alias("overlap_words"))


def overlaps(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             fewest_words: int = 1) -> DataFrame:
    """Verified overlaps: ``doc_id, row, item_id, equal_words, overlap_words``, one per document row and item.

    For each hit the item is shifted so that the hit lines up, and its words are
    compared with the document's. Hits whose shifts differ by up to ``DRIFT``
    count together, so an inserted or left out word does not end a passage. The
    longest stretch of the item with at least 80% of its words equal is the
    overlap; it counts from ``PASSAGE_WORDS`` words on, or from half of a shorter
    item but at least ``MIN_WORDS``. Of several overlaps with one item the best
    stays. An item shorter than a mask counts when all its words stand in the
    document one after the other, even if it is a single word. Items with fewer
    than ``fewest_words`` words, and those without any, never match.
    """
    side = SideTables(docs.sparkSession, "decontamination")
    def hashed(column: str) -> Column:
        return F.transform(words(column), lambda w: F.hash(w))

    tests = items.select(F.col("item_id"), hashed("text").alias("item_words")).where(F.size("item_words") >= max(1, fewest_words))
    tests = side.keep(tests.distinct())
    short, tests = tests.where(F.size("item_words") < SPAN), tests.where(F.size("item_words") >= SPAN)
    test_seeds = side.keep(with_seeds(tests, "item_words", "item_at"))
    small = test_seeds.count() <= BROADCAST_SEEDS
    rows = docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("row"),
                       hashed(text_column).alias("doc_words"))
    found = (
        with_seeds(rows, "doc_words", "doc_at")
        .join(F.broadcast(test_seeds) if small else test_seeds, "seed")
        .select("doc_id", "row", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    close = Window.partitionBy("row", "item_id").orderBy("shift").rangeBetween(0, DRIFT)
    found = side.keep(found.select("doc_id", "row", "item_id", F.collect_set("shift").over(close).alias("shifts")))

    same = F.transform("item_words", lambda word, at: F.exists(
        "shifts", lambda shift: F.get("doc_words", at + shift).eqNullSafe(word)))
    # Only texts with a hit are cut into words again.
    hit = rows.drop("doc_id").join(found.select("row"), "row", "left_semi")
    aligned = (
        hit.join(found, "row").join(tests, "item_id")
        .select("doc_id", "row", "item_id", F.size("item_words").alias("item_length"), longest_stretch(same).alias("stretch"))
        .select("doc_id", "row", "item_id", "item_length", F.col("stretch.equal").alias("equal_words"),
                F.col("stretch.words").alias("overlap_words"))
        .where((F.col("overlap_words") >= MIN_WORDS)
               & (F.col("overlap_words") >= F.least(F.lit(PASSAGE_WORDS), F.col("item_length") / 2)))
    )
    lengths = [r.n for r in short.select(F.size("item_words").alias("n")).distinct().collect()]
    if lengths:
        aligned = aligned.select("doc_id", "row", "item_id", "equal_words", "overlap_words").unionByName(
            whole_copies(rows, short, lengths))
    return side.keep_last(aligned.groupBy("doc_id", "row", "item_id").agg(
        F.max(F.struct("equal_words", "overlap_words")).alias("best")
    ).select("doc_id", "row", "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, items: DataFrame, fewest_words: int = 1) -> DataFrame:
    """The rows of ``docs`` that repeat no passage of ``items``, with the columns of ``docs``.

    An item of one common word takes out every document with that word; ``fewest_words`` leaves such items aside.
    """
    return without_rows(docs, overlaps(docs, items, fewest_words=fewest_words))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark items that it repeats."""
    docs = read_table(spark, root, "documents")
    hits = overlaps(docs, read_table(spark, root, "benchmark")).groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"), F.max("equal_words").alias("equal_words"))
    none = F.array().cast("array<bigint>")
    return docs.select("doc_id", row_key().alias("row")).join(hits, "row", "left").select(
        "doc_id", F.col("items").isNotNull().alias("contaminated"), F.coalesce("items", none).alias("items"),
        F.coalesce("equal_words", F.lit(0)).alias("equal_words"))
