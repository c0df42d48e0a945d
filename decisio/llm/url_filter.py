"""URL filter: a policy list first, then the ratio of two character language models.

URLs that the policy allows or blocks train one model each: variable-order
Markov models over characters with Witten-Bell smoothing, in which a context
that a class has never seen falls back to the next shorter one. Every other URL
gets the verdict of the model that explains it better, by its log-likelihood
difference per character against a threshold set on held-out URLs. All steps
are DataFrame expressions, joins and aggregates.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.llm.common import SideTables, read_table, text_of

POLICY = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
ORDER = 5  # characters in a window: four of context and the one they predict
START, END = "\x02", "\x03"
CHARACTERS = 256.0  # the flat distribution below order one spreads over so many
HELD_OUT = 5  # one URL in so many sets the threshold and trains nothing


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is NULL or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = text_of(rest)
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def scored_address(url: Column, host: Column) -> Column:
    """The whole URL, query and fragment included, with A-Z lower-cased up to the end of its host; NULL is empty."""
    url = text_of(url)
    at = F.instr(url, "://")
    end = F.when(at > 0, at + 2 + F.length(host)).otherwise(0)
    start = F.translate(F.substring(url, F.lit(1), end), string.ascii_uppercase, string.ascii_lowercase)
    return F.concat(start, F.substring(url, end + 1, F.length(url)))


def policy_rule(host: Column, path: Column, policy: tuple = POLICY) -> Column:
    """The longest rule that fits, as struct(length, rule, verdict), or NULL.

    A rule ``host/path`` fits its host and all subdomains when the URL's path
    starts with the rule's.
    """
    fits = []
    for verdict, rule in policy:
        name, slash, start = rule.partition("/")
        here = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(here, found))
    return F.array_max(F.array(*fits))


def windows(url: Column) -> Column:
    """Every character of the URL and its end mark, each with the context before it."""
    padded = F.concat(F.lit(START * (ORDER - 1)), url, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(url) + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))


def log_ratios(grams: DataFrame) -> DataFrame:
    """From windows with their ``allowed`` and ``blocked`` counts to ``gram, ratio``.

    ``ratio`` is log P(character | context) under the allowed model minus the
    same under the blocked one. Probabilities are built from order one upward.
    """
    tables = {ORDER: grams}
    for n in range(ORDER - 1, 0, -1):
        longer = tables[n + 1]
        tables[n] = longer.groupBy(F.substring("gram", 2, n).alias("gram")).agg(
            F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    lower = None
    for n in range(1, ORDER + 1):
        rows = tables[n].withColumn("context", F.substring("gram", 1, n - 1))
        seen = rows.groupBy("context").agg(
            *(F.sum(c).alias(f"{c}_total") for c in ("allowed", "blocked")),
            *(F.sum((F.col(c) > 0).cast("long")).alias(f"{c}_kinds") for c in ("allowed", "blocked")),
        )
        rows = rows.join(seen, "context")
        if lower is None:
            rows = rows.withColumns({f"{c}_below": F.lit(1 / CHARACTERS) for c in ("allowed", "blocked")})
        else:
            rows = rows.withColumn("shorter", F.substring("gram", 2, n - 1)).join(lower, "shorter")

        def smoothed(c: str) -> Column:
            kinds, total = F.col(f"{c}_kinds"), F.col(f"{c}_total")
            mixed = (F.col(c) + kinds * F.col(f"{c}_below")) / (total + kinds)
            return F.when(total > 0, mixed).otherwise(F.col(f"{c}_below"))

        level = rows.select("gram", smoothed("allowed").alias("allowed_below"), smoothed("blocked").alias("blocked_below"))
        lower = level.withColumnRenamed("gram", "shorter")
    return level.select("gram", F.log(F.col("allowed_below") / F.col("blocked_below")).alias("ratio"))


def balanced_threshold(scores: DataFrame) -> float:
    """The score at which held-out allowed and blocked URLs lie equally many deviations away."""
    known = {r.known: r for r in scores.where("held_out AND known IS NOT NULL").groupBy("known").agg(
        F.avg("score").alias("mean"), F.coalesce(F.stddev_pop("score"), F.lit(0.0)).alias("spread")).collect()}
    if len(known) < 2:
        return 0.0
    allow, block = known["allow"], known["block"]
    spread = allow.spread + block.spread
    if not math.isfinite(spread) or spread == 0:
        return (allow.mean + block.mean) / 2
    return (allow.mean * block.spread + block.mean * allow.spread) / spread


def judge_urls(pages: DataFrame, policy: tuple = POLICY) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    The rule's verdict stands where a rule fits; elsewhere ``score`` (mean log
    ratio per character of the whole URL, higher is more like allowed URLs)
    decides, and a tie with the threshold allows. Without policy hits of both
    kinds the threshold is zero. NULL URLs have an empty host and path and are
    scored as the empty text.
    """
    side = SideTables(pages.sparkSession, "url-filter")
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), scored_address(F.col("url"), host).alias("address"))
    parts = parts.withColumn("found", policy_rule(F.col("host"), F.col("path"), policy))
    address = F.col("address")
    held_out = F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0
    addresses = parts.groupBy("address").agg(F.first("found.verdict").alias("known"), F.count(F.lit(1)).alias("pages"))
    addresses = addresses.withColumn("held_out", held_out)
    counted = addresses.select("known", "held_out", "pages", F.explode(windows(address)).alias("gram"))

    def learns(verdict: str) -> Column:
        return F.when((F.col("known") == verdict) & ~F.col("held_out"), F.col("pages")).otherwise(0)

    grams = side.keep(counted.groupBy("gram").agg(
        F.sum(learns("allow")).alias("allowed"), F.sum(learns("block")).alias("blocked")))
    ratios = side.keep(log_ratios(grams))
    scores = side.keep(
        addresses.select("address", "known", "held_out", F.explode(windows(address)).alias("gram"))
        .join(ratios, "gram")
        .groupBy("address", "known", "held_out")
        .agg(F.avg("ratio").alias("score"))
    )
    side.drop(scores)
    threshold = balanced_threshold(scores)
    learned = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return parts.join(scores.select("address", "score"), "address", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learned).alias("verdict"), "score",
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, root, "pages"))
