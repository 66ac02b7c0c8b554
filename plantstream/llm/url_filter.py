"""Judge URLs by rules and by listed hosts, with a cascade of Bloom filters.

A Bloom filter lets a few keys through that it doesn't hold.  The keys of a whole corpus are
known, so a second filter can hold exactly those, a third one the listed keys that the second
lets through, and so on until no key is wrong.  Each row is then judged exactly by testing its
own keys: no join, and nothing moves between tasks.

Defined cases: a null URL, or one without ``://``, has an empty host and path; no rule fits it
and it is allowed.  Of two fitting rules, the one with the longer text wins, then the longer
host, then the one that blocks.  Repeated rows are judged alike, and other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.session import materialize

#: Bits of a filter for each key that it holds.  Two of them are set.
BITS_PER_KEY = 16
#: Largest filter that is sent to the tasks, 128 MB.  Longer lists are joined instead.
MAX_BITS = 1 << 30

#: Hosts with one of these words in their name are unwanted.
UNWANTED_WORDS = (
    "ads adult bet bets betting casino escort gambling pills poker porn sex slots spam viagra warez xxx"
)

#: (host, path, verdict) of the rules.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """What follows ``://``, up to the path, query or fragment, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


@dataclass(frozen=True)
class Level:
    """One filter: a table with a single row, whose ``words`` are the filter's bits."""

    words: DataFrame
    bits: int
    number: int

    def slots(self, key: Column) -> list[Column]:
        """The key's two bits.  Each level spreads keys anew."""
        spread = F.xxhash64(key, F.lit(self.number))
        return [x.bitwiseAND(F.lit(self.bits - 1)) for x in (spread, F.shiftrightunsigned(spread, 32))]

    def passes(self, key: Column) -> Column:
        words = self.words.scalar()
        bits = [
            F.getbit(F.get(words, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int"))
            for slot in self.slots(key)
        ]
        return reduce(Column.__and__, (bit == 1 for bit in bits))


def _fill(keys: DataFrame, bits: int, number: int) -> Level:
    """Filter of the given size that holds every ``key``."""
    level = Level(keys, bits, number)
    slot = F.explode(F.array(*level.slots(F.col("key"))))
    found = (
        keys.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("id"))
        .agg(F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("word"))
    )
    every = keys.sparkSession.range(max(bits // 64, 1)).join(found, "id", "left")
    row = every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0)).alias("word")))).alias("all"))
    return Level(materialize(row.select(F.col("all.word").alias("words")), "filter"), bits, number)


@dataclass(frozen=True)
class Cascade:
    """Filters that in turn hold listed keys and keys wrongly let through so far."""

    levels: list[Level]

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first filter that stops it tells."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.passes(key), answer).otherwise(F.lit(level.number % 2 == 1))
        return answer


def build_cascade(universe: DataFrame, max_bits: int = MAX_BITS) -> Cascade | None:
    """Cascade that is exact for all keys of ``universe`` (key, listed; each key once).
    None if a filter would exceed ``max_bits``."""
    inside, outside = universe.where("listed").select("key"), universe.where("NOT listed").select("key")
    levels = []
    while True:
        bits = 1 << max(6, (inside.count() * BITS_PER_KEY - 1).bit_length())
        if bits > max_bits:
            return None
        levels.append(_fill(inside, bits, len(levels)))
        wrong = materialize(outside.where(levels[-1].passes(F.col("key"))), "wrongly-passed")
        if wrong.isEmpty():
            return Cascade(levels)
        inside, outside = wrong, inside


def _fitting(shapes: list[tuple[int, int]]) -> list[Column]:
    """The texts of all rules that would fit a row: ends of its host with as many labels,
    followed by starts of its path with as many characters, as some rule has."""
    return [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, n)) for labels, n in shapes]


def _named(keys: list[Column], kind: str) -> list[Column]:
    return [F.concat(F.lit(f"{kind} "), key) for key in keys]


def unwanted_hosts(hosts: DataFrame, words: str = UNWANTED_WORDS) -> DataFrame:
    """The rows whose ``host`` has one of the words in its name."""
    parts = F.split("host", "[^a-z0-9]+")
    return hosts.where(F.arrays_overlap(parts, F.array(*(F.lit(w) for w in words.split()))))


def judge_urls(pages: DataFrame, rules: DataFrame, words: str = UNWANTED_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """page_id, host, path, rule and verdict of each page.

    ``rules`` (host, path, verdict) hold for a host and its subdomains, and for paths that
    start with the rule's.  A page that no rule fits is blocked if its host is unwanted."""
    rules = rules.select(
        F.concat_ws(" ", "verdict", F.concat("host", "path")).alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.char_length("path").alias("n"),
    )
    shapes = [tuple(row) for row in rules.select("labels", "n").distinct().collect()]
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    fitting = _fitting(shapes)
    keys = [*_named(fitting, "block"), *_named(fitting, "allow")]
    hosts = judged.select("host").distinct()
    listed = rules.select("key").unionByName(
        unwanted_hosts(hosts, words).select(F.concat(F.lit("host "), "host").alias("key"))
    )
    found = judged.select(F.explode(F.array(*keys).cast("array<string>")).alias("key")).unionByName(
        hosts.select(F.concat(F.lit("host "), "host").alias("key"))
    )
    universe = found.distinct().join(listed.distinct().withColumn("listed", F.lit(True)), "key", "left")
    universe = materialize(universe.select("key", F.coalesce("listed", F.lit(False)).alias("listed")), "url-keys")
    cascade = build_cascade(universe, max_bits)
    if cascade is None:
        return _judge_by_join(judged, universe.where("listed").select("key"), keys)
    none = F.lit(None).cast(RULE_FOUND)
    best = F.array_max(F.array(none, *(F.when(cascade.holds(key), _as_rule(key)) for key in keys)))
    return _verdicts(judged.withColumn("best", best), cascade.holds(F.concat(F.lit("host "), "host")))


def _judge_by_join(judged: DataFrame, listed: DataFrame, keys: list[Column]) -> DataFrame:
    """The same for lists that are too long to be sent to every task."""
    urls = judged.select("host", "path").distinct()
    every = F.explode(F.array(*keys, F.concat(F.lit("host "), "host")))
    of_host = F.startswith("key", F.lit("host "))
    found = urls.select("host", "path", every.alias("key")).join(listed, "key").groupBy("host", "path").agg(
        F.max(F.when(~of_host, _as_rule(F.col("key")))).alias("best"), F.bool_or(of_host).alias("unwanted")
    )
    return _verdicts(judged.join(found, ["host", "path"], "left"), F.coalesce("unwanted", F.lit(False)))


#: A rule that fits a row.  Of several, the greatest wins.
RULE_FOUND = "struct<n: int, host: int, verdict: string, rule: string>"


def _as_rule(named: Column) -> Column:
    """The rule that a key names, as ``RULE_FOUND``."""
    kind, text = F.substring(named, 1, 5), F.substr(named, F.lit(7))
    host = F.char_length(F.substring_index(text, "/", 1))
    return F.struct(F.char_length(text).alias("n"), host.alias("host"), kind.alias("verdict"), text.alias("rule"))


def _verdicts(judged: DataFrame, unwanted: Column) -> DataFrame:
    own = F.when(unwanted, F.lit("block")).otherwise(F.lit("allow"))
    return judged.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", own).alias("verdict")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page of a folder, judged by ``RULES`` and ``UNWANTED_WORDS``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
