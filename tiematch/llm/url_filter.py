"""Allow or block web addresses: by rules, else by the words in them.

Names in addresses run words together (``freebets``). A unigram model of the words
on the pages themselves splits them by the Viterbi algorithm, but only into words
that stand on the pages: a name that such words don't cover whole (``sloan``) stays
one word. A multinomial naive Bayes model then scores the words of host and path.

Its first labels come from a short list of terms for unwanted sites. An
address with a term as a whole name of its host (``free-bets``, not ``freebets``) is an
example to block, and each term counts once more as such; all others are examples to
allow. The score alone decides, for the examples too, unless a rule fits.

A word's odds compare how often it stands in each class with how often it would if
it were as common there as in all addresses, with one more of both. That a word is
missing from the examples to block says nothing where less than one was to be
expected. So ordinary words count for next to nothing, however few the examples.

An address without ``://`` (or NULL) has an empty host and path, matches no rule and
is judged by the prior alone. Names may have any length. Repeated pages are each
judged; empty tables give no row; other columns are ignored.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiematch.llm.tables import save, words_of
from tiematch.session import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Terms for gambling, adult, drug-selling, tracking and spam sites.
UNWANTED = [
    "adult", "ads", "bet", "bets", "casino", "escort", "gambling", "jackpot", "loan", "loans", "pharma", "pills",
    "poker", "porn", "sex", "slots", "spam", "track", "tracker", "viagra", "warez", "xxx",
]
# Letters of the words that a longer name may be split into. A name as a whole may be a word of any length.
SHORTEST_PART, LONGEST_PART = 3, 24


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.when(F.locate("://", url) > 0, F.expr("substr(url, locate('://', url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule whose host is the address's host or a parent of it and whose path starts the address's."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        result = F.when(fits, F.lit(rule)).otherwise(result)
    return result


def split_name(name: str, pieces: list[tuple[int, int, int]], total: int) -> list[str]:
    """The likeliest split of a name into known words, given as (start, length, count); the name itself if none covers it."""
    ends: dict[int, list[tuple[int, float]]] = {}
    for start, length, count in pieces:
        ends.setdefault(start + length, []).append((start, math.log(total / count)))
    best: dict[int, tuple[float, int]] = {0: (0.0, 0)}
    for end in sorted(ends):
        ways = [(best[start][0] + cost, start) for start, cost in ends[end] if start in best]
        if ways:
            best[end] = min(ways)
    if len(name) not in best:
        return [name]
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each word of letters stands in the visible text of the pages."""
    text = F.lower(F.regexp_replace(F.col("html"), r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;|[\d\p{Punct}]", " "))
    return pages.select(F.explode(words_of(text)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def name_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All parts of each name that may be words, and the name itself."""
    for batch in batches:
        for key, name in zip(batch.column("name_id").to_pylist(), batch.column("name").to_pylist()):
            size = len(name)
            spans = [(i, k) for i in range(size) for k in range(SHORTEST_PART, min(LONGEST_PART, size - i) + 1) if k < size]
            starts, lengths = zip((0, size), *spans)
            words = [name[i : i + k] for i, k in zip(starts, lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(words)), pa.array(starts), pa.array(lengths), pa.array(words)],
                ["name_id", "start", "length", "word"],
            )


def segment(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name`` and ``words`` for different names of letters, each looked up by all its parts."""
    counts = save(counts, "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 1
    names = save(names.withColumn("name_id", F.monotonically_increasing_id()), "different-names")
    parts = names.mapInArrow(name_parts, "name_id bigint, start bigint, length bigint, word string")
    found = parts.join(counts, "word").groupBy("name_id").agg(F.collect_list(F.struct("start", "length", "n")).alias("p"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [
                split_name(n, [(p["start"], p["length"], p["n"]) for p in ps or []], total)
                for n, ps in zip(batch.column("name").to_pylist(), batch.column("p").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return names.join(found, "name_id", "left").select("name", "p").mapInArrow(run, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the model's log odds ``score`` to block."""
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = save(urls.withColumn("id", F.monotonically_increasing_id()), "urls")
    # Names of the host without its last label, and of the path; numbers say nothing about a site.
    names = F.split(F.concat_ws("/", F.regexp_replace("host", r"\.?[^.]*$", ""), F.lower("path")), r"[^\p{L}]+")
    hosts = F.split(F.regexp_replace("host", r"\.?[^.]*$", ""), r"[^\p{L}]+")
    urls = save(urls.withColumn("bad", F.arrays_overlap(hosts, F.array(*map(F.lit, UNWANTED)))), "labelled-urls")
    named = urls.select("id", "bad", F.explode(F.array_distinct(names)).alias("name")).where("name <> ''")
    split = save(segment(named.select("name").distinct(), word_counts(pages)), "names")
    tokens = save(named.join(split, "name").select("id", "bad", F.explode("words").alias("word")), "url-words")
    counted = tokens.groupBy("word").agg(F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g"))
    weights = save(counted, "url-word-counts")
    n = weights.agg(F.coalesce(F.sum("b"), F.lit(0)).alias("b"), F.coalesce(F.sum("g"), F.lit(0)).alias("g")).first()
    labels = urls.agg(F.count_if("bad").alias("b"), F.count_if(~F.col("bad")).alias("g")).first()
    prior = math.log((labels["b"] + 1) / (labels["g"] + 1))
    share = (F.col("b") + F.col("g")) / F.lit(max(1, n["b"] + n["g"]))
    seen = {"b": F.col("b") + F.col("word").isin(UNWANTED).cast("int"), "g": F.col("g")}
    excess = {k: F.log((seen[k] + 1) / (share * F.lit(n[k]) + 1)) for k in "bg"}
    unseen = (seen["b"] == 0) & (share * F.lit(n["b"]) < 1)
    odds = F.when(unseen, 0.0).otherwise(excess["b"] - excess["g"])
    scores = tokens.join(weights.select("word", odds.alias("odds")), "word").groupBy("id").agg(F.sum("odds").alias("s"))
    judged = urls.join(scores, "id", "left").withColumn("score", F.coalesce("s", F.lit(0.0)) + prior)
    judged = judged.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    listed = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    verdict = F.coalesce(listed, F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address in parts, with the rule that fits it and the verdict."""
    return judge_urls(read_table(spark, data_dir, "pages"))
