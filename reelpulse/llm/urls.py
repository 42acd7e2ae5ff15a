"""URL filter: editors' rules first, then a model that reads the words in an address.

Host names run words together.  A unigram model of the pages' own words splits them by
Viterbi's algorithm, and a multinomial naive Bayes model scores the words of host and
path.  It learns from the pages whose hosts hold a known unwanted word, so that it also
finds hosts that share only other words with them.

The vocabulary stays a distributed table: it is joined with the pieces of each distinct
host label, and only words found in a label reach the task that splits it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.tables import join_found, map_rows, save
from reelpulse.sources.tables import read_table

LONGEST_WORD = 20
LONGEST_LABEL = 63  # longer ones are not legal in a host name, and stay whole
BUCKETS = 65_536
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words that name what web corpora leave out: gambling, adult pages, drug sales, advertising, spam.
UNWANTED = ("adult", "ads", "adserver", "bet", "bets", "betting", "casino", "clickbait", "escort", "gambling", "jackpot",
            "lottery", "malware", "payday", "pharma", "pharmacy", "phishing", "pills", "poker", "popup", "porn", "roulette",
            "sex", "slots", "spam", "spyware", "torrent", "viagra", "warez", "xxx")


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str     # fits itself and all subdomains
    path: str     # a path must start with it


PAGE_RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
              Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty if it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null; of equally long ones, that
    with the longer host."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over a column of texts: runs of up to ``LONGEST_WORD`` letters, in lower case."""
    words = F.regexp_extract_all(F.lower(F.coalesce(texts.columns[0], F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    return (texts.select(F.explode(words).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def best_split(label: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The likeliest way to cut ``label`` into words.  ``costs`` has -log10 of the share of
    each known word; an unknown piece costs ``unknown`` and one more per letter."""
    best: list[tuple[float, list[str]]] = [(0.0, [])]
    for end in range(1, len(label) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            piece = label[start:end]
            ways.append((best[start][0] + costs.get(piece, unknown + len(piece)), start, piece))
        cost, start, piece = min(ways)
        best.append((cost, [*best[start][1], piece]))
    return best[-1][1]


def split_labels(labels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(label, words) for the distinct host labels in ``labels`` (label)."""
    total = vocabulary.agg(F.sum("n")).first()[0] or 1
    size = F.length("label")
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda start: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), size - start + 1)), lambda n: F.substring("label", start, n))))
    short = labels.where(size.between(1, LONGEST_LABEL))
    # At most LONGEST_WORD words per letter of the label, so a group is small.
    known = (short.select("label", F.explode(F.array_distinct(pieces)).alias("word")).join(vocabulary, "word")
             .groupBy("label").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("counts")))

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for label, words, counts in read:
            costs = {w: math.log10(total / n) for w, n in zip(words or [], counts or [])}
            yield label, best_split(label, costs, math.log10(total)) if len(label) <= LONGEST_LABEL else [label]

    return map_rows(labels.join(known, "label", "left").select("label", "known", "counts"), rows,
                    "label string, words array<string>")


def split_hosts(hosts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(host, words) for the distinct hosts in ``hosts`` (host).  The last part of a host, its
    top-level domain, says nothing about the site and is left out."""
    name = F.regexp_replace("host", r"\.[^.]*$", "")
    labels = save(hosts.select("host", F.posexplode(F.split(name, r"[^\p{L}\p{N}]+")).alias("at", "label"))
                  .where("label <> ''"), "host-labels")
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    split = save(split_labels(counts.select("label"), vocabulary).join(counts, "label"), "split-labels")
    return join_found(labels, split, "label", "n", "host").groupBy("host").agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("at", "words")))["words"]).alias("words"))


def train(pages: DataFrame, smoothing: float = 0.1) -> tuple[np.ndarray, float]:
    """For each hashed word, the log of its share in unwanted addresses over its share in others,
    and the log of how many addresses there are of each kind, from all rows of (buckets, unwanted)."""
    counts = np.zeros((BUCKETS, 2))
    found = pages.select("unwanted", F.explode("buckets").alias("bucket")).groupBy("bucket", "unwanted").count()
    for bucket, unwanted, n in found.collect():  # two rows per bucket at most
        counts[bucket, int(unwanted)] = n
    totals = np.ones(2)
    for unwanted, n in pages.groupBy("unwanted").count().collect():
        totals[int(unwanted)] += n
    # Both kinds are smoothed toward all addresses, so a word says nothing until one kind favours it.
    used = counts.any(axis=1)
    overall = counts[used].sum(axis=1, keepdims=True) / max(counts.sum(), 1)
    extra = smoothing * len(overall)
    weights = np.zeros(BUCKETS)
    weights[used] = np.diff(np.log((counts[used] + extra * overall) / (counts.sum(axis=0) + extra)))[:, 0]
    return weights, float(np.log(totals[1] / totals[0]))


def filter_urls(pages: DataFrame, vocabulary: DataFrame, rules: tuple[Rule, ...] = (),
                unwanted: tuple[str, ...] = UNWANTED, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: the id, host, path, rule (null if none fits), verdict (allow or
    block) and score (log odds that the address is unwanted).

    The longest rule that fits decides; without one, a positive score blocks.
    ``vocabulary`` (word, n) has word counts for splitting host names; ``unwanted`` words mark
    the pages that the model learns from, and count as words that a hundred thousandth of all
    text consists of.  Null and odd addresses have an empty host and path and are allowed
    unless the model blocks nearly everything.  Repeated rows are judged alike; other columns
    are ignored."""
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url_col))
    rows = save(pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")), "addresses")
    share = (vocabulary.agg(F.sum("n")).first()[0] or 0) // 100_000 + 1
    vocabulary = vocabulary.select("word", "n").union(spark.createDataFrame(
        [(w, share) for w in unwanted], "word string, n long")).groupBy("word").agg(F.sum("n").alias("n"))
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    words = save(hosts.join(split_hosts(hosts, vocabulary), "host", "left"), "host-words")

    in_path = F.regexp_extract_all(F.lower("path"), F.lit(r"\p{L}+"), F.lit(0))
    in_host = F.coalesce("words", F.array().cast("array<string>"))
    buckets = F.transform(F.concat(in_host, in_path), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))
    read = save(join_found(rows, words, "host", "n", "id").select(
        "id", "host", "path", buckets.alias("buckets"),
        F.arrays_overlap(in_host, F.array(*[F.lit(w) for w in unwanted])).alias("unwanted")), "address-words")
    held = spark.sparkContext.broadcast(train(read))

    def score(batches: Iterator[tuple]) -> Iterator[tuple]:
        weights, prior = held.value
        for *row, buckets in batches:
            yield *row, float(weights[buckets].sum() + prior)

    kind = dict(pages.select(F.col(id_col).alias("id")).dtypes)["id"]
    scored = map_rows(read.select("id", "host", "path", "buckets"), score, f"id {kind}, host string, path string, score double")
    decided = scored.withColumn("decided", longest_rule(F.col("host"), F.col("path"), rules))
    return decided.select(F.col("id").alias(id_col), "host", "path", F.col("decided.rule").alias("rule"), F.coalesce(
        "decided.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")


def run_filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every page's address; the vocabulary is the pages' visible text."""
    pages = read_table(spark, tables_dir, "pages")
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")
    return filter_urls(pages, save(count_words(pages.select(visible.alias("text"))), "page-words"), PAGE_RULES)
