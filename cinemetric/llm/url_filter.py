"""Allow or block URLs by host rules, and else by the words in their names.

Host names run words together.  A unigram model, counted in all hosts and paths,
finds the likeliest split, and
multinomial naive Bayes scores the words of host and path.  Its training
examples are the hosts themselves: those named with a telling word are
unwanted, and their other words are learned from that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import exp, log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.tables import stored

#: Words that mark a host as unwanted.
UNWANTED = frozenset(
    "casino casinos poker bet bets betting gambling slots jackpot lottery porn porno sex sexy xxx adult nude escort escorts pill pills viagra cialis pharmacy "
    "spam spammer phishing scam malware warez crack cracked ads adserver adserving doubleclick tracker clickbait payday loans".split()
)
#: Further words common in host names, the more frequent first: what is known before any are counted.
COMMON = (
    "the of and to in for on with my your new best free online web site blog news shop store home world net info life live art music game games play video "
    "photo book books travel food health sport sports school science tech data code cloud mail host car cars city club team group media press daily times "
    "post today local global green blue red black white big small top first one all super smart easy quick fast cheap good great real true win winner money "
    "cash deal deals sale price buy market trade bank work job jobs help guide tips how learn study kids baby family women men love farm garden house track "
    "page link search find directory forum wiki open source project lab labs studio design digital mobile app apps software system network center point box "
    "zone land x"
).split()

Rule = tuple[str, str, str]
#: Host (with its subdomains), start of the path, and verdict.
RULES: tuple[Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_LETTERS = r"\p{L}+"
#: How many counted words the words known beforehand weigh as much as.
PRIOR_WORDS = 10_000
#: The most characters that a part of a host name can have.
LABEL_LENGTH = 63
_COSTS = {w: log(i + 2) + 4 for i, w in enumerate([*COMMON, *sorted(UNWANTED)])}


def split_words(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """The likeliest split of a lower-case name into words; unknown stretches stay whole.

    ``counts`` has how often the name's substrings occur as words among ``total`` words.
    """
    shares = {w: PRIOR_WORDS * exp(-cost) for w, cost in _COSTS.items() if w in name}
    costs = {w: log((total + PRIOR_WORDS) / (counts.get(w, 0) + shares.get(w, 0.0))) for w in shares.keys() | counts.keys()}
    longest = max(map(len, costs), default=0)
    best: list[tuple[float, int, bool]] = [(0.0, 0, True)]  # cost so far, start of the last part, whether it is a known word
    unknown: list[tuple[float, int]] = [(9.0, 0)]  # cheapest way to be inside an unknown stretch, and its start
    for end in range(1, len(name) + 1):
        cost, start = unknown[-1]
        unknown[-1] = cost + 3.0, start
        choice = (*unknown[-1], False)
        for begin in range(max(0, end - longest), end):
            word = costs.get(name[begin:end])
            if word is not None and best[begin][0] + word < choice[0]:
                choice = best[begin][0] + word, begin, True
        best.append(choice)
        if choice[2] and choice[0] + 9.0 < unknown[-1][0]:
            unknown[-1] = choice[0] + 9.0, end
    parts, end = [], len(name)
    while end:
        begin = best[end][1]
        parts.append(name[begin:end])
        end = begin
    return parts[::-1]


def url_parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(F.col(url), whole, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule (host and path) and verdict, or null."""

    def add(otherwise: Column, rule: Rule) -> Column:
        name, start, verdict = rule
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        return F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(otherwise)

    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return reduce(add, sorted(rules, key=lambda r: len(r[0] + r[1])), none)


def host_words(hosts: DataFrame, in_paths: DataFrame) -> DataFrame:
    """The distinct words of every host: (host, word).

    Words are counted once per part of a host name and once per host with them
    in a path.  A name's own occurrences don't make it a word.
    """
    labels = hosts.select("host", F.explode(F.split("host", r"\.")).alias("label"))
    names = labels.select("host", "label", F.explode(F.regexp_extract_all("label", F.lit(_LETTERS), F.lit(0))).alias("name"))
    own = names.select("label", F.col("name").alias("word")).distinct().select("word", F.lit(1).alias("labels"), F.lit(0).alias("paths"))
    others = in_paths.select("host", F.substring("word", 2, 2**31 - 1).alias("word")).distinct().select("word", F.lit(0).alias("labels"), F.lit(1).alias("paths"))
    counts = stored(own.union(others).groupBy("word").agg(F.sum("labels").alias("labels"), F.sum("paths").alias("paths")), "name-words")
    total = counts.agg(F.sum(F.col("labels") + F.col("paths"))).first()[0] or 0

    distinct = names.select("name").distinct()
    pieces = F.expr(
        "array_distinct(flatten(transform(sequence(1, length(name)), i -> "
        f"transform(sequence(1, least({LABEL_LENGTH}, length(name) - i + 1)), n -> substring(name, i, n)))))"
    )
    itself = F.when(F.col("word") == F.col("name"), F.least("labels", F.lit(1)) + F.least("paths", F.lit(1))).otherwise(0)
    known = distinct.select("name", F.explode(pieces).alias("word")).join(counts, "word")
    known = known.select("name", "word", (F.col("labels") + F.col("paths") - itself).alias("n")).where("n > 0")
    known = known.groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, words: pd.Series, numbers: pd.Series) -> pd.Series:
        counted = ({} if w is None else dict(zip(w, n, strict=True)) for w, n in zip(words, numbers, strict=True))
        return pd.Series([split_words(name, c, total) for name, c in zip(names, counted, strict=True)])

    found = stored(distinct.join(known, "name", "left").select("name", split("name", "known.word", "known.n").alias("words")), "split-names")
    return names.join(found, "name").select("host", F.explode("words").alias("word")).distinct()


def path_words(urls: DataFrame) -> DataFrame:
    """The distinct words of every path, marked with a slash: (host, path, word)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("path"), F.lit(_LETTERS), F.lit(0)))
    return urls.select("host", "path", F.explode(words).alias("word")).withColumn("word", F.concat(F.lit("/"), "word"))


def fit_word_scores(hosts: DataFrame, words: DataFrame) -> tuple[float, DataFrame]:
    """Naive Bayes from distinct (host) and (host, word) rows: the prior log odds of being unwanted, and (word, score) for every word.

    Every host counts once per word, however many pages it has.
    """
    bad_hosts = words.where(F.col("word").isin(*UNWANTED)).select("host").distinct().withColumn("bad", F.lit(1))
    counts = [F.count("bad").alias("bad"), F.count_if(F.col("bad").isNull()).alias("good")]
    marked = stored(words.join(bad_hosts, "host", "left").groupBy("word").agg(*counts), "word-counts")
    bad_n, good_n = hosts.join(bad_hosts, "host", "left").agg(*counts).first()
    bad, good, kinds = (n or 0 for n in marked.agg(F.sum("bad"), F.sum("good"), F.count("*")).first())
    score = F.log((F.col("bad") + 1) / F.lit(float(max(1, bad + kinds)))) - F.log((F.col("good") + 1) / F.lit(float(max(1, good + kinds))))
    return log((bad_n + 1) / (good_n + 1)), marked.select("word", score.alias("score"))


def judge_urls(pages: DataFrame, url_col: str = "url", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return (row, host, path, rule, verdict) per row, with each whole row as a struct.

    The longest fitting rule decides; where none fits, the words do.  Without
    words, and so for null or malformed URLs, the verdict is ``allow``.
    """
    host, path = url_parts(url_col)
    row = F.struct(*[pages[c] for c in pages.columns]).alias("row")
    urls = pages.select(row, host.alias("host"), path.alias("path"))
    distinct = stored(urls.select("host", "path").distinct(), "urls")
    hosts = distinct.select("host").distinct()
    in_paths = path_words(distinct)
    in_hosts = stored(host_words(hosts, in_paths), "host-words")
    prior, scores = fit_word_scores(hosts, in_hosts.union(in_paths.select("host", "word").distinct()))

    by_host = in_hosts.join(scores, "word").groupBy("host").agg(F.sum("score").alias("host_score"))
    by_path = in_paths.join(scores, "word").groupBy("host", "path").agg(F.sum("score").alias("path_score"))
    total = F.coalesce("host_score", F.lit(0.0)) + F.coalesce("path_score", F.lit(0.0))
    known = F.col("host_score").isNotNull() | F.col("path_score").isNotNull()
    judged = distinct.join(by_host, "host", "left").join(by_path, ["host", "path"], "left")
    unwanted = judged.where(known & (total + prior > 0)).select("host", "path", F.lit("block").alias("by_words"))

    found = urls.join(unwanted, ["host", "path"], "left").withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("found.verdict", "by_words", F.lit("allow"))
    return found.select("row", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page's URL, and the rule that says so, if any."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).select("row.page_id", "host", "path", "rule", "verdict")
