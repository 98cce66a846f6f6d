"""Find and mask secrets in texts, with a trigram index in front of the patterns.

Each pattern implies a Boolean query over trigrams.  An inverted index of
those trigrams names the documents that can match; only there is the pattern
itself run.  A pattern without mandatory trigrams is run on every document.
All work is done by SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.secret_rules import BASE_RULES, SERVICE_RULES, Rule, trigram_query
from cinemetric.session import checkpointed

RULES = BASE_RULES + SERVICE_RULES
MASK = "[secret]"


def trigram_index(docs: DataFrame, id_col: str, text_col: str, trigrams: Sequence[str]) -> DataFrame:
    """Postings (gram, id): which of the given trigrams occur in a text, regardless of case."""
    text = F.col("lowered")
    present = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(g)), F.lit(g)) for g in trigrams]))
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("lowered"))
    return lowered.select("id", F.explode(present).alias("gram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Intersect postings: (id, kinds) for the documents that satisfy a kind's trigram query."""
    clauses = [(kind, i, gram, len(clause)) for kind, query in queries.items() for i, clause in enumerate(query) for gram in sorted(clause)]
    wanted = index.sparkSession.createDataFrame(clauses, "kind string, clause int, gram string, size int")
    met = index.distinct().join(F.broadcast(wanted), "gram").groupBy("id", "kind", "clause", "size").count().where("count = size")
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, order: int, found: Column) -> Column:
    """The matches as (start, order, end, kind), from their lengths and those of the gaps between them."""
    gaps = F.split(text, rule.pattern, -1)
    sizes = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), found.alias("match"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(done: Column, item: Column) -> Column:
        start = done["at"] + item["gap"]
        end = start + F.coalesce(item["match"]["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.coalesce(item["match"]["part"] >= rule.min_length, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(sizes, start, add, lambda done: done["spans"])).otherwise(none)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """All secrets of every text, found leftmost and without overlaps for each rule.

    Returns (row, text, spans) per row of ``docs``: the whole row as a struct,
    its text (null: empty), and an array of (start, rank, end, kind) sorted by
    start and then by the order of the rules.  Positions count code points;
    the end is exclusive.  Rows with equal or null ids are searched like any
    others.  An empty table gives an empty one.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({g for query in indexed.values() for clause in query for g in clause})
    possible = checkpointed(candidates(trigram_index(docs, id_col, text_col, trigrams), indexed)).withColumnRenamed("id", "found_id")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"), F.col(id_col).alias("id"))
    rows = rows.join(possible, rows["id"].eqNullSafe(possible["found_id"]), "left")

    matches = []
    for i, rule in enumerate(rules):
        whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        part = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
        sized = F.zip_with(whole, part, lambda w, p: F.struct(F.length(w).alias("size"), F.length(p).alias("part")))
        none = F.array().cast("array<struct<size:int,part:int>>")
        searched = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.lit(True)
        matches.append(F.when(searched, sized).otherwise(none).alias(f"found_{i}"))
    rows = rows.select("row", "text", *matches)
    spans = [_spans(F.col("text"), rule, i, F.col(f"found_{i}")) for i, rule in enumerate(rules)]
    return rows.select("row", "text", F.array_sort(F.concat(*spans)).alias("spans"))


def _written(spans: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by one mask."""

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        grown = F.when(span["start"] >= done["at"], F.concat(done["text"], gap, F.lit(MASK))).otherwise(done["text"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), grown.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_col: str = "n_chars") -> DataFrame:
    """The same table with secrets masked, and the text's size, if there is such a column, counted anew.

    Rows without a secret, and null texts, stay exactly as they are.
    """
    found = secret_spans(docs, id_col, text_col)
    changed = F.size("spans") > 0
    found = found.select("row", changed.alias("changed"), F.when(changed, masked(F.col("text"), F.col("spans"))).alias("text"))
    new = {text_col: F.col("text"), size_col: F.length("text").cast(dict(docs.dtypes).get(size_col, "long"))}
    return found.select(*[F.when(F.col("changed"), new[c]).otherwise(F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind it has, a digest of those, and where all secrets are."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = _written(F.filter("spans", lambda s: s["rank"] < len(BASE_RULES)))
    return found.select("row.doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(basic, 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
