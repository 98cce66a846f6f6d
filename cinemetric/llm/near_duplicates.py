"""Near-duplicate documents: MinHash signatures joined under a Hamming distance.

A document's set holds its distinct five-word shingles, and documents are
linked when their sets' Jaccard similarity is 0.75 or more.  The search never
compares all pairs:

1. Every distinct set gets a signature of 50 MinHash values of 11 bits, in ten
   chunks of five.  Two signatures that differ in at most 19 places have, by
   the pigeonhole principle, a chunk with at most one difference.  So each
   chunk is filed under its five variants with one value left out, and every
   such pair meets under at least one of these keys.  (More distant pairs may
   meet too: of pairs with a similarity of exactly 0.75, one in 20,000 doesn't.)
2. Under each key, sets are first compared with one hub only, the set that shares
   its keys with most others.  That is most likely the text that the others were
   copied from, so large groups of near copies are settled in linear work.
3. Sets that share a key but are still in different components are compared
   pair by pair.  Where many sets share a key without being alike, because a
   widespread passage fills much of each, candidates are found by their rarest
   shingles instead, which misses no link.  Together the steps confirm or
   refute every candidate link that could join two components.

Similarities are computed on the full sets of the two whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.components import connected_components
from cinemetric.llm.tables import stored
from cinemetric.llm.words import mixed, shingles
from cinemetric.session import checkpointed

SHINGLE_WORDS = 5
MIN_SIMILARITY = 75  # per cent
CHUNKS, VALUES, BITS = 10, 5, 11
#: Signatures of pairs with the least similarity differ in 12.5 of 50 places on average;
#: fewer than one in a million of them differ in more than this.
MAX_DISTANCE = 28
#: Keys with more sets than this, in several components, give way to an exact search by rare shingles.
CROWD = 50
#: Members of one hub go to tasks in groups of about this many.
GROUP_ROWS = 2000

_CHUNK_NAMES = [f"c{i}" for i in range(CHUNKS)]
_SEEDS = np.random.default_rng(7).integers(1, 2**63, CHUNKS * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = sum(1 << (BITS * i) for i in range(VALUES))


def _signature(items: np.ndarray) -> list[int]:
    """The chunks of a set's signature, each with its values packed into one integer."""
    starts = range(0, len(items), 1 << 14)
    least = np.min([(_SEEDS[:, None] * items[i : i + (1 << 14)]).min(axis=1) for i in starts], axis=0)
    values = (mixed(least) >> np.uint64(64 - BITS)).astype(np.int64).reshape(CHUNKS, VALUES)
    return (values << (BITS * np.arange(VALUES))).sum(axis=1).tolist()


def _set_columns(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        items = shingles(text, SHINGLE_WORDS)
        if len(items):
            node = int(mixed(np.add.reduce(mixed(items), keepdims=True)).view(np.int64)[0])
            rows.append((len(items), node, *_signature(items)))
        else:
            rows.append((0, None, *[None] * CHUNKS))
    frame = pd.DataFrame(rows, columns=["n_shingles", "node", *_CHUNK_NAMES], dtype=object)
    return frame.astype("Int64")


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: id, n_shingles, node (a 64-bit name of its set) and the signature's chunks.

    Documents with equal sets have equal nodes.  Those without words have
    n_shingles 0 and null elsewhere.
    """
    schema = "n_shingles long, node long, " + ", ".join(f"{c} long" for c in _CHUNK_NAMES)
    measure = F.pandas_udf(_set_columns, schema)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.select("id", F.xxhash64("text").alias("text_hash"), measure(F.col("text").cast("binary")).alias("s")).select(
        "id", "text_hash", "s.*"
    )


def _keys() -> Column:
    """The keys under which a signature is filed: each chunk with each of its values left out."""
    keys = []
    for i, chunk in enumerate(_CHUNK_NAMES):
        for j in range(VALUES):
            kept = ~(((1 << BITS) - 1) << (BITS * j)) & ((1 << (BITS * VALUES)) - 1)
            keys.append(F.col(chunk).bitwiseAND(F.lit(kept)) * 64 + (VALUES * i + j))
    return F.explode(F.array(*keys))


def _distance(left: str, right: str) -> Column:
    """In how many places two signatures differ."""
    counts = []
    for chunk in _CHUNK_NAMES:
        bits = F.col(f"{left}.{chunk}").bitwiseXOR(F.col(f"{right}.{chunk}"))
        for shift in (1, 2, 4, 3):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        counts.append(F.bit_count(bits.bitwiseAND(F.lit(_LOW_BITS))))
    return reduce(lambda a, b: a + b, counts)


def _may_match(left: str, right: str) -> Column:
    """Whether two sets can be similar enough, going by their sizes and the ranks of a shared item.

    Both sets are in one common order.  If the item is the first that they
    share, the rest of the smaller remainder is all that they can share besides.
    """
    sizes = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    shared = F.least(*[F.col(f"{side}.n_shingles") - F.col(f"{side}.rank") for side in (left, right)]) + 1
    return shared * 100 >= (sizes - shared) * MIN_SIMILARITY


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the members that are similar enough to their hub, whose own row comes first."""
    hub, items = None, None
    for batch in batches:
        linked = []
        for a, b, text in zip(batch["a"], batch["b"], batch["text"], strict=True):
            own = shingles(text, SHINGLE_WORDS)
            if a == b:
                hub, items = b, own
            elif b == hub:
                shared = len(np.intersect1d(items, own, assume_unique=True))
                if 100 * shared >= MIN_SIMILARITY * (len(items) + len(own) - shared):
                    linked.append((a, b))
        yield pd.DataFrame(linked, columns=["a", "b"], dtype="int64")


def confirmed_links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    ``texts`` has (node, text).  Each text travels once per pair, to its hub
    ``b``; the members of a hub are dealt out in groups, each with a copy of
    the hub's own text, so no hub is tied to one task.
    """
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("groups"))
    members = pairs.join(sizes, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("groups")).alias("part"))
    hubs = sizes.select(F.col("b").alias("a"), "b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part"))
    rows = members.unionByName(hubs).join(texts, F.col("a") == F.col("node")).select("a", "b", "part", "text")
    dealt = rows.repartition("b", "part").sortWithinPartitions("b", "part", F.col("a") != F.col("b"))
    return dealt.select("a", "b", F.col("text").cast("binary").alias("text")).mapInPandas(_confirm, "a long, b long")


def _homes(filed: DataFrame) -> DataFrame:
    """The keys with members of different components, and the component with most members under each."""
    sizes = filed.groupBy("key", "component").agg(F.count("*").alias("n"))
    homes = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("home"), F.count("*").alias("components"))
    return homes.where("components > 1").select("key", "home")


def _pairs_apart(filed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share a key and have signatures near enough.

    ``filed`` has (key, node, component, rank), with the key's rank within the set
    if keys are items of it, and else 1.  Under each key, only the members
    outside one component look for partners, so a large component costs its size once.
    """
    members = checkpointed(filed.join(_homes(filed), "key").join(sets.select("node", "n_shingles"), "node"))
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("y.home")) | (F.col("x.node") > F.col("y.node")))
    seekers = members.where("component <> home").alias("x")
    pairs = seekers.join(members.alias("y"), (F.col("x.key") == F.col("y.key")) & _may_match("x", "y") & apart)
    pairs = pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
    x, y = sets.withColumnRenamed("node", "a").alias("x"), sets.withColumnRenamed("node", "b").alias("y")
    return pairs.join(x, "a").join(y, "b").where(_distance("x", "y") <= MAX_DISTANCE).select("a", "b")


def _rarest_shingles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """File sets under their rarest shingles, enough of them that any two similar sets share one.

    Of two sets with a similarity of 0.75, each has at most a quarter of its
    shingles outside the other.  So a quarter and one more, taken in any order
    common to all sets, must overlap.  Taking rare ones first keeps sets apart
    that have no more in common than a widespread passage.
    """

    @F.pandas_udf("array<long>")
    def items(batch: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, SHINGLE_WORDS).view(np.int64) for t in batch])

    found = texts.join(members, "node").select("node", "component", F.explode(items(F.col("text").cast("binary"))).alias("key"))
    found = stored(found, "shingles")
    known = found.join(found.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key", "left")
    own = Window.partitionBy("node")
    ranked = known.withColumn("rank", F.row_number().over(own.orderBy(F.coalesce("n", F.lit(1)), "key"))).withColumn("size", F.count("*").over(own))
    return ranked.where((F.col("rank") * 100 <= F.col("size") * (100 - MIN_SIMILARITY) + 100) & F.col("n").isNotNull()).select("key", "node", "component", "rank")


def _component_table(links: DataFrame) -> DataFrame:
    return checkpointed(connected_components(links))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents by links of near-duplicate texts.

    Returns one row per row of ``docs``: the id, n_shingles (size of its set),
    component_id (the smallest id that it can reach over links, its own
    included), kept (whether the id is the component's) and text_hash (xxhash64
    of the text, which tells rows with equal ids apart).  Documents
    without words or with a null text are linked with nothing.  Rows with
    equal ids share a verdict if their texts do; rows without an id are kept
    only if no row of their group has one.  Other columns are ignored.
    """
    rows = checkpointed(shingle_sets(docs, id_col, text_col))
    chunks = [F.first(c).alias(c) for c in _CHUNK_NAMES]
    one = F.lit(1).alias("rank")
    sets = checkpointed(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.first("n_shingles").alias("n_shingles"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("source"), *chunks)
    )
    filed = sets.select("node", _keys().alias("key"))
    shared = filed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(filed.join(shared, "key"), "shared-keys")
    ties = met.groupBy("node").agg(F.sum("n").alias("ties"))
    hubs = met.join(ties, "node").groupBy("key").agg(F.max_by("node", F.struct("ties", "node")).alias("hub"))

    first = (
        met.join(hubs, "key")
        .where("node <> hub")
        .select("node", "hub")
        .distinct()
        .join(sets.select("*", one).alias("x"), "node")
        .join(sets.select("*", one).withColumnRenamed("node", "hub").alias("y"), "hub")
        .where(_may_match("x", "y") & (_distance("x", "y") <= MAX_DISTANCE))
        .groupBy("node")
        .agg(F.min_by("hub", F.struct(_distance("x", "y"), "hub")).alias("hub"))
        .select(F.col("node").alias("a"), F.col("hub").alias("b"))
    )
    sources = met.select("node").distinct().join(sets, "node").select("node", "source.*")
    here = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    matching = here["id"].eqNullSafe(sources["id"]) & (here["text_hash"] == sources["text_hash"])
    texts = stored(here.join(sources, matching).select("node", "text"), "shared-texts")
    links = checkpointed(confirmed_links(first, texts))

    labels = _component_table(links)
    placed = checkpointed(met.drop("n").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")))
    open_keys = placed.groupBy("key").agg(F.count("*").alias("n")).join(_homes(placed), "key")
    few = placed.join(open_keys.where(F.col("n") <= CROWD).select("key"), "key").withColumn("rank", F.lit(1))
    many = placed.join(open_keys.where(F.col("n") > CROWD).select("key"), "key").select("node", "component").distinct()
    rest = _pairs_apart(few, sets).unionByName(_pairs_apart(_rarest_shingles(many, texts), sets)).distinct()
    more = checkpointed(confirmed_links(checkpointed(rest), texts))
    labels = _component_table(links.unionByName(more))

    groups = sets.join(labels, "node", "left").select("node", "source.id", F.coalesce("component", "node").alias("component"))
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(lowest, "component").select("node", "component_id")
    return (
        rows.select("id", "n_shingles", "node", "text_hash")
        .join(named, "node", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with the one to keep of each."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
