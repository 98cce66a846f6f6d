"""Extract the main text of web pages by what varies between the pages of a site.

The trees of all pages of a host are merged: elements with the same path from
the root are one node.  A node whose contents and child elements are much the
same on every page is part of the site's dress; one whose contents differ holds
text.  Importance measures this as entropy, from 0 (always the same) to 1 (never
the same), and branches of low importance are cut from each page.  Menus,
footers and the like that markup itself names are always cut.  Being in a named
article or main part only adds to a branch's importance.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.page_blocks import name_hash, page_blocks
from cinemetric.llm.tables import stored

#: Nodes are judged from so many different pages of a host on.
MIN_PAGES = 4
MIN_IMPORTANCE = 0.4
#: Weight of a block's own contents against the variety of the element around it.
OWN_WEIGHT = 0.8
#: What a block gains by standing in an element that is marked as main.
MAIN_BONUS = 0.2

HOST = r"(?s)^.*?://([^/?#]*)"


def _observations(html: pd.Series) -> pd.Series:
    """Per page, (node, parent, main, feature) for each block's text, each element's style, and once per node with feature 0."""
    found = []
    for page in html:
        blocks, styles = page_blocks(page)
        seen = [(b.path, b.parent, b.main, feature) for b in blocks for feature in (0, name_hash(b.text))]
        around = [b.parent for b in blocks if b.parent in styles]
        seen += [(node, None, False, feature) for node in around for feature in (0, styles[node])]
        found.append(list(dict.fromkeys(seen)))
    return pd.Series(found)


def site_noise(pages: DataFrame) -> DataFrame:
    """Merge the pages of each host and list the nodes of low importance: (host, noise).

    ``pages`` has (host, html).  Pages with the same visible text count once, so
    that an article isn't taken for noise because it has several addresses.
    """
    observe = F.pandas_udf(_observations, "array<struct<node:long,parent:long,main:boolean,feature:long>>")
    rows = pages.select("host", observe("html").alias("seen")).select("host", F.xxhash64("seen").alias("page"), F.inline("seen")).distinct()
    features = rows.groupBy("host", "node", "parent", "main", "feature").agg(F.count("*").cast("double").alias("n"))
    many = F.max(F.when(F.col("feature") == 0, F.col("n")))
    own = F.col("feature") != 0
    repeated = F.sum(F.when(own, F.col("n") * F.log("n"))) / F.sum(F.when(own, F.col("n")))
    nodes = features.groupBy("host", "node", "parent", "main").agg(many.alias("pages"), repeated.alias("repeated")).where(F.col("pages") >= MIN_PAGES)
    nodes = nodes.select("host", "node", "parent", "main", (1 - F.col("repeated") / F.log("pages")).alias("importance"))
    nodes = stored(nodes, "site-nodes")  # used twice below
    around = nodes.where("parent is null").select("host", F.col("node").alias("parent"), F.col("importance").alias("variety"))
    blocks = nodes.where("parent is not null").join(around, ["host", "parent"], "left")
    total = OWN_WEIGHT * F.col("importance") + (1 - OWN_WEIGHT) * F.coalesce("variety", "importance") + F.when(F.col("main"), MAIN_BONUS).otherwise(0)
    return blocks.where(total < MIN_IMPORTANCE).groupBy("host").agg(F.collect_set("node").alias("noise"))


def _main_text(html: pd.Series, noise: pd.Series) -> pd.Series:
    texts = []
    for page, nodes in zip(html, noise, strict=True):
        dropped = set() if nodes is None else set(nodes)
        texts.append("\n".join(b.text for b in page_blocks(page)[0] if b.path not in dropped))
    return pd.Series(texts)


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return (row, text): each whole row as a struct, and the page's main text.

    Blocks are in page order, one per line, with character references decoded
    and white space collapsed.  A page without text, or null, gives an empty
    text.  Pages without a host are treated as one site.
    """
    row = F.struct(*[pages[c] for c in pages.columns]).alias("row")
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), HOST, 1)), F.lit("")).alias("host")
    rows = pages.select(row, host, F.col(html_col).alias("html"))
    noise = stored(site_noise(rows.select("host", "html")), "site-noise")
    text = F.pandas_udf(_main_text, "string")
    return rows.join(noise, "host", "left").select("row", text("html", "noise").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in code points."""
    found = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
