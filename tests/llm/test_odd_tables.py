"""Every text operator on odd tables: nulls, empty and repeated texts, clashing columns, and no rows at all.

All texts, addresses and labels are made up for these tests.
"""

from __future__ import annotations

import os

import pytest
from cinemetric.llm.language import fit_document_languages, identify
from cinemetric.llm.near_duplicates import near_duplicate_groups
from cinemetric.llm.page_blocks import page_blocks
from cinemetric.llm.packing import pack_documents, tokenizer_file
from cinemetric.llm.quality import fit_quality_rules, keep_expression, with_counts
from cinemetric.llm.secret_scan import mask_secrets, secret_spans
from cinemetric.llm.segmentation import MODEL_FILE, segment
from cinemetric.llm.site_style import extract_main_text
from cinemetric.llm.toxicity import fit_toxicity, text_features
from cinemetric.llm.url_filter import host_words, judge_urls, path_words

PROSE = "The quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, node string, score double, row string, spans string, kinds string"
ROWS = [
    (1, PROSE),
    (2, PROSE),
    (2, PROSE),
    (3, None),
    (4, ""),
    (5, " \n\t "),
    (6, "one"),
    (None, "password: hunter2hunter2 " + PROSE),
    (7, "wort " * 30_000),
    (8, "▁ \x00 \U0001f600 <|endoftext|>"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, t, "en" if i != 3 else None, None, None, 0, "x", None, "r", "s", "k") for i, t in ROWS]
    full = spark.createDataFrame(rows, SCHEMA).cache()
    return {"odd": full, "empty": full.where("false")}


def labels(spark, kind):
    rows = [(i, i % 2, int(i > 4)) for i in range(1, 9)] if kind == "odd" else []
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_near_duplicates(tables, kind):
    rows = near_duplicate_groups(tables[kind]).collect()
    assert len(rows) == tables[kind].count()
    if rows:
        found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
        assert found[2] == (15, 1, False) and found[3] == (0, 3, True) and found[5] == (0, 5, True) and found[6] == (1, 6, True)
        assert found[7] == (1, 7, True)


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_packing(tables, kind):
    rows = pack_documents(tables[kind], tokenizer_file()).collect()
    assert sum(r.piece == 0 for r in rows) == tables[kind].count()
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 for n in filled.values())


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_secrets(tables, kind):
    assert secret_spans(tables[kind]).count() == tables[kind].count()
    masked = mask_secrets(tables[kind])
    assert masked.columns == tables[kind].columns
    if kind == "odd":
        texts = {r.doc_id: r.text for r in masked.collect()}
        assert texts[None] == "[secret] " + PROSE and texts[3] is None and texts[7] == ROWS[8][1]


def test_private_keys_are_masked_whole(spark):
    # These keys are made up: their bodies are repeated letters.
    first, last, line = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "MIIEabcd+/09" * 5
    long = "\n".join([line] * 3000)
    texts = {
        f"a {first}\n{long}\nab==\n{last} b": "a [secret] b",
        f"a {first}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{line}\n{last}\nb": "a [secret]\nb",
        f'"{first}\\n{line}\\nab==\\n{last}\\n"': '"[secret]\\n"',
        f"{first}\n{line}\nab==\n\nThe text goes on.": "[secret]\n\nThe text goes on.",
        f"{first}\nDEK-Info: AES-128-CBC,00\n\n{long}\nab": "[secret]",
        f"{first} {line} {line}": "[secret]",
        f"{first}\n{line}\n{last}\nand\n{first}\n{line}\n{last}": "[secret]\nand\n[secret]",
        f"The line {first} begins a key.": "The line [secret] begins a key.",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in mask_secrets(docs).collect()} == dict(enumerate(texts.values()))


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_language(tables, kind):
    rows = identify(tables[kind], fit_document_languages(tables[kind])).collect()
    assert len(rows) == tables[kind].count()
    assert all(r.lang_pred == "und" for r in rows if r.row.doc_id in (3, 4, 5))
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_toxicity(spark, tables, kind):
    rows = fit_toxicity(tables[kind], labels(spark, kind)).score(tables[kind]).collect()
    assert len(rows) == tables[kind].count()
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_quality(spark, tables, kind):
    rules = fit_quality_rules(tables[kind], labels(spark, kind))
    rows = with_counts(tables[kind]).withColumn("kept", keep_expression(rules)).collect()
    assert len(rows) == tables[kind].count()
    assert {r.row.doc_id: r.n_words for r in rows}.get(7, 30_000) == 30_000


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_segmentation(tables, kind):
    rows = segment(tables[kind], os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).collect()
    assert len(rows) == tables[kind].count()
    assert all(r.exact for r in rows)
    assert all(r.segmentations == sorted(r.segmentations, key=lambda s: -s.score) for r in rows)


@pytest.mark.parametrize("kind", ["odd", "empty"])
def test_pages(spark, kind):
    rows = [(1, "no address", None, "x"), (1, None, "", "x"), (2, "http://A.org", "<p>a &am", "x"), (2, "http://a.org", "<p>a &am", "x")]
    pages = spark.createDataFrame(rows if kind == "odd" else [], "page_id long, url string, html string, host string")
    texts = sorted(r.text for r in extract_main_text(pages).collect())
    verdicts = [r.verdict for r in judge_urls(pages).collect()]
    assert (texts, verdicts) == ((["", "", "a &am", "a &am"], ["allow"] * 4) if kind == "odd" else ([], []))


def test_repeated_parts_of_the_main_element_are_cut(spark):
    notice = '<div class="x1">We sell umbrellas</div><ul class="x2"><li>Start<li>Contact</ul>'
    pages = [(f"http://a.org/{i}", f"<main>{notice}<p>Story {i}</p><p>It ends {i}</p></main>", f"Story {i}\nIt ends {i}") for i in range(6)]
    pages += [(f"http://b.org/{i}", f'<div class="ad">Offer {i}</div><article><p>One story</p></article>', "One story") for i in range(6)]
    found = extract_main_text(spark.createDataFrame(pages, "url string, html string, expected string")).collect()
    assert [r.text for r in found] == [r.row.expected for r in found] and len(found) == 12


def test_rare_words_count_among_many(spark):
    """A telling host word is scored although 60,000 path words are on more hosts; all addresses are made up."""
    common = spark.range(60_000).selectExpr("concat('/', translate(cast(id as string), '0123456789', 'abcdefghij')) as path")
    hosts = spark.createDataFrame([("http://q.test",), ("http://z.test",)], "host string")
    pages = common.crossJoin(hosts).selectExpr("concat(host, path) as url")
    pages = pages.union(spark.createDataFrame([("http://casino.test",)], "url string"))
    assert [r.verdict for r in judge_urls(pages).where("host = 'casino.test'").collect()] == ["block"]


def test_host_names_are_split_by_words_seen_elsewhere(spark):
    """German words known only from the paths of other, made-up hosts."""
    rows = [("a.test", "/garten/zwerge"), ("b.test", "/zwerge-garten"), ("gartenzwerge.test", "/gartenzwerge"), ("bestcasino.test", "")]
    urls = spark.createDataFrame(rows, "host string, path string")
    found = host_words(urls.select("host"), path_words(urls)).collect()
    assert {r.word for r in found if r.host == "gartenzwerge.test"} == {"garten", "zwerge", "test"}
    assert {r.word for r in found if r.host == "bestcasino.test"} == {"best", "casino", "test"}


@pytest.mark.parametrize("html, text", [
    ('<body class="single no-sidebar"><article class="post comments-open"><p>One</p></article></body>', "One"),
    ('<article data-title="The hidden door"><p>One</p></article>', "One"),
    ('<body><form action="/"><input name="q"><label>Two <b>words</b></label><p>One</p><fieldset><label>Mail</label></fieldset></form></body>', "Two words\nOne"),
    ('<div class="sidebar"><main><p>One</p></main></div><div class="sidebar"><p>Two</p></div>', "One"),
    ('<p class="a"">Hello', "Hello"),
    ('<article><p>Please <a class="share" href="x">share this</a> text</p><form><p>Send</p></form></article>', "Please share this text"),
    ('<article><p>One</p></article><section id="comments"><article class="comment"><p>Nice</p></article></section>', "One"),
    ('<article><p>One</p><article class="comment"><p>Nice</p></article></article><div class="related"><article><p>More</p></article></div>', "One"),
    ('<p hidden>No</p><p style="display: none">No</p><p aria-hidden=true>No</p><nav><main>No</main></nav><p>Yes</p>', "Yes"),
])
def test_page_markup(html, text):
    assert "\n".join(block.text for block in page_blocks(html)[0]) == text


def test_long_words_and_many_hits_take_linear_time():
    """Made-up texts: a million letters without a break, and as many hits as pronouns."""
    assert text_features("a" * 1_000_000, {"bad": 1.0})[8] == 0
    found = text_features("bad you " * 100_000 + "b4d", {"bad": 1.0})
    assert found[5] == 50_000 and found[8:] == [1 / 200_001, 1.0]
