"""URL rules and aliases, main text, surrogates and vector search on small rows."""

import re

import numpy as np
import pytest

from lodestar.llm import pii, url_filter, vector_search
from lodestar.llm.html_text import extract_text, main_text

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("net", "/x/", "allow")]


def test_rules_and_aliases(spark):
    pages = [
        (1, "http://a.com/1", '<link rel="canonical" href="http://q.net/z">'),
        (2, "https://Q.NET/z#top", ""),
        (3, "http://b.com/", "<meta http-equiv=refresh content='0; url=//a.com/1'>"),
        (4, None, None),
        (5, "https://x.example.net/en/a?b", "<link rel=canonical href=/de/>"),
        (6, "no address", ""),
        (7, "http://notexample.com/de/", ""),
        (8, "http://c.com/3", '<link rel=canonical href="http://example.net/en/">'),
        (8, "http://c.com/3", '<link rel=canonical href="http://q.net/u">'),
        (9, "http://q.net", ""),
        (10, "http://q.net/x/y", ""),
    ]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    rows = url_filter.judge_urls(pages, rules, url_filter.page_links(pages)).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in rows) == [
        (1, "a.com", "/1", "", "block"),
        (2, "q.net", "/z", "net/", "block"),
        (3, "b.com", "/", "", "block"),
        (4, "", "", "", "allow"),
        (5, "x.example.net", "/en/a", "example.net/en/", "allow"),
        (6, "", "", "", "allow"),
        (7, "notexample.com", "/de/", "", "allow"),
        (8, "c.com", "/3", "", "allow"),  # one alias is explicitly allowed
        (8, "c.com", "/3", "", "allow"),
        (9, "q.net", "", "", "allow"),
        (10, "q.net", "/x/y", "net/x/", "allow"),
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<nav><p>Menu, a, b, c</p></nav><article><h1>T</h1><p><b>One,\n two.<br><p>A &amp; B</p></article><footer>f</footer>", "T\nOne, two.\nA & B"),
        ("<div class='post'><p>First, long.<p>Second <i>x</i>y.</div><div id=comments><p>Nice, nice, nice.</p></div>", "First, long.\nSecond xy."),
        ("<body><div class=ad>Buy, now</div><div><p>Text, here<script>var a='</p>'</script></p></div><form>f, g, h</form>", "Text, here"),
        ("<!-- <p>no</p> --><p>1 < 2 & 3", "1 < 2 & 3"),
        ("plain", "plain"),
        ('<p>See <a href="/p?id=ad">this report</a>, please, and more.</p>', "See this report, please, and more."),
        ('<div data-id="menu"><p>Text, here.</p></div>', "Text, here."),
        ("<div><h1>Head</h1><p>Intro.</p><div class='body'><p>Long, longer, longest text.</p><p>More, and more.</p></div><ul><li><a href=x>Other page</a></ul></div>", "Head\nIntro.\nLong, longer, longest text.\nMore, and more."),
        ("<div class='content-sidebar-wrap'><div class=post><p>Text, of, all.</p></div><div class='right-sidebar'><p>Tags</p></div><div class='has-promo'><p>Buy</p></div></div>", "Text, of, all."),
        ("<article><p>A, b.</p><figure><img><figcaption>A caption</figcaption></figure><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math>.</p></article>", "A, b.\nA caption\nSo x=1."),
        ("<div>" * 3000 + "<p>Deep, down.", "Deep, down."),
        ("", ""),
        (None, ""),
        ("<p></p><div><a href=x>", ""),
    ],
)
def test_main_text(source, text):
    assert main_text(source) == text


def test_extraction_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é" * 2000), (1, None, None)], "page_id long, url string, html string")
    rows = {r.url: r for r in extract_text(pages).collect()}
    assert rows["u"].n_chars == len(rows["u"].text) == 3999
    assert rows[None].text == "" and rows[None].n_chars == 0
    assert extract_text(pages.limit(0)).count() == 0


# Personal data made up for the test.
LETTER = (
    "Mail ann.lee@mail7.example.com or ANN.LEE@MAIL7.EXAMPLE.COM, call +1 (017) 555-7713 or +1 017 555 7713. "
    "Cards 4111 1111 1111 1111 and 4111-1111-1111-1111. From 129.38.82.176. "
    "Mrs. Anna Smith met Mr SMITH and господин Иван Петров."
)


def test_surrogates_keep_format_and_coreference(spark):
    docs = [(1, LETTER, "a"), (2, "Call +1 (017) 555-7713!", None), (3, None, "c"), (4, "", "d"), (5, "Version 1.2.3 of 2024-01-02.\n  ", "e"), (1, LETTER, "a")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, surrogate string")
    out = pii.replace_personal_data(docs, "key")
    assert out.columns == docs.columns
    rows = sorted(out.collect(), key=lambda r: r.doc_id)
    new = rows[0].text
    assert rows[1].text == new
    shape = lambda s: re.sub(r"\d", "9", re.sub(r"[a-zа-я]+", "a", re.sub(r"[A-ZА-Я]+", "A", s)))
    cards = re.findall(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", new)
    assert len({re.sub(r"\D", "", c) for c in cards}) == 1 and cards[0] != "4111 1111 1111 1111"
    assert spark.sql(f"SELECT luhn_check('{re.sub(' ', '', cards[0])}')").first()[0]
    phone = re.findall(r"\+\d \(\d{3}\) \d{3}-\d{4}", new)[0]
    assert rows[2].text == f"Call {phone}!"
    mails = re.findall(r"\S+@[\w.]+\w", new)
    assert mails[0].upper() == mails[1] and "ann" not in mails[0]
    anna, smith, shouted, ivan, petrov = re.search(r"Mrs\. (\w+) (\w+) met Mr (\w+) and господин (\w+) (\w+)\.", new).groups()
    assert smith.upper() == shouted and smith != "Smith"
    assert anna.endswith("ia") and shape(ivan) == "Aa" and re.fullmatch("[А-я]+", ivan + petrov)
    assert [r.text for r in rows[3:]] == [None, "", "Version 1.2.3 of 2024-01-02.\n  "]


# People and numbers made up for the test, one text in each language of a corpus.
PERSONAL = [
    ("Dr. Ann O'Hara-Voss met Mr Finchley. Finchley's sister called O'Hara-Voss; finches sang.", ["Ann", "O'Hara", "Voss", "Finchley"]),
    ("Herr Doblinger wohnt hier, Tel. 030 12345678 oder 0171/2345678. Doblinger kommt am 01.02.2024.", ["Doblinger", "12345678", "2345678"]),
    ("Madame Clairvault habite ici: 01 23 45 67 89. Clairvault arrive.", ["Clairvault", "23 45 67"]),
    ("Señora Quintanar llama al +34 612 345 678. Quintanar espera.", ["Quintanar", "612 345"]),
    ("Господин Ветлугин пришёл. Ветлугин ушёл.", ["Ветлугин"]),
    ("key " + "0a1b2c3d" * 40, ["0a1b2c3d0a"]),
]


def test_no_original_value_stays(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(PERSONAL)], "doc_id int, text string")
    texts = [r.text for r in pii.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    for text, (_, values) in zip(texts, PERSONAL, strict=True):
        assert not [v for v in values if v in text], text
    new = texts[0].split("met Mr ")[1].split(".")[0]
    assert f". {new}'s sister called " in texts[0] and texts[0].endswith("; finches sang.")
    assert texts[1].endswith(" kommt am 01.02.2024.")


def test_surrogates_of_empty_repeated_and_long_texts(spark):
    long = "word " * 200_000 + "Mr Finchley"  # made up
    rows = [(1, long), (1, long), (2, ""), (3, None), (4, "Finchley Road")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    out = pii.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert out[0] == out[1] and out[0].text.startswith("word " * 200_000 + "Mr ") and "Finchley" not in out[0].text
    assert [r.text for r in out[2:]] == ["", None, "Finchley Road"]
    assert pii.replace_personal_data(docs.limit(0), "key").count() == 0


def test_surrogates_stay_distinct(spark):
    # Seven digits to draw for 3,000 numbers, each of which is itself a number of the table.
    docs = spark.createDataFrame([(i, f"+1 555 {i:04d}") for i in range(3000)], "doc_id long, text string")
    texts = [r.text for r in pii.replace_personal_data(docs, "key").collect()]
    assert len(set(texts)) == 3000
    assert not set(texts) & {f"+1 555 {i:04d}" for i in range(3000)}


def test_vector_search_recall_and_order(spark):
    rng = np.random.default_rng(4)
    data = rng.standard_normal((1500, 24))
    data[700:720] = data[5]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0, None] * 12), (2004, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(3)
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10).toPandas()
    assert len(found) == 150
    hits = 0
    for query, part in found.groupby("query_id"):
        part = part.sort_values("rank")
        distance = np.sqrt(np.square(data - data[query]).sum(1))
        np.testing.assert_allclose(part.score, distance[part.vec_id], rtol=1e-12)
        assert list(part["rank"]) == list(range(1, 11)) and part.score.is_monotonic_increasing
        distance[query] = np.inf
        hits += len(set(part.vec_id) & set(np.lexsort((np.arange(1500), distance))[:10]))
    assert hits >= 0.9 * 150


def test_vector_search_with_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    rows = vector_search.nearest_vectors(vectors, vectors.where("vec_id = 0"), 10).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in rows] == [(0, 2), (0, 1)]
    assert vector_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_relative_links_resolve_against_the_page(spark):
    cases = {
        "index2.html": "http://a.org/en/x/index2.html",
        "../de/a": "http://a.org/en/de/a",
        "?id=3&amp;p=4": "http://a.org/en/x/page?id=3&p=4",
        "/b&#38;c": "http://a.org/b&c",
        "https://b.org/a?u=../c": "https://b.org/a?u=../c",
    }
    rows = [("http://a.org/en/x/page?q=1", f'<link rel="canonical" href="{link}">') for link in cases]
    found = url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["target"] for r in found) == sorted(cases.values())
