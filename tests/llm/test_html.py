"""Main texts of pages with known articles."""

from __future__ import annotations

import re
from html import unescape

import pytest
from pyspark.sql import functions as F

from rarecatch.llm import html

# pages made up for the test
ARTICLE = "<h1>A &amp; B</h1><p>First  paragraph\n with <b>bold</b>, <a href='/x'>a link</a> and text.<br>Next line.<p>Second one, unclosed &lt;p&gt;."
WANTED = "A & B\n\nFirst paragraph with bold, a link and text. Next line.\n\nSecond one, unclosed <p>."


def page(article=ARTICLE, number=7):
    return f"""<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>" + '<article>'; </script></head>
<body><header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies</div><div class="post-{number} entry">{article}
<form><p>Sign up</p></form><div id="ad-{number}">Buy now</div><style>p{{}}</style></div>
<aside>Also read</aside><section class="comments"><p>{"A long reader comment. " * 40}</p></section>
<footer><p>&copy; me</p></footer></body></html>"""


def test_article_without_what_lies_beside(spark):
    short = page("<p>Short.</p>", 9)
    rows = [
        (1, "http://a.example/1", page()),
        (2, "http://A.example:80/2?x", page()),
        (3, "//a.example", short),
        (4, None, page()),
        (5, "http://b.example/", "<p>Only <i>this</i>"),
        (6, "http://b.example/", None),
        (7, "http://b.example/", ""),
        (8, "no url", "<div>cut <a title='x>y"),
        (1, "http://a.example/1", page()),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("TEXT", F.lit("old"))
    got = [(r["page_id"], r["text"]) for r in html.extract_text(df).collect()]
    want = {1: WANTED, 2: WANTED, 3: "Short.", 4: WANTED, 5: "Only this", 6: "", 7: "", 8: "cut y"}
    assert sorted(got) == sorted((r[0], want[r[0]]) for r in rows)
    assert {r["host"]: r["path"] for r in html.vote_paths(df).collect()}["a.example"] == "/body/div.entry.post-0"
    assert html.extract_text(df.limit(0)).count() == 0


def test_whole_article_and_pages_of_another_layout(spark):
    # pages made up for the test
    long = "A sentence of the story. " * 20
    story = f"<h1><a href='/1'>Title</a></h1><p>Lead.</p><div class='body'><p>{long}</p></div>"
    quote = f"<p>Before.</p><blockquote>{long}</blockquote><p>After.</p>"
    other = f"<div class='story'><p>Teaser.</p></div><div class='text'><p>{long}</p></div>"
    rows = [
        (1, "http://a.example/1", f"<body><article class='news'>{story}</article><p>Imprint</p></body>"),
        (2, "http://b.example/1", f"<body><nav>Home</nav><div class='story'>{story}</div></body>"),
        (3, "http://b.example/2", f"<body><div class='story'>{story}</div></body>"),
        (4, "http://b.example/3", f"<body>{other}</body>"),
        (5, "http://c.example/1", f"<body><article>{quote}</article></body>"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"].split("\n\n") for r in html.extract_text(df).collect()}
    long = long.strip()
    assert got[1] == got[2] == got[3] == ["Title", "Lead.", long]
    assert got[4] == ["Teaser.", long] and got[5] == ["Before.", long, "After."]


def test_wrappers_named_after_a_sidebar():
    # pages made up for the test
    text = "<p>" + "A sentence of the story. " * 9 + "</p>"
    remarks = f"<div id='comments'><article class='comment'>{text * 5}</article></div>"
    side = "<div class='sidebar'><p>About me.</p></div>"
    pages = [
        f"<body><div class='layout with-sidebar'><article>{text}</article>{side}{remarks}</div><p>Imprint</p></body>",
        f"<body><div class='layout with-sidebar'><article>{text}</article>{side}</div>{remarks}</body>",
        f"<body><div id='no-sidebar'>{text}</div>{side}</body>",
        f"<body><div class='post'>{text}</div>{side}{remarks}</body>",
    ]
    for source in pages:
        assert html.main_text(html.parse_page(source), None) == text[3:-4].strip()


# pages made up for the test
SENTENCES = "<p>" + "A sentence of the story. " * 9 + "</p>"
REMARK = "<p>" + "A remark of a reader. " * 60 + "</p>"


@pytest.mark.parametrize(
    "source,more",
    [
        (f"<body><form id='aspnetForm'><nav>Home</nav><h1>Title</h1>{SENTENCES}<footer>me</footer></form></body>", ["Title", None]),
        (f"<body><article>{SENTENCES}<section id='related-work'><p>Others did it.</p></section></article></body>", [None, "Others did it."]),
        (f"<body><article>{SENTENCES}<div id='search-algorithms'><p>Sort first.</p></div></article></body>", [None, "Sort first."]),
        (f"<body><article>{SENTENCES}<div id='related-posts'><p>Other posts.</p></div></article></body>", [None]),
        (f"<body><article>{SENTENCES}<div aria-hidden='false'><p>Seen.</p></div></article></body>", [None, "Seen."]),
        (f"<body><div title='hidden gems'>{SENTENCES}</div></body>", [None]),
        (f"<body><article>{SENTENCES}</article><article class='comment'>{REMARK}</article></body>", [None]),
        (f"<body><article class='post comments-open'>{SENTENCES}</article><article class='comment'><p>Short.</p></article></body>", [None]),
        (f"<body><article>{SENTENCES}<p class='advert'>Buy.</p><p class='cookie-notice'>We.</p><p hidden>No.</p><p>End.</p></article></body>", [None, "End."]),
        (f"<body><div class='story'>{SENTENCES}</div><form><p>Sign up for more.</p></form></body>", [None]),
    ],
)
def test_parts_of_an_article_and_what_is_none(source, more):
    want = [m or SENTENCES[3:-4].strip() for m in more]
    assert html.main_text(html.parse_page(source), None).split("\n\n") == want


def test_text_beyond_the_path_of_the_host(spark):
    plain, note = f"<body><div class='story'>{SENTENCES}</div></body>", "<p>A correction.</p></body>"
    rows = [(i, "http://a.example/", plain, 0, 0, 0) for i in range(3)] + [(3, "http://a.example/", plain.replace("</body>", note), 1, 2, 3)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, _host int, _path int, host int")
    got = {r["page_id"]: r for r in html.extract_text(df).collect()}
    assert got[3]["text"] == got[0]["text"] + "\n\nA correction." and (got[3]["_host"], got[3]["_path"], got[3]["host"]) == (1, 2, 3)


def test_text_after_the_last_tag():
    for source in ("if a < b then c", "<div><p>if a < b then c", "<p>if a &lt; b then c<br"):
        assert html.main_text(html.parse_page(source), None) == "if a < b then c"


def test_long_and_broken_pages_end():
    for source in ("<" * 50_000, "<a '" * 20_000, "<div>" * 20_000 + "x", "<!--" * 20_000, '<p class="' * 20_000):
        html.best_container(html.parse_page(source))


def test_pages_with_an_article_element(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    got = {r["page_id"]: r for r in html.page_texts_from_tables(spark, sf001).collect()}
    for r in rows:
        article = re.split("</article>|<footer>", r["html"].split("<article>")[1])[0]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        want = "\n\n".join(b for b in blocks if b)
        assert got[r["page_id"]]["text"] == want and got[r["page_id"]]["n_chars"] == len(want)
