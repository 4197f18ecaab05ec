"""Extract the main text of web pages by container paths that the pages of a host agree on."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rarecatch.llm.common import stored, without
from rarecatch.session import read_table

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|title|iframe|svg|select|object"
#: Elements that hold blocks; only these are nested.
CONTAINERS = frozenset(
    "article aside blockquote body button center dd details dialog div dl fieldset figcaption figure footer form "
    "header main menu nav ol section table tbody td tfoot th thead ul".split()
)
#: Elements that begin a new block of text but are not nested.
BLOCKS = frozenset("address caption dt h1 h2 h3 h4 h5 h6 head hr html legend li p pre summary tr".split())
#: Containers beside the main text, by tag and by the words of class, id and role.
BESIDE = frozenset("aside button dialog footer menu nav".split())
BESIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices outbrain pagination "
    "popup promo promoted promotion recommended related reply replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe taboola toolbar widget".split()
)
#: Those of the words whose containers can hold far more text than a short article.
LONG_WORDS = frozenset("comment comments consent cookie cookies disqus notice notices replies reply respond".split())
#: Words that say what kind of box something is, not what is in it. An id like "related-posts" names a place beside
#: the text, one like "related-work" a chapter of it.
BOX_WORDS = frozenset(
    "area articles bar block body bottom box center column container content entry form inner item items left links list "
    "node outer page panel post posts region right row section site slot stories text top unit user wrap wrapper".split()
)
#: The words that also mark single blocks of text.
BLOCK_WORDS = frozenset(
    "ad ads advert advertisement advertising adsense consent cookie cookies newsletter notice notices promo promoted "
    "promotion sponsor sponsored".split()
)
#: Elements that hold the main text as a whole. Their classes tell topics rather than places.
WHOLE = frozenset("article main".split())
#: The share of a page's own choice that the host's path has to cover.
COVERED = 0.9
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*(?:/>|>.*?(?:</\1\s*>|\Z)|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_WORDS = re.compile(r"[a-z]+")
_DIGITS = re.compile(r"\d+")


@dataclass
class Page:
    """A page's containers and its blocks of text, both in page order."""

    parents: list[int] = field(default_factory=lambda: [-1])
    steps: list[str] = field(default_factory=lambda: [""])
    beside: list[bool] = field(default_factory=lambda: [False])
    words: list[frozenset[str]] = field(default_factory=lambda: [frozenset()])
    headlines: list[int] = field(default_factory=list)
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _attributes(text: str) -> dict[str, str]:
    return {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(text)} if text.strip() else {}


def _hidden(found: dict[str, str]) -> bool:
    return "hidden" in found or "display:none" in found.get("style", "").replace(" ", "")


def _names(value: str, marks: frozenset[str]) -> set[str]:
    """The words of ``marks`` in classes or ids that consist of such words and of names for boxes alone."""
    parts = [set(_WORDS.findall(name)) for name in value.split()]
    return {w for words in parts if words <= BESIDE_WORDS | BOX_WORDS for w in words & marks}


def _described(tag: str, attributes: str, inside_article: bool) -> tuple[str, bool, frozenset[str]]:
    """A container's step in a path (tag and classes, numbers made alike), whether it surely lies beside the text,
    and the words by which it may."""
    found = _attributes(attributes)
    classes = sorted(set(_DIGITS.sub("0", found.get("class", "")).split()))
    own_title = tag == "header" and inside_article
    beside = tag in BESIDE or (tag == "header" and not own_title) or _hidden(found)
    if tag in WHOLE:  # an article may be a reader's comment
        named = _names(found.get("class", "") + " " + found.get("id", ""), LONG_WORDS)
    else:
        named = {w for k in ("class", "role") for w in _WORDS.findall(found.get(k, ""))} & BESIDE_WORDS
        name = found.get("id", "")
        named |= _names(name, BESIDE_WORDS) if inside_article else BESIDE_WORDS.intersection(_WORDS.findall(name))
    if tag == "form":
        named |= {"form"}
    step = ".".join([tag, *(classes if tag not in WHOLE else [])]).replace("/", "")
    return step, beside, frozenset() if tag == "body" or own_title else frozenset(named)


def _judge_names(page: Page) -> None:
    """Mark the containers that lie beside the text by their words, and all inside them.

    Words such as "with-sidebar" also name what surrounds the text. So a container is not marked if
    it holds every article of the page and more text than there is outside, or nearly all of the text.
    Outside counts what is not marked itself. A form that surrounds the text holds its headline or article, too.
    """
    n = len(page.steps)
    whole = [page.steps[i] in WHOLE for i in range(n)]
    named = [bool(words) for words in page.words]
    inside, plain, headlines = [0] * n, [0] * n, [0] * n
    for node in page.headlines:
        headlines[node] += 1
    articles = [int(whole[i] and not page.words[i] and not page.beside[i]) for i in range(n)]
    for node, block, linked in page.blocks:
        if not page.beside[node]:
            inside[node] += len(block) - linked
            plain[node] += len(block) - linked
    for node in range(n - 1, 0, -1):
        above = page.parents[node]
        inside[above] += inside[node]
        articles[above] += articles[node]
        headlines[above] += headlines[node]
        plain[above] += 0 if named[node] else plain[node]
    outside = plain[0]
    for node in range(1, n):
        if page.beside[page.parents[node]]:
            page.beside[node] = True
        elif named[node] and not page.beside[node]:
            every = articles[node] == articles[0]
            most = inside[node] * 2 > inside[0] and inside[node] * (1 - COVERED) > outside
            if page.words[node] & LONG_WORDS:
                most = most and every and not outside
            if "form" in page.words[node]:
                most = most and bool(articles[node] or headlines[node])
            if most or (every and articles[0] and inside[node] > outside):
                outside += plain[node]
            else:
                page.beside[node] = True


def parse_page(html: str) -> Page:
    """Read a page leniently: unknown end tags are ignored, unfinished elements end with the page.

    References are decoded after the markup is gone, and white space inside a block becomes one space.
    A headline often links to its own page, so its text counts as unlinked.
    """
    page, open_tags, stack = Page(), [""], [0]
    articles = 0
    text: list[str] = []
    linked, in_link, at = 0, False, 0
    headline = dropped = False

    def flush() -> None:
        nonlocal linked, dropped
        block = "".join(text)
        block = " ".join((unescape(block) if "&" in block else block).split())
        if block and not dropped:
            page.blocks.append((stack[-1], block, 0 if headline else min(linked, len(block))))
        text.clear()
        linked, dropped = 0, False

    for m in _TOKEN.finditer(html):
        if m.start() > at:
            text.append(html[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            text.append(" ")
        elif tag in CONTAINERS:
            flush()
            if not m[2]:
                step, beside, words = _described(tag, m[4], articles > 0)
                articles += tag in ("article", "main")
                page.parents.append(stack[-1])
                page.steps.append(step)
                page.beside.append(beside or page.beside[stack[-1]])
                page.words.append(words)
                stack.append(len(page.steps) - 1)
                open_tags.append(tag)
            elif tag in open_tags:
                closed = ""
                while closed != tag:
                    closed = open_tags.pop()
                    stack.pop()
                    articles -= closed in ("article", "main")
            in_link = headline = False
        elif tag in BLOCKS:
            flush()
            headline = tag in ("h1", "h2") and not m[2]
            if headline:
                page.headlines.append(stack[-1])
            if m[4] and not m[2]:
                found = _attributes(m[4])
                dropped = _hidden(found) or bool(_names(found.get("class", "") + " " + found.get("id", ""), BLOCK_WORDS))
    text.append(html[at:])
    linked += (len(html) - at) * in_link
    flush()
    _judge_names(page)
    return page


def best_container(page: Page) -> str | None:
    """The path of the container that holds the whole main text.

    The search starts at the container with most text of its own, where text further down counts half
    per level. From there it rises to the outermost article or main element around it or, without
    one, to the nearest container that holds all text but link lists and what lies beside.
    """
    scores, held = [0.0] * len(page.steps), [0] * len(page.steps)
    for node, block, linked in page.blocks:
        if not page.beside[node]:
            scores[node] += len(block) - linked
            held[node] += linked * 2 < len(block)
    for node in range(len(scores) - 1, 0, -1):
        scores[page.parents[node]] += scores[node] / 2
        held[page.parents[node]] += held[node]
    node = max(range(len(scores)), key=scores.__getitem__)
    if scores[node] <= 0:
        return None
    around = [node]
    while around[-1] > 0:
        around.append(page.parents[around[-1]])
    whole = [n for n in around if page.steps[n] in WHOLE]
    node = whole[-1] if whole else next(n for n in around if held[n] == held[0])
    steps = []
    while node > 0:
        steps.append(page.steps[node])
        node = page.parents[node]
    return "/".join(["", *reversed(steps)])


def text_at(page: Page, path: str) -> str:
    """The blocks inside every container with this path, without what lies beside the text."""
    wanted = path.split("/")
    along = [1, *[0] * (len(page.steps) - 1)]  # steps of the path that lead to each container, all of them if inside
    for node in range(1, len(along)):
        done = along[page.parents[node]]
        if done == len(wanted) or (done and page.steps[node] == wanted[done]):
            along[node] = min(done + 1, len(wanted))
    return "\n\n".join(b for node, b, _ in page.blocks if along[node] == len(wanted) and not page.beside[node])


def main_text(page: Page, path: str | None) -> str:
    """The text at the host's ``path``, or at the page's own best container.

    The page's own is taken if it surrounds the host's, which then misses a part of the article, or
    if the host's path gives much less.
    """
    found = text_at(page, path) if path is not None else ""
    own = best_container(page)
    if own is None or own == path:
        return found
    whole = text_at(page, own)
    surrounds = path is not None and path.startswith(own + "/")
    return whole if surrounds or len(found) < COVERED * len(whole) else found


def host(url: Column) -> Column:
    """The lower-case host of a URL without port; empty where there is none."""
    name = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(name, F.lit(""))


def vote_paths(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(host, path)``: the path that most pages of the host chose; ties go to the shorter, then first one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best_container(parse_page(h.as_py() or "")) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["host", "path"])

    votes = pages.select(host(F.col(url)).alias("host"), F.col(html).cast("string")).mapInArrow(run, "host string, path string")
    counts = votes.where("path IS NOT NULL").groupBy("host", "path").count()
    return counts.groupBy("host").agg(
        F.min_by("path", F.struct(-F.col("count"), F.length("path"), F.col("path"))).alias("path")
    )


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with ``text``, each page's main text.

    The pages are read twice: to vote on a path per host, and to extract what lies there. A page
    whose own best container surrounds its host's path, or holds clearly more, uses that container. Null and empty pages give an empty
    text; pages without a URL vote together; repeated rows are extracted each; an empty table gives
    an empty result; an existing column ``text`` is replaced.
    """
    rows = without(pages, "text")
    names, place = rows.columns, rows.columns.index(html)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, path in zip(batch.column(place), batch.column(len(names))):
                texts.append(main_text(parse_page(source.as_py() or ""), path.as_py()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*names, "text"])

    # Stored, so that its size is known: while it is small, pages are not moved to their host's path.
    chosen = stored(vote_paths(pages, url, html), "host_paths")
    packed = rows.select(host(F.col(url)).alias("host"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("page"))
    last = "path" + "_" * max(map(len, names))
    joined = packed.join(chosen, "host", "left").select("page.*", F.col("path").alias(last))
    return joined.mapInArrow(run, StructType([*rows.schema.fields, StructField("text", StringType())]))


def page_texts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
