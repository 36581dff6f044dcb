"""Main text of web pages by two passes over their blocks.

A page is cut into blocks: the text between tags that start a new line. The
first pass labels blocks by what they are made of. Mostly links, or part of a
menu, footer, advert, form or comment: boilerplate. Long, with the stop words of
running text: content. Short blocks and long ones without stop words stay open,
and the second pass gives them the label of the nearest decided block of their
section. Inside an article open blocks are content unless they stand between
two blocks of links. On a page without any content block the open ones are the text.

Null and empty pages, and pages without content, give an empty text."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.shipping import ship_package

#: Elements whose content is never shown as text. Without an end tag the first
#: kind runs to the end of the page.
RAW = "script style title textarea".split()
HIDDEN = RAW + "noscript template iframe svg canvas select datalist object audio video math".split()
#: Elements that hold no article text.
BOILERPLATE = frozenset("nav footer aside form button menu dialog".split())
#: Elements and class names that hold the article.
ARTICLE = frozenset("article main".split())
ARTICLE_NAMES = frozenset("article content post entry story".split())
#: Words in class, id and role attributes of page furniture.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: First words of class names that tell what a page has, as in ``has-sidebar``, and
#: last words of names for what stands around its parts.
MODIFIERS = frozenset("has with without no is show hide".split())
WRAPPERS = frozenset("wrap wrapper container layout".split())
#: What other pages are called: ``related-posts`` is furniture, ``related-work`` is not.
OTHERS = frozenset("article articles content item items link links news page pages post posts reading stories story topics video videos".split())
#: Tags inside a line of text; any other tag starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that close an open paragraph when their element starts.
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Frequent small words of running English, German, French and Spanish text.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are with as at be this by from or not "
    "der die das und in zu den von mit sich ist im ein eine auf für nicht "
    "le la les de des et en un une du que qui est dans pour sur pas au par "
    "el los las y del se por con no su para al lo como".split()
)
LONG, LINKED, STOPPED = 70, 0.5, 0.15

_UNSEEN = re.compile(rf"<!--|<[!?][^>]*>|<({'|'.join(HIDDEN)})(?=[\s/>])[^>]*+(?<!/)>", re.I)
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN}
#: Quotes count after an equals sign only, and if they are closed.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>""")
_NAMES = frozenset("article content post entry story".split())
#: Words in class, id and role attributes of page furniture.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: First words of class names that tell what a page has, as in ``has-sidebar``, and
#: last words of names for what stands around its parts.
MODIFIERS = frozenset("has with without no is show hide".split())
WRAPPERS = frozenset("wrap wrapper container layout".split())
#: What other pages are called: ``related-posts`` is furniture, ``related-work`` is not.
OTHERS = frozenset("article articles content item items link links news page pages post posts reading stories story topics video videos".split())
#: Tags inside a line of text; any other tag starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words that close an open paragraph when their element starts.
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Frequent small words of running English, German, French and Spanish text.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are with as at be this by from or not "
    "der die das und in zu den von mit sich ist im ein eine auf für nicht "
    "le la les de des et en un une du que qui est dans pour sur pas au par "
    "el los las y del se por con no su para al lo como".split()
)
LONG, LINKED, STOPPED = 70, 0.5, 0.15

_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>", re.S)
_HIDDEN = re.compile(rf"<({'|'.join(HIDDEN)})\b[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    linked: int
    boilerplate: bool
    article: int


def visible(html: str) -> str:
    """``html`` without comments and hidden elements. One scan from left to right:
    what starts first hides what is inside it."""
    out, at, start, endless = [], 0, 0, set()
    # No tag ends after the last '>', but a comment may begin there.
    tags = html.rfind(">") + 1
    comment = html.find("<!--", tags)
    html = html if comment < 0 else html[:comment]
    while m := _UNSEEN.search(html, start, tags):
        start, tag = m.end(), (m[1] or "").lower()
        if tag in endless:
            continue
        if m[0] == "<!--":
            end = html.find("-->", start) + 3
            start = end if end > 2 else len(html)
        elif tag:
            end = _ENDS[tag].search(html, start)
            if end is None and tag not in RAW:
                endless.add(tag)
                continue
            start = end.end() if end else len(html)
        out += [html[at : m.start()], " " * bool(tag)]
        at = start
    return "".join(out) + html[at:]


def is_furniture(name: list[str]) -> bool:
    """Whether the words of one class name, id or role mean page furniture."""
    found = [i for i, word in enumerate(name) if word in BOILERPLATE_NAMES]
    if not found or name[0] in MODIFIERS:
        return False
    if name[-1] in WRAPPERS and ARTICLE_NAMES.intersection(name[: found[0]]):
        return False
    return any(name[i] != "related" or i + 1 == len(name) or name[i + 1] in OTHERS for i in found)


def _names(attributes: str) -> tuple[bool, bool]:
    """Whether the names of an element mean furniture, and an article."""
    if "=" not in attributes:
        return False, False
    names = [
        words for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()
        if (words := [p.lower() for p in _PART.findall(name)])
    ]
    return any(map(is_furniture, names)), any(not ARTICLE_NAMES.isdisjoint(words) for words in names)


def blocks_of(html: str, trust_wrappers: bool = True) -> list[Block]:
    """Blocks with their text, the letters in links, and the sections they are in.
    Unless wrappers are trusted, an article or main element is no furniture
    whatever the names around it say."""
    html = visible(html)
    tags = html.rfind(">") + 1
    out: list[Block] = []
    open_tags: list[tuple[str, bool, int]] = []  # tag, whether boilerplate, number of the article
    parts: list[str] = []
    linked = links = articles = at = 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            _, boilerplate, article = open_tags[-1] if open_tags else ("", False, 0)
            out.append(Block(text, linked, boilerplate, article))
        parts.clear()
        linked = 0

    for m in _TAG.finditer(html, 0, tags):
        if m.start() > at:
            parts.append(piece := html[at : m.start()])
            linked += len(piece) * (links > 0)
        at = m.end()
        tag, ends = m[2].lower(), bool(m[1])
        if tag == "a":
            links = 0 if ends else 1
        if tag == "br":
            parts.append(" ")
        furniture, story = (False, False) if ends or tag == "a" else _names(m[3])
        if tag in INLINE and not furniture:
            if ends and any(t == tag for t, _, _ in open_tags):  # an inline element that was set apart
                close()
                while open_tags.pop()[0] != tag:
                    pass
            continue
        close()
        if ends:
            if any(t == tag for t, _, _ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            if tag in CLOSES_P and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
            _, boilerplate, article = open_tags[-1] if open_tags else ("", False, 0)
            if tag in ARTICLE and (tag == "main" or not trust_wrappers):
                boilerplate = False
            if tag in ARTICLE or story and not article:
                articles += 1
                article = articles
            boilerplate |= tag in BOILERPLATE or tag == "header" and not article
            boilerplate |= tag not in ("html", "body", *ARTICLE) and furniture
            open_tags.append((tag, boilerplate, article))
    if at < len(html):
        parts.append(html[at:])
    close()
    return out


def first_label(block: Block) -> bool | None:
    """Content, boilerplate, or None for an open block."""
    if block.boilerplate or block.linked > LINKED * len(block.text):
        return False
    if len(block.text) < LONG:
        return None
    words = block.text.lower().split()
    return True if sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOPPED * len(words) else None


def nearest_decided(blocks: list[Block], labels: list[bool | None], step: int) -> list[int | None]:
    """The last decided block before each (``step`` 1) or the first after it
    (-1) in its section. Furniture inside an article says nothing about the
    text around it."""
    out: list[int | None] = [None] * len(blocks)
    last: dict[int, int] = {}
    for i in range(len(blocks))[::step]:
        block = blocks[i]
        out[i] = last.get(block.article)
        if labels[i] is not None and not (block.article and block.boilerplate):
            last[block.article] = i
    return out


def main_text(html: str | None) -> str:
    """Content blocks in page order, one line each."""
    blocks = blocks_of(html or "")
    labels = [first_label(b) for b in blocks]
    if labels and not any(x is not False for x in labels):
        blocks = blocks_of(html or "", trust_wrappers=False)
        labels = [first_label(b) for b in blocks]
    if True not in labels:
        # A short page, or one in another language: nothing speaks against its open blocks.
        return "\n".join(b.text for b, label in zip(blocks, labels) if label is None and any(map(str.isalnum, b.text)))
    before, after = nearest_decided(blocks, labels, 1), nearest_decided(blocks, labels, -1)
    kept = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if label is None:
            near = [j for j in (before[i], after[i]) if j is not None]
            if block.article:
                label = len(near) < 2 or any(labels[j] for j in near)
            else:
                label = bool(near) and labels[min(near, key=lambda j: (abs(j - i), not labels[j]))]
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select("page_id", "url", extracted("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    ship_package(spark)
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))
