"""Hyperlink extraction from HTML listing pages with JVM regular
expressions.

Comments and script elements are blanked first by one left-to-right scan,
so whichever starts first wins, as in an HTML tokenizer; an unclosed comment
or script runs to the end of the page. Start tags are matched with quoted
attribute values taken whole, so a ``>`` inside quotes does not end a tag.
Attributes are then walked in order and the first ``href`` wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments and script elements, blanked before looking for anchors.
HIDDEN_PATTERN = r"(?is)<!--.*?(?:-->|$)|<script(?=[\s/>]).*?(?:</script\s*>|$)"

# An <a> start tag in any case, with quoted values taken whole.
ANCHOR_PATTERN = r"""(?is)<a(?=[\s/>])(?:"[^"]*+"|'[^']*+'|[^'">])*+>"""

# One attribute of a start tag: name, then an optional quoted or bare value.
ATTRIBUTE_PATTERN = r"""(?s)([^\s"'>/=]+)(?:\s*=\s*("[^"]*+"|'[^']*+'|[^\s"'>]++))?"""


def anchor_tags(html: Column) -> Column:
    """Array of the <a> start tags of a page outside comments and scripts."""
    visible = F.regexp_replace(html, F.lit(HIDDEN_PATTERN), F.lit(" "))
    return F.regexp_extract_all(visible, F.lit(ANCHOR_PATTERN), F.lit(0))


def texts_before_anchors(html: Column) -> Column:
    """For each of :func:`anchor_tags` the text between it and the nearest ``>``
    before it. Hidden elements end with a ``>`` too."""
    visible = F.regexp_replace(html, F.lit(HIDDEN_PATTERN), F.lit(">"))
    # Starting only after a '>' keeps the search linear.
    pattern = "(?is)(?<![^>])([^>]*?)" + ANCHOR_PATTERN.removeprefix("(?is)")
    return F.regexp_extract_all(visible, F.lit(pattern), F.lit(1))


def _unquote(v: Column) -> Column:
    quoted = v.startswith('"') | v.startswith("'")
    return F.when(quoted, v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)


def href_of(tag: Column) -> Column:
    """The value of the first ``href`` attribute of a start tag as written,
    or NULL when there is none."""
    attrs = F.substring(tag, 3, 1 << 30)
    names = F.regexp_extract_all(attrs, F.lit(ATTRIBUTE_PATTERN), F.lit(1))
    values = F.regexp_extract_all(attrs, F.lit(ATTRIBUTE_PATTERN), F.lit(2))
    pairs = F.arrays_zip(names.alias("n"), values.alias("v"))
    hrefs = F.filter(pairs, lambda p: F.lower(p["n"]) == F.lit("href"))
    return F.get(hrefs, 0)["v"]


def hrefs(html: Column) -> Column:
    """Non-empty href values of a page's anchors, in document order.

    Quotes are taken off in a pass of their own, as that repeats its input:
    within :func:`href_of` it would search the attributes again each time."""
    found = F.transform(F.transform(anchor_tags(html), href_of), _unquote)
    return F.filter(found, lambda h: h.isNotNull() & (F.length(h) > 0))


def hrefs_with_text(html: Column) -> Column:
    """:func:`hrefs` as structs of ``href`` and the text ``before`` its anchor."""
    found = F.transform(F.transform(anchor_tags(html), href_of), _unquote)
    pairs = F.arrays_zip(found.alias("href"), texts_before_anchors(html).alias("before"))
    return F.filter(pairs, lambda p: p["href"].isNotNull() & (F.length(p["href"]) > 0))
