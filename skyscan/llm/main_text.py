"""Main text of web pages: markup rules plus differencing against the page with the nearest URL.

Pages of a host are ordered by URL path, and each is paired with the neighbour whose
path it shares the longest beginning with.  Their text lines are aligned by a longest
common subsequence; lines that both pages have are the site's template and are deleted.
Only hashes of lines travel to find them, so the pages themselves never meet.

Markup adds two things that a comparison cannot tell.  Menus, footers, adverts and the like
are never text, even if no other page has them.  An ``article`` or ``main`` element that holds
most of what the comparison leaves is the text, whole, even where a copy of the page repeats it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyscan.llm.common import set_aside, written
from skyscan.operators.ordered import previous_row

_NOT_TEXT = frozenset(
    "script style noscript template head title nav header footer aside form button select textarea iframe object svg "
    "canvas audio video dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer "
    "footer header menu modal nav navbar navigation newsletter notice notices popup promo related respond share sharing "
    "sidebar social sponsor sponsored subscribe widget".split())
_PLAIN_NAMES = frozenset(  # words that say where or what kind of box something is, not what it is about
    "area bar block bottom box button buttons container content form global group icons inner item items left link links list "
    "main outer page panel post posts right section site slot top unit wrap wrapper".split())
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog".split())
_MAIN = frozenset(("article", "main"))
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math meter nobr q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_NAME = re.compile(r"[A-Za-z]+")


def _sets_aside(names: str | None) -> bool:
    """True if a class or id, such as ``site-footer`` but not ``footer-design``, names a part beside the text."""
    for name in (names or "").split():
        words = {word.lower() for word in _NAME.findall(name)}
        if words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLAIN_NAMES:
            return True
    return False


class _Lines(HTMLParser):
    """Collects ``(line, in the article)`` for the text that the markup does not rule out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self._open: list[tuple[str, bool, bool]] = []  # tag, hides its text, belongs to the article
        self._parts: list[str] = []
        self._hidden = self._main = False
        self._aside_paragraph = False  # paragraphs often lack an end tag, so they are not kept among the open elements

    def end_line(self) -> None:
        line = " ".join("".join(self._parts).split())
        if line:
            self.lines.append((line, self._main))
        self._parts.clear()

    def _enter(self) -> None:
        self._hidden = bool(self._open) and self._open[-1][1]
        self._main = bool(self._open) and self._open[-1][2]

    def handle_starttag(self, tag, attrs):
        if tag in _INLINE and not attrs and not self._hidden:
            return
        if tag not in _INLINE:
            self.end_line()
        if tag in _VOID:
            return
        hides = tag in _NOT_TEXT
        for name, value in attrs:
            if name in ("class", "id"):
                hides |= tag not in ("html", "body") and _sets_aside(value)
            elif name == "role":
                hides |= value in _ASIDE_ROLES
            elif name == "hidden":
                hides = True
        if tag not in _INLINE:
            self._aside_paragraph = tag == "p" and hides
        hides |= self._hidden
        if tag == "p" or tag in _INLINE and not hides:
            return
        self._open.append((tag, hides, self._main or tag in _MAIN))
        self._enter()

    def handle_startendtag(self, tag, attrs):
        if tag not in _INLINE:
            self.end_line()

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.end_line()
            self._aside_paragraph = False
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                del self._open[depth:]
                self._enter()
                break

    def handle_data(self, data):
        if not (self._hidden or self._aside_paragraph):
            self._parts.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    """The page's text lines and whether each stands in an ``article`` or ``main`` element.

    A line is the text of one block, with references decoded and white space reduced
    to single blanks.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return parser.lines


def shared_lines(page: list[int], other: list[int]) -> list[int]:
    """Positions of ``page`` that a longest common subsequence with ``other`` matches.

    None if it matches every line: the pages are then copies, not one template.
    """
    places: dict[int, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    every = (1 << len(other)) - 1
    rows = [every]  # a zero bit in row i: the first i lines of the page gain a match at that line of the other
    for line in page:
        hits = rows[-1] & places.get(line, 0)
        rows.append(((rows[-1] + hits) | (rows[-1] - hits)) & every)
    found, i, j = [], len(page), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1] if len(found) < len(page) else []


def text_lines(lines: list[tuple[str, bool]], template: list[int]) -> list[str]:
    """The lines that are the page's text, given the positions that it shares with its neighbour."""
    shared = set(template)
    inside = sum(len(line) for line, marked in lines if marked)
    beside = sum(len(line) for i, (line, marked) in enumerate(lines) if not marked and i not in shared)
    if inside > beside:
        return [line for line, marked in lines if marked]
    return [line for i, (line, marked) in enumerate(lines) if marked or i not in shared]


def _common_start(a: Column, b: Column) -> Column:
    """How many segments two paths have in common before they part."""
    same = F.zip_with(F.split(a, "/"), F.split(b, "/"), lambda x, y: x.eqNullSafe(y))
    parting = F.array_position(same, F.lit(False))
    return F.when(parting == 0, F.size(same)).otherwise(parting - 1)


def template_lines(pages: DataFrame) -> DataFrame:
    """``page, template``: positions of the lines that each page shares with its nearest neighbour.

    ``pages`` holds ``page`` (a unique number), ``host``, ``path`` and ``lines`` (hashes).
    """
    # Ranges of the URL order, written once so that their bounds cannot shift.  A busy host spans many of them.
    ranged = written(pages.repartitionByRange("host", "path", "page").withColumn("range", F.spark_partition_id()), "pages")
    pairs = previous_row(ranged, ["host"], ["path", "page"], F.col("range"), ["page", "path", "lines"], "b_")
    pairs = pairs.where(F.col("b_page").isNotNull())
    start = _common_start(F.col("path"), F.col("b_path")).alias("start")
    both = pairs.select("page", "lines", F.col("b_lines").alias("other"), start).union(
        pairs.select("b_page", "b_lines", "lines", start))
    nearest = both.groupBy("page").agg(F.max_by(F.struct("lines", "other"), F.struct("start", F.hash("other"))).alias("pair"))

    @F.pandas_udf("array<int>")
    def align(lines: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([shared_lines(list(a), list(b)) for a, b in zip(lines, other)], dtype=object)

    return nearest.select("page", align("pair.lines", "pair.other").alias("template")).where(F.size("template") > 0)


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the page's text without the parts that repeat or that markup sets aside.

    Lines are joined by one blank in page order.  Defined cases: a null or empty page
    gives an empty text; a page without a URL, or alone on its host, has no template;
    repeated rows count as one page and each keep their text; a column named
    ``main_text`` is replaced.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    pages, names = set_aside(pages.drop("main_text"), url_col, html_col)
    keyed = pages.withColumn("_page", F.xxhash64(url_col, html_col))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [page_lines(html) for html in batch["html"]]
            yield pd.DataFrame({
                "page": batch["page"], "host": batch["host"], "path": batch["path"],
                "lines": [[int.from_bytes(blake2b(line.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
                           for line, _ in lines] for lines in parsed]})

    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    light = keyed.select(F.col("_page").alias("page"), F.lower(F.regexp_extract(url, parts, 1)).alias("host"),
                         F.regexp_extract(url, parts, 2).alias("path"), F.col(html_col).alias("html")).where("host != ''")
    light = light.mapInPandas(hashed, "page long, host string, path string, lines array<long>")
    templates = written(template_lines(light.dropDuplicates(["page"])), "templates")

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([" ".join(text_lines(page_lines(page), [] if positions is None else positions))
                          for page, positions in zip(html, template)], dtype=object)

    return keyed.join(templates, keyed["_page"] == templates["page"], "left").withColumn(
        "main_text", text(F.col(html_col), F.col("template"))).drop("_page", "template").drop(templates["page"]).withColumnsRenamed(names)
