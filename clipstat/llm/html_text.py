"""Main text of web pages by wrapper induction.

Pages of one host share a template.  Each page's element tree is aligned with the host's longest
page by simple tree matching; over all pages of the host, aligned elements whose text stays the
same are template and those whose text varies are slots for content.  A page loses only text that
is the template's own, not other text in the same place.  What a page's markup
names as furniture (menus, footers, adverts, comments and the like) is left out as well.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstat.operators.maintain import stage

#: An element is template if its text is that of the longest page on this share of the host's other pages.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 3

#: Templates of all hosts are broadcast up to so many characters, and joined by host beyond.
BROADCAST_CHARS = 32_000_000

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub "
              "sup time tt u var wbr".split())
_FURNITURE = set("head nav header footer aside script style noscript template iframe button select textarea menu "
                 "dialog svg object canvas".split())
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|"
    r"notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe)(?:$|[\s_-])", re.I)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_DEEPEST = 150


@lru_cache(10_000)
def _kind(tag: str, names: str) -> tuple[str, bool]:
    """What elements are aligned by, and whether they are furniture by name, or a form."""
    named = bool(names and tag not in ("html", "body", "main") and _FURNITURE_NAMES.search(names))
    return tag + ("." + re.sub(r"\d+", "", names) if names else ""), tag == "form" or named


class Element:
    __slots__ = ("tag", "key", "furniture", "named", "parts")

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]] = ()):
        names = " ".join([v or "" for k, v in attrs if k in ("class", "id", "role")]) if attrs else ""
        self.tag, self.parts = tag, []
        self.furniture = tag in _FURNITURE
        #: ``named`` elements are furniture unless they turn out to hold the page's content.
        self.key, self.named = _kind(tag, names)


class _Builder(HTMLParser):
    """Element tree of a page; elements left open end with their parent or at the next of their kind.

    Elements nested deeper than ``_DEEPEST`` give their content to the last element above that depth, or to the
    outermost furniture below it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.deep, self.deep_furniture = [Element("")], Counter(), 0
        self.into = self.open[0].parts

    def close_from(self, k: int):
        first, below = self.open[k], self.open[max(k, _DEEPEST):]
        del self.open[k:]
        if not below:
            self.into = self.open[-1].parts
            return
        self.deep.subtract([x.tag for x in below])
        if k <= self.deep_furniture:
            self.deep_furniture = 0
        self.into = self.open[self.deep_furniture or min(k, _DEEPEST) - 1].parts
        if k >= _DEEPEST and first.tag not in _INLINE:
            self.into.append(Element(first.tag))  # ends the line of text

    def handle_starttag(self, tag, attrs):
        ends = _CLOSES.get(tag) or (set() if tag in _INLINE else {"p"})
        for k in range(len(self.open) - 1, max(0, len(self.open) - _DEEPEST), -1):
            if self.open[k].tag in ends:
                self.close_from(k)
                break
            if self.open[k].tag not in _INLINE:
                break
        element = Element(tag, attrs)
        self.into.append(element)
        if tag in _VOID:
            return
        self.open.append(element)
        if len(self.open) <= _DEEPEST:
            self.into = element.parts
            return
        self.deep[tag] += 1
        if not self.deep_furniture and (element.furniture or element.named):
            self.deep_furniture, self.into = len(self.open) - 1, element.parts

    def handle_endtag(self, tag):
        last = len(self.open) - 1
        for k in range(last if last < _DEEPEST or self.deep[tag] else _DEEPEST - 1, 0, -1):
            if self.open[k].tag == tag:
                self.close_from(k)
                break

    def handle_data(self, data):
        self.into.append(data)


def parse(html: str) -> Element:
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.open[0]


def _open_wrappers(root: Element) -> set[int]:
    """Ids of the named elements and forms that hold the page's content and are no furniture: those around its
    article or main element if none stands outside of them, else a form with more text than all outside, and
    any such element if there is no text outside."""
    opened: set[int] = set()
    while True:
        outside, closed, articles = 0, {}, []

        def walk(element: Element, around: tuple[Element, ...], article: bool):
            nonlocal outside
            if element.furniture and not (element.tag == "header" and article):
                return
            if element.tag == "main" or element.tag == "article" and not (element.named and article):
                articles.append(around)
                article = True
            elif element.named and id(element) not in opened:
                around += (element,)
            for part in element.parts:
                if isinstance(part, Element):
                    walk(part, around, article)
                elif around:
                    closed[around[0]] = closed.get(around[0], 0) + len(part.strip())
                else:
                    outside += len(part.strip())

        walk(root, (), False)
        if articles:
            least = min(map(len, articles))
            return opened | {id(x) for around in articles if len(around) == least for x in around}
        more = {id(x) for x, size in closed.items() if size > outside and (x.tag == "form" or not outside)}
        if not more:
            return opened
        opened |= more


class Outline:
    """A tree in which neighbours of one kind are one node, so that lists of any length look alike."""

    __slots__ = ("key", "sources", "text", "children")

    def __init__(self, key: str, sources: list[Element], text: str = ""):
        self.key, self.sources, self.children = key, sources, []
        words: list[str] = []
        groups: list[tuple[str, list[Element]]] = []

        def add(element: Element):
            for part in element.parts:
                if isinstance(part, str):
                    words.append(part)
                elif part.tag in _INLINE:  # belongs to the block around it
                    add(part)
                elif groups and groups[-1][0] == part.key:
                    groups[-1][1].append(part)
                else:
                    groups.append((part.key, [part]))

        for source in sources:
            add(source)
        self.text = text or xxhash.xxh3_64_hexdigest(" ".join(" ".join(words).split()).encode("utf-8", "replace"))
        self.children = [Outline(k, members) for k, members in groups]

    def packed(self) -> list:
        return [self.key, self.text, [x.packed() for x in self.children]]

    def nodes(self) -> Iterator["Outline"]:
        yield self
        for child in self.children:
            yield from child.nodes()


@lru_cache(200)
def _template(text: str) -> Outline:
    def unpack(item: list) -> Outline:
        node = Outline(item[0], [], item[1])
        node.children = [unpack(x) for x in item[2]]
        return node
    return unpack(json.loads(text))


def align(a: Outline, b: Outline) -> tuple[int, list[tuple[Outline, Outline]]]:
    """Simple tree matching: the most pairs of equal kind that keep order and descent."""
    if a.key != b.key:
        return 0, []
    best = [[(0, None)] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            size, pairs = align(x, y) if x.key == y.key else (0, [])
            best[i][j] = max((best[i - 1][j][0], "up"), (best[i][j - 1][0], "left"),
                             (best[i - 1][j - 1][0] + size, pairs) if size else (-1, ""), key=lambda t: t[0])
    i, j, found = len(a.children), len(b.children), [(a, b)]
    while i and j:
        step = best[i][j][1]
        if step == "up":
            i -= 1
        elif step == "left":
            j -= 1
        else:
            found += step
            i, j = i - 1, j - 1
    return best[-1][-1][0] + 1, found


def compare(html: str | None, template: str | None) -> tuple[str, list[int]]:
    """Hash of the page's text outside furniture, equal for copies of a page; and for each node of the template:
    0 not on the page, 1 there with another text, 2 with the same."""
    if html is None or template is None:
        return "", []
    kept, root = _template(template), parse(html)
    state = {id(a): 1 + (a.text == b.text) for a, b in align(kept, Outline("", [root]))[1]}
    content = xxhash.xxh3_128_hexdigest(_blocks(root, set()).encode("utf-8", "replace"))
    return content, [state.get(id(node), 0) for node in kept.nodes()]


def main_text(html: str | None, template: str | None = None, constant: list[int] | None = None) -> str:
    """Blocks of the page outside furniture and template, one per line; within an article or main element if
    the page has one, and then all of them.  Void for null."""
    root = parse(html or "")
    fixed = set()
    if template is not None and constant is not None and len(constant):
        numbers = {id(node): k for k, node in enumerate(_template(template).nodes())}
        constant = set(constant)
        fixed = {id(s) for a, b in align(_template(template), Outline("", [root]))[1]
                 if numbers[id(a)] in constant and a.text == b.text for s in b.sources}
    return _blocks(root, fixed)


def _blocks(root: Element, fixed: set[int]) -> str:
    """Text outside furniture, and outside an article or main element without the elements whose ids are ``fixed``."""
    blocks, line, inside, opened = [], [], [], _open_wrappers(root)

    def end():
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            blocks.append((text, any(inside)))

    def walk(element: Element, constant_block: bool = False, sure: bool = True):
        main = element.tag == "main" or element.tag == "article" and not (element.named and inside)
        if (element.furniture or element.named and not main and id(element) not in opened) \
                and not (element.tag == "header" and inside):
            return
        # An article named like comments or teasers, or in such an element, does not rule out the text around it.
        sure = element.tag == "main" or sure and (not element.named or element.tag == "form")
        if element.tag not in _INLINE:
            end()
            constant_block = id(element) in fixed and not inside and not main
        if element.tag == "br":
            line.append(" ")
        inside.extend([sure] * main)
        for part in element.parts:
            if isinstance(part, Element):
                walk(part, constant_block, sure)
            elif not constant_block:
                line.append(part)
        if element.tag not in _INLINE:
            end()
        del inside[len(inside) - main:]

    walk(root)
    within = any(x for _, x in blocks)
    return "\n".join(text for text, x in blocks if x or not within)


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each in the column ``into``.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by a line end in page order.  Null or empty pages give an empty text.  Pages without a host in their URL,
    and hosts with fewer than three different pages, have no template; the markup alone decides there.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]+)", 1))
    pages = pages.withColumn("_host", F.when(host != "", host))

    @F.pandas_udf("string")
    def outline(html: pd.Series) -> pd.Series:
        return html.map(lambda x: json.dumps(Outline("", [parse(x)]).packed()))

    @F.pandas_udf("content string, states array<int>")
    def compared(html: pd.Series, template: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([compare(a, b) for a, b in zip(html, template)], columns=["content", "states"])

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series, constant: pd.Series) -> pd.Series:
        return pd.Series([main_text(*x) for x in zip(html, template, constant)], dtype=str)

    first = pages.where(F.col("_host").isNotNull() & F.col(html_col).isNotNull()).groupBy("_host").agg(
        F.max(F.struct(F.length(html_col), F.col(html_col).alias("html"))).alias("longest"), F.count(F.lit(1)).alias("n")).where(f"n >= {TEMPLATE_PAGES}")
    templates = stage(first.select(F.col("_host").alias("_of"), outline("longest.html").alias("_template")), "page_templates")
    small = (templates.agg(F.sum(F.length("_template"))).first()[0] or 0) <= BROADCAST_CHARS
    near = F.broadcast if small else lambda df: df

    # Copies of a page have one vote; the greatest states are those of the longest page if it is among them.
    votes = pages.join(near(templates), F.col("_host") == F.col("_of")) \
        .select("_of", compared(F.col(html_col), F.col("_template")).alias("seen")) \
        .groupBy("_of", "seen.content").agg(F.max("seen.states").alias("states"))
    states = votes.select("_of", F.posexplode("states").alias("node", "state"))
    counts = states.groupBy("_of", "node").agg(
        F.count(F.when(F.col("state") > 0, 1)).alias("there"), F.count(F.when(F.col("state") == 2, 1)).alias("same"))
    fixed = counts.where(f"there >= {TEMPLATE_PAGES} and same - 1 >= {TEMPLATE_SHARE} * (there - 1)") \
        .groupBy("_of").agg(F.collect_list("node").alias("_constant"))
    known = stage(templates.join(fixed, "_of", "left"), "page_wrappers")
    out = pages.join(near(known), F.col("_host") == F.col("_of"), "left")
    return out.withColumn(into, text(F.col(html_col), F.col("_template"), F.col("_constant"))) \
        .drop("_host", "_of", "_template", "_constant")
