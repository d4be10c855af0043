"""Main text of web pages, by deducing each host's page template.

Pages of one host are filled from one template. Every container element of a
page is a token, named by its path of tags and classes. Tokens that occur
equally often on the same pages, so with equal occurrence vectors, form an
equivalence class. Classes whose tokens come once per page, on at least
half of the host's pages, are valid; nested in each other they make up the template. Its
slots are what lies between them. The slot with the article is extracted:
the `article` or `main` element if the template has one, otherwise the innermost
template element that holds nearly all text. Slots inside it that read the
same on every page (notices, calls to subscribe) are left out.

Occurrence vectors are compared by order-free hash sums, so they are built
with ordinary partial aggregation, however many pages a host has.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are recognised by element and class names and not extracted. An
element that wraps the article or most of the text is none of these, whatever its name.
Null and empty pages and pages without text give an empty text; pages with a
null or odd address share one template. A page unlike its host's template is read
by the same rules on its own.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.stored import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title|select)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-zA-Z!?][^>]*>", re.DOTALL | re.IGNORECASE)
MARKS = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that hold other content; they make up a page's outline.
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table tbody tr td th "
                       "head dialog fieldset menu button figure blockquote details h1".split())
# Elements within which text runs on without a break.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements without content or end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when one of the same group opens in the same table: their end tags may be left out.
CELLS, ROWS, PARTS = (frozenset(names.split()) for names in ("td th", "td th tr", "td th tr tbody"))
ENDED_BY = {"td": CELLS, "th": CELLS, "tr": ROWS, "tbody": PARTS}
# Elements that never hold main text.
ASIDE_ELEMENTS = frozenset("head nav header footer aside form dialog menu button fieldset".split())
# Words in class, id or role that mark menus, headers, footers, sidebars, notices, adverts and comments.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Words that only say what an aside is made of or where it stands ("comment-list", "sidebar-left").
SHAPE_WORDS = frozenset(
    "area bar block bottom box button buttons container content form icons inner item items left links list media "
    "outer panel posts primary right secondary section signup slot top unit wrap wrapper".split())
# Words for a state of the page, which name no element ("has-sidebar", "no-comments").
STATE_WORDS = frozenset("closed disabled enabled has hide is no not open show with without".split())
# Elements that mark the article, and asides that never hold it unless they hold one of these.
ANCHORS = frozenset(("article", "main", "h1"))
MENUS = frozenset("head nav header footer aside dialog menu button".split())
KEPT_WHOLE = frozenset(("html", "body", "main"))
LEAST_SHARE = 0.5
MOST_TEXT = 0.7
LEAST_PAGES = 3


def names_aside(marks: str) -> bool:
    """Whether a class, id or role among `marks` names a menu, sidebar, advert or the like."""
    for name in marks.split():
        words = [w.lower() for w in WORD.findall(name)]
        while len(words) > 1 and words[-1] in SHAPE_WORDS:
            words.pop()
        if words and words[-1] in ASIDE_WORDS and STATE_WORDS.isdisjoint(words):
            return True
    return False


class Outline:
    """A page's containers and text: nodes as (token, parent, name, marked), texts as (node, text).

    `marked` elements are called like an aside; `aside` tells for each node whether it lies in one.
    `wrappers` are tokens of marked elements known to hold the article.
    """

    def __init__(self, page: str, wrappers: Collection[int] = ()):
        self.nodes = [(0, -1, "page", False)]
        self.texts: list[tuple[int, str]] = []
        stack, at = [0], 0
        tables = [0]  # depths in the stack at which the open tables stand
        singled = ""  # a paragraph, heading, item or span called like an aside, while it is open
        for mark in MARKUP.finditer(page):
            if mark.start() > at:
                self.texts.append((stack[-1], html.unescape(page[at:mark.start()])))
            at = mark.end()
            name = (mark["name"] or "").lower()
            if not name:
                continue
            if singled and not mark["close"] and (name in ("p", "li") and singled == name or singled == "p" and name in CONTAINERS):
                # Its end tag was left out.
                while self.nodes[stack.pop()][2] != singled:
                    pass
                singled = ""
            if name not in INLINE:
                self.texts.append((stack[-1], " "))
            if name not in CONTAINERS:
                if name == singled or not (singled or mark["close"] or name in EMPTY) and self._called_aside(mark["attributes"]):
                    singled = name
                else:
                    continue
            if not mark["close"]:
                if not mark["attributes"].endswith("/"):
                    if name in ENDED_BY:
                        for depth in range(tables[-1] + 1, len(stack)):
                            if self.nodes[stack[depth]][2] in ENDED_BY[name]:
                                del stack[depth:]
                                break
                    elif name == "table":
                        tables.append(len(stack))
                    stack.append(self._add(stack[-1], name, mark["attributes"]))
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if self.nodes[stack[depth]][2] == name:
                    del stack[depth:]
                    while tables[-1] >= len(stack):
                        tables.pop()
                    break
            if singled and all(self.nodes[i][2] != singled for i in stack):
                singled = ""
        if at < len(page):
            self.texts.append((stack[-1], html.unescape(page[at:])))
        self.aside = self._asides(wrappers)

    def _asides(self, wrappers: Collection[int]) -> list[bool]:
        marks = [0]
        for _, parent, _, marked in self.nodes[1:]:
            marks.append(marks[parent] + marked)
        size = [0] * len(self.nodes)
        for node, text in self.texts:
            size[node] += len(text.strip())
        free = sum(n for n, m in zip(size, marks, strict=True) if not m)
        for i in range(len(size) - 1, 0, -1):
            size[self.nodes[i][1]] += size[i]
        anchors = [i for i, node in enumerate(self.nodes) if node[2] in ANCHORS and size[i]]
        least = min((marks[i] for i in anchors), default=len(marks))
        around: dict[int, int] = {}  # what holds an anchor: 1 for an article, 0 for only a heading
        for at in anchors if least else ():
            article = int(self.nodes[at][2] != "h1")
            while marks[at] and marks[at] <= least and around.get(at, -1) < article:
                around[at] = article
                at = self.nodes[at][1]
        aside = [False]
        for i, (token, parent, name, marked) in enumerate(self.nodes[1:], 1):
            wraps = marked and (token in wrappers or marks[i] <= least and (
                2 * size[i] > size[0] and (i in around or name not in MENUS) or around.get(i) and size[i] > free))
            aside.append(aside[parent] or (marked and not wraps))
        return aside

    @staticmethod
    def _called_aside(attributes: str) -> bool:
        return bool(attributes) and any(names_aside(m[2] or m[3] or m[4] or "") for m in MARKS.finditer(attributes))

    def _add(self, parent: int, name: str, attributes: str) -> int:
        marks = " ".join(m[2] or m[3] or m[4] or "" for m in MARKS.finditer(attributes))
        marked = name in ASIDE_ELEMENTS or (name not in KEPT_WHOLE and names_aside(marks))
        token = xxhash.xxh3_64_intdigest(f"{self.nodes[parent][0]} {name} {marks}") >> 1
        self.nodes.append((token, parent, name, marked))
        return len(self.nodes) - 1

    def node_texts(self) -> list[tuple[int, int]]:
        """Size and hash of the main text within each node, without what lies in asides."""
        parts: list[list[str]] = [[] for _ in self.nodes]
        for node, text in self.texts:
            if not self.aside[node]:
                parts[node].append(text)
        own = [" ".join("".join(p).split()) for p in parts]
        size, digest = [len(t) for t in own], [xxhash.xxh3_64_intdigest(t) for t in own]
        # Children follow their parents, so each is complete when it is added to its parent.
        for node in range(len(own) - 1, 0, -1):
            if size[node]:
                parent = self.nodes[node][1]
                size[parent] += size[node]
                digest[parent] = (digest[parent] * 31 + digest[node]) & 0xFFFFFFFFFFFFFFFF
        return list(zip(size, digest, strict=True))

    def main_text(self, main: int | None, constant: set[int]) -> str:
        """Text of the template's main element, without slots that are the same on all pages."""
        starts = {i for i, node in enumerate(self.nodes) if node[0] == main and not self.aside[i]}
        if not starts:
            starts = self._own_main()
        inside, found = [], []
        for i, (token, parent, _, _) in enumerate(self.nodes):
            inside.append(not self.aside[i] and (i in starts or (parent >= 0 and inside[parent] and token not in constant)))
        for node, text in self.texts:
            found.append(text if inside[node] else " ")
        return " ".join("".join(found).split())

    def _own_main(self) -> set[int]:
        for wanted in ("article", "main", "body"):
            if found := {i for i, node in enumerate(self.nodes) if node[2] == wanted and not self.aside[i]}:
                return found
        return {0}


TOKENS = ("host string, token long, parent long, name string, marked boolean, times int, page_hash int, times_hash int, "
          "chars long, text_hash long")
TEMPLATES = "host string, main long, constant array<long>, wrappers array<long>"


def _page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per page and token: how often it occurs, hashes of page and count, and the size and hash of its text."""
    for batch in batches:
        rows = []
        for host, key, page in zip(batch["host"], batch["key"], batch["html"], strict=True):
            outline, seen = Outline(page), {}
            for (token, parent, name, marked), aside, (size, text) in zip(outline.nodes, outline.aside, outline.node_texts(),
                                                                          strict=True):
                if not aside:
                    above = outline.nodes[parent][0] if parent >= 0 else -1
                    times, chars, digest = seen.get(token, (above, name, marked, 0, 0, 0))[3:]
                    seen[token] = (above, name, marked, times + 1, chars + size,
                                   digest ^ (text >> 1))
            for token, (above, name, marked, times, chars, digest) in seen.items():
                vector = xxhash.xxh3_64_intdigest(f"{key} {times}")
                rows.append((host, token, above, name, marked, times, vector & 0x7FFFFFFF, vector >> 33, chars, digest))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in TOKENS.split(", ")])


def _template(tokens: pd.DataFrame) -> pd.DataFrame:
    """One host's template from its valid tokens: the main element, the constant slots, and wrappers called like asides."""
    known = {t.token: t for t in tokens.itertuples()}

    within = defaultdict(list)
    for t in known.values():
        within[t.parent].append(t)
    nested = [known[0]]
    for t in nested:
        nested += within[t.token]
    reached = {t.token for t in nested}
    template = [t for t in known.values() if t.token in reached]
    named = [t for wanted in ("article", "main") for t in template if t.name == wanted]
    total = known[0].chars
    holding = sorted((t for t in template if t.chars >= MOST_TEXT * total), key=lambda t: (t.chars, -t.depth))
    main = named[0] if named else holding[0]
    constant = []
    if main.pages >= LEAST_PAGES and not main.same:
        constant = [t.token for t in template if t.same and t.pages >= LEAST_PAGES and t.name != "h1"]
    wrappers = [t.token for t in template if t.marked]
    return pd.DataFrame({"host": [tokens["host"].iloc[0]], "main": [main.token], "constant": [constant],
                         "wrappers": [wrappers]})


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of every host of `pages` (host, key, html): host, main, constant, wrappers."""
    tokens = pages.mapInPandas(_page_tokens, TOKENS).groupBy("host", "token").agg(
        F.first("parent").alias("parent"), F.first("name").alias("name"), F.first("marked").alias("marked"), F.count("*").alias("pages"),
        F.max("times").alias("times"), F.sum("page_hash").alias("v0"), F.sum("times_hash").alias("v1"),
        F.sum("chars").alias("chars"), (F.min("text_hash") == F.max("text_hash")).alias("same"))
    tokens = stored(tokens, "page-tokens")
    hosts = tokens.where("token = 0").select("host", F.col("pages").alias("all_pages"))
    classes = (tokens.where("times = 1").join(hosts, "host").where(F.col("pages") >= F.col("all_pages") * LEAST_SHARE)
               .groupBy("host", "v0", "v1", "pages")
               .agg(F.collect_list(F.struct("token", "parent", "name", "marked", "chars", "same")).alias("members")))
    valid = classes.select("host", "pages", F.posexplode("members").alias("depth", "member")).select(
        "host", "pages", "depth", "member.*")
    return valid.groupBy("host").applyInPandas(_template, TEMPLATES)


def main_texts(pages: DataFrame) -> DataFrame:
    """Per row of `pages` (page_id, url, html): page_id, url, `text` and its length `n_chars`."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    keyed = rows.select("host", F.xxhash64("page_id", "url").alias("key"), "html")
    templates = stored(host_templates(keyed), "page-templates")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([Outline(page, set(wrappers)).main_text(main, set(constant))
                             for page, main, constant, wrappers in zip(*columns, strict=True)], dtype=object)

    return (rows.join(templates, "host").select("page_id", "url", extract("html", "main", "constant", "wrappers").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
