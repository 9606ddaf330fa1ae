"""Main text of web pages through wrappers inferred for each host.

A wrapper is a union-free regular expression over elements and texts.  The
pages of a host are aligned with it one after the other: elements that only
some pages have become optional, equal neighbours become one repeated group,
and texts that differ become slots.  The finished wrapper ranks the places of
texts; each page keeps its texts of the highest rank that it has itself.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.session import ship_package

HELD_WRAPPERS = 2000
#: Elements nested deeper only count where they tell whether a text belongs to the article.
MAX_DEPTH = 100
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][\w:-]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements without end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not part a block of text.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements whose end tag may be missing, and the elements whose start ends them.
_CLOSED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]), "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]),
}
#: Elements, and names in class, id and role, that mark what is not the article.
_ASIDE_TAGS = frozenset("head nav footer aside form button select dialog menu object canvas".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " cookie cookies dialog disqus footer menu menubar modal nav navbar navigation newsletter notice notices pagination pager"
    " popup promo promoted promotion related replies reply respond search share sharing sidebar social sponsor sponsored"
    " subscribe subscription toolbar widget widgets".split()
)
#: Words that may stand beside those in one name: "main-nav" is a menu, "has-sidebar" is not a sidebar.
_PLACES = frozenset(
    "site page main primary secondary left right top bottom header area container wrapper wrap box block list links items item section"
    " inner outer body bar buttons button icons panel post posts entry article content text title group form the".split()
)
_ARTICLE_NAMES = frozenset("article content entry post story".split())


def _label(tag: str, attributes: str) -> str:
    """The tag and its names in class, id and role, without their digits."""
    found = (name for m in _NAMES.finditer(attributes) for name in next(filter(None, m.groups()), "").lower().split())
    return " ".join([tag, *sorted({"-".join(words) for name in found if (words := re.findall("[a-z]+", name))})])


@lru_cache(1 << 16)
def _aside(label: str) -> bool:
    """Whether one of a label's names, as a whole, marks what is not the article."""
    names = (set(name.split("-")) for name in label.split()[1:])
    return any(words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PLACES for words in names)


def _inside(path: tuple[str, ...], label: str) -> tuple[str, ...]:
    """The path of an element with this label in ``path``; its length is bounded however deep pages nest."""
    if len(path) < MAX_DEPTH:
        return (*path, label)
    tag, *names = label.replace("-", " ").split()
    if tag in _ASIDE_TAGS or _aside(label):
        label = "aside"
    elif tag in ("article", "main", "header"):
        label = tag
    elif _ARTICLE_NAMES & set(names):
        label = "div content"
    else:
        return path
    return path if label in path[MAX_DEPTH:] else (*path, label)


def _holds_article(items: list) -> bool:
    """Whether there is an article among ``items`` that is not named as a comment or the like."""
    inside = (t for t in items if t[0] != "#" and t[0].split()[0] not in _ASIDE_TAGS)
    return any(t[0].split()[0] in ("article", "main") and not _aside(t[0]) or _holds_article(t[3]) for t in inside)


def texts(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """``(path, text)`` of every block of text, in page order."""
    tags: list[str] = []
    paths: list[tuple[str, ...]] = [()]
    block: list[str] = []
    at = 0

    def flush() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            yield paths[-1], text

    for m in _MARKUP.finditer(page):
        block.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if m[1]:
            if m[1].lower() != "title":
                continue
            yield from flush()
        elif not tag or tag in _VOID and tag != "hr":
            block.append(" " * (tag == "br"))
        elif tag in _INLINE and not _aside(_label(tag, m[4])) and (not m[2] or tag not in tags):
            continue
        else:
            yield from flush()
            if m[2]:
                if tag in tags:
                    while tags.pop() != tag:
                        paths.pop()
                    paths.pop()
            else:
                while tags and tag in _CLOSED_BY.get(tags[-1], ()):
                    tags.pop()
                    paths.pop()
                if tag != "hr":
                    tags.append(tag)
                    paths.append(_inside(paths[-1], _label(tag, m[4])))
    block.append(page[at:])
    yield from flush()


# A wrapper is a list of items [label, repeated, optional, content]; the
# content of an element is a list of items, that of a text ("#") its hash and
# how often it was met, or None for a slot.


def _generalise(a: list, b: list) -> list:
    if a[0] != "#":
        content = align(a[3], b[3])
    else:
        content = [a[3][0], a[3][1] + b[3][1]] if a[3] and b[3] and a[3][0] == b[3][0] else None
    return [a[0], a[1] or b[1], a[2] or b[2], content]


def _folded(items: list) -> list:
    """Equal neighbours, alone or in pairs, as repeated groups."""
    out: list = []
    for item in items:
        out.append(item)
        for size in (1, 2):
            if len(out) >= 2 * size and [x[0] for x in out[-size:]] == [x[0] for x in out[-2 * size : -size]]:
                group = [_generalise(x, y) for x, y in zip(out[-2 * size : -size], out[-size:])]
                out[-2 * size :] = [[x[0], True, x[2], x[3]] for x in group]
                break
    return out


def align(a: list, b: list) -> list:
    """The wrapper that covers both; what only one of them has becomes optional."""
    out: list = []
    i = j = 0
    for x, y, n in SequenceMatcher(None, [t[0] for t in a], [t[0] for t in b], False).get_matching_blocks():
        out += [[t[0], t[1], True, t[3]] for t in [*a[i:x], *b[j:y]]]
        out += [_generalise(s, t) for s, t in zip(a[x : x + n], b[y : y + n])]
        i, j = x + n, y + n
    return _folded(out)


def page_wrapper(page: str) -> list:
    """A page as the wrapper that covers it alone."""
    root: list = []
    for path, text in texts(page):
        level = root
        for label in path:
            if not level or level[-1][0] != label:
                level.append([label, False, False, []])
            level = level[-1][3]
        level.append(["#", False, False, [crc32(text.encode()), 1]])

    def fold(items: list) -> list:
        return _folded([[t[0], t[1], t[2], t[3] if t[0] == "#" else fold(t[3])] for t in items])

    return fold(root)


def text_ranks(wrapper: list) -> dict[str, int]:
    """Rank of every path of texts that may belong to an article.

    Highest are texts in an ``article`` element, then in ``main``, then in an
    element named like one, then in an article whose own name or surroundings
    are named like furniture.  Of the other texts outside the page's furniture,
    those that differ between pages (slots, and optional texts met only once)
    come before those that pages share.
    """
    found: dict[str, int] = {}

    def visit(items: list, path: tuple[str, ...], rank: int, some: bool, doubtful: bool) -> None:
        for label, _, optional, content in items:
            if label == "#":
                own = content is None or (some or optional) and content[1] == 1
                key = "/".join(path)
                found[key] = max(found.get(key, 0), rank or int(own))
                continue
            tag, *names = label.replace("-", " ").split()
            if tag in _ASIDE_TAGS or tag == "header" and rank in (0, 3):
                continue
            if _aside(label) and tag not in ("html", "body"):
                if rank in (2, 5) or tag not in ("article", "main") and not _holds_article(content):
                    continue
                rank_here, doubtful_here = 0, True
            else:
                rank_here, doubtful_here = rank, doubtful
            own = 5 if tag == "article" else 4 if tag == "main" or "main" in names else 3 if _ARTICLE_NAMES & set(names) else 0
            if doubtful_here:
                own = 2 if tag in ("article", "main") else 0
            visit(content, (*path, label), max(rank_here, own), some or optional, doubtful_here)

    visit(wrapper, (), 0, False, False)
    return found


def article(page: str, ranks: dict[str, int]) -> str:
    """The page's texts of the highest rank that this page has."""
    found = [(ranks["/".join(path)], text) for path, text in texts(page) if "/".join(path) in ranks]
    top = max((rank for rank, _ in found), default=0)
    return " ".join(text for rank, text in found if rank == top)


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))


def host_ranks(pages: DataFrame) -> DataFrame:
    """``(host, ranks)`` from ``pages(host, html)``.

    Each task first aligns its own pages of a host, so a host of any size
    sends one wrapper per task (or a few, when a task sees very many hosts).
    """

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held, pa.string()), pa.array(map(json.dumps, held.values()), pa.string())], ["host", "wrapper"])

        for b in batches:
            for name, page in zip(b.column(0).to_pylist(), b.column(1)):
                new = page_wrapper(page.as_py())
                held[name] = align(held[name], new) if name in held else new
                if len(held) > HELD_WRAPPERS:
                    yield sent()
                    held.clear()
        yield sent()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ranks = []
            for parts in b.column(1).to_pylist():
                wrapper, *more = map(json.loads, sorted(parts))
                for other in more:
                    wrapper = align(wrapper, other)
                ranks.append(json.dumps(text_ranks(wrapper)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ranks, pa.string())], ["host", "ranks"])

    wrappers = pages.mapInArrow(infer, "host string, wrapper string").groupBy("host").agg(F.collect_list("wrapper").alias("parts"))
    return wrappers.mapInArrow(join, "host string, ranks string")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)``: the article of every page.

    White space inside a block becomes one space and blocks are joined by one
    space.  Null and empty pages give an empty text; pages without a host are
    treated as pages of one nameless host.  Repeated rows are returned as
    often as they come; an empty table gives an empty result.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host(F.col(url_col)).alias("host"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    )
    ranks = host_ranks(rows.filter("html <> ''").select("host", "html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            known = {own: json.loads(own or "{}") for own in b.column(3).unique().to_pylist()}
            out = [article(page.as_py(), known[own.as_py()]) for page, own in zip(b.column(2), b.column(3))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(out, pa.string())], ["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    joined = rows.join(ranks, "host", "left").select("page_id", "url", "html", "ranks")
    return joined.mapInArrow(extract, f"page_id {kind}, url string, text string")
