"""Main text of web pages, found with a wrapper for each host and layout.

Pages of one host are filled from a few templates. A page's layout is the set of its
containers, so pages of one layout share a template. A page is read as a stream of blocks
of text, each with its place in the nesting of elements. The streams of some pages of a
layout are aligned one after another into a union-free expression of slots: a slot that
comes again on a page becomes repeated, one that only some pages have becomes optional,
and its text stays fixed only as far as all pages agree on it.

The wrapper then decides. The article is the element that holds most of the text; fixed text
in it is a notice of the host and goes, text that varies stays. As every layout has its
own wrapper, there is one for every page.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGES_PER_LAYOUT = 12
FIXED_PAGES = 6  # so many pages have to agree on a text before it counts as a notice
BROADCAST_WRAPPERS = 20_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<with>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|(?P<text>[^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that run within a line of text, and elements without an end.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta source track".split())
# Elements that the start of another one ends.
ENDED_BY = {"p": {"p"}, "li": {"li"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
# Elements of running text, which differ between pages of one layout.
TEXTUAL = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption blockquote pre figure figcaption".split())
# Elements that are no part of the article around them.
OTHER = set("aside button dialog footer form iframe menu nav select".split())
# Classes and ids of what changes from page to page like an article, and yet is none.
OTHER_NAMES = set("ad ads advert advertisement sponsored comment comments replies".split())
ARTICLE = ("article", "main")


class Element(NamedTuple):
    """An open element: its tag, its tag and names, a key for its place, and the element around it."""

    tag: str
    label: str
    key: str
    parent: Element | None
    other: bool  # whether it is no part of what is around it


def _open(parent: Element | None, tag: str, attributes: str) -> Element:
    names = re.sub(r"\d+", "0", " ".join(a or b or c for a, b, c in NAMES.findall(attributes)))
    label = f"{tag} {names}".strip()
    key = blake2b(f"{parent.key if parent else ''}/{label}".encode(), digest_size=8).hexdigest()
    other = tag in OTHER or tag == "header" and not _within(parent, ARTICLE) or not OTHER_NAMES.isdisjoint(names.lower().split())
    return Element(tag, label, key, parent, other and tag not in ("html", "body"))


def _within(element: Element | None, tags: tuple[str, ...]) -> bool:
    while element is not None and element.tag not in tags:
        element = element.parent
    return element is not None


def _blocks(html: str) -> Iterator[tuple[Element | None, str]]:
    """The page's elements as they open, each with an empty text, and its blocks of text, each with the element around it."""
    top, held, opened = None, [], Counter()
    for token in TOKEN.finditer(html):
        if token["text"]:
            held.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if tag == "br":
            held.append(" ")
        if not tag or tag in INLINE or tag in EMPTY and tag != "hr":
            continue
        if text := " ".join(unescape("".join(held)).split()):
            yield top, text
        held.clear()
        if token["end"]:
            while opened[tag]:
                opened[top.tag] -= 1
                top, last = top.parent, top.tag
                if last == tag:
                    break
        elif tag != "hr":
            while top is not None and (top.tag in ENDED_BY.get(tag, ()) or top.tag == "p"):
                opened[top.tag] -= 1
                top = top.parent
            top = _open(top, tag, token["with"])
            opened[tag] += 1
            yield top, ""
    if text := " ".join(unescape("".join(held)).split()):
        yield top, text


def layout(html: str) -> str:
    """A digest of the page's containers: two pages share it if they have the same ones, in whatever number and order."""
    keys = {element.key for element, text in _blocks(html) if not text and element.tag not in TEXTUAL and not _within(element.parent, tuple(TEXTUAL))}
    return blake2b("".join(sorted(keys)).encode(), digest_size=8).hexdigest()


def _path(element: Element | None) -> tuple[str, ...]:
    labels = []
    while element is not None:
        labels.append(element.label)
        element = element.parent
    return tuple(reversed(labels))


def _align(slots: list[list], stream: dict[str, list]) -> list[list]:
    """The slots so far, widened so that they fit one more page too."""
    merged, new = [], list(stream.values())
    for kind, a, b, c, d in SequenceMatcher(None, [s[0] for s in slots], list(stream), False).get_opcodes():
        if kind == "equal":
            merged += [[x[0], x[1], x[2] or y[2], x[3] & y[3], x[4]] for x, y in zip(slots[a:b], new[c:d])]
        else:
            merged += [[x[0], True, *x[2:]] for x in slots[a:b] + new[c:d]]
    return merged


def infer_wrapper(pages: list[str]) -> dict:
    """Wrapper of pages of one layout.

    `slots` are [path, optional, repeated]; `article` is the key of the element that holds
    the article, and `fixed` are the texts in it that all pages have at the same place, as (place, text).
    """
    slots, held, elements = [], Counter(), {}
    for number, html in enumerate(pages):
        stream = {}
        for element, text in _blocks(html):
            if not text:
                continue
            key = element.key if element else ""
            slot = stream.setdefault(key, [key, False, False, set(), element])
            slot[2] = slot[2] or bool(slot[3])
            slot[3].add(text)
            while element is not None:
                held[element.key] += len(text)
                elements[element.key] = element
                if element.other:
                    break
                element = element.parent
        slots = _align(slots, stream) if number else list(stream.values())

    def apart(element: Element | None) -> bool:
        """Whether the element lies in one that is no article, other than a form around the whole page."""
        while element is not None and (not element.other or element.tag == "form"):
            element = element.parent
        return element is not None

    fit = {key: e for key, e in elements.items() if not apart(e)}
    named = [key for key, e in fit.items() if e.tag in ARTICLE and not _within(e.parent, ARTICLE)]
    # Without a named element, the innermost one that holds most of the text of the pages.
    most = 0.7 * max((held[key] for key in fit), default=0)
    inner = [key for key, e in fit.items() if held[key] >= most and e.tag not in TEXTUAL]
    article = max(named, key=held.get) if named else max(inner, key=lambda key: len(_path(fit[key])), default="")
    fixed = [(key, text) for key, optional, _, texts, e in slots if not optional and _inside(e, article) for text in texts]
    if len(pages) < FIXED_PAGES or 2 * len(pages) * sum(len(text) for _, text in fixed) > held[article]:
        fixed = []  # too few pages to tell, or copies of each other
    return {"slots": [[_path(s[4]), s[1], s[2]] for s in slots], "article": article, "fixed": fixed}


def _inside(element: Element | None, key: str) -> bool:
    while element is not None and element.key != key:
        element = element.parent
    return element is not None


def main_text(html: str, article: str, fixed: frozenset[tuple[str, str]] = frozenset()) -> str:
    """Blocks of the article, one a line. A page without the article element gives all text that may belong to one."""
    inside, rest, known = [], [], {}

    def place(element: Element | None) -> tuple[bool, bool]:
        """Whether text in the element is in the article, and whether it may belong to one."""
        chain = []
        while element is not None and id(element) not in known:
            chain.append(element)
            element = element.parent
        found = known[id(element)][1:] if element is not None else (False, True)
        for element in reversed(chain):
            found = (True, found[1]) if element.key == article else (found[0] and not element.other, found[1] and not element.other)
            known[id(element)] = (element, *found)
        return found

    for element, text in _blocks(html):
        if text and not (element and (element.key, text) in fixed):
            in_article, possible = place(element)
            if in_article:
                inside.append(text)
            elif possible:
                rest.append(text)
    return "\n".join(inside or rest)


@lru_cache(256)
def _read_wrapper(wrapper: str) -> tuple[str, frozenset[tuple[str, str]]]:
    article, fixed = json.loads(wrapper)
    return article, frozenset(map(tuple, fixed))


def extract(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text") -> DataFrame:
    """`pages` with the main text of every page in column `out`, which replaces a column of that name.

    A wrapper is inferred from up to twelve pages of each host and layout, chosen by hash;
    all pages are extracted whole. Pages without a url share the host "". A null or
    empty page has an empty text. Repeated rows stay.
    """

    @F.arrow_udf(T.StringType())
    def layouts(texts: pa.Array) -> pa.Array:
        return pa.array([layout(t.as_py() or "") for t in texts], pa.string())

    @F.arrow_udf(T.StringType())
    def wrap(samples: pa.Array) -> pa.Array:
        found = (infer_wrapper(s) for s in samples.to_pylist())
        return pa.array([json.dumps([w["article"], w["fixed"]]) for w in found], pa.string())

    @F.arrow_udf(T.StringType())
    def cut(texts: pa.Array, wrappers: pa.Array) -> pa.Array:
        found = (main_text(t.as_py() or "", *_read_wrapper(w.as_py() or '["", []]')) for t, w in zip(texts, wrappers))
        return pa.array(found, pa.string())

    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    keyed = pages.select(F.struct("*").alias("row"), F.col(html).alias("page"), F.concat_ws(" ", host, layouts(F.col(html))).alias("template"))
    mark = F.xxhash64("page")
    chosen = keyed.where(F.length("page") > 0).groupBy("template", F.pmod(mark, F.lit(PAGES_PER_LAYOUT)).alias("part"))
    chosen = chosen.agg(F.min_by("page", mark).alias("page")).groupBy("template").agg(F.sort_array(F.collect_list("page")).alias("sample"))
    wrappers = chosen.select("template", wrap("sample").alias("wrapper")).checkpoint()
    if wrappers.count() <= BROADCAST_WRAPPERS:
        wrappers = F.broadcast(wrappers)
    cut_out = keyed.join(wrappers, "template", "left").select("row", cut("page", "wrapper").alias("text"))
    names = [c for c in pages.columns if c != out]
    return cut_out.select(*[F.col("row")[c].alias(c) for c in names], F.col("text").alias(out))
