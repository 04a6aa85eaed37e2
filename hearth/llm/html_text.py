"""Finds the main text of web pages by scoring the page's tree.

Paragraphs give points for length and commas to the elements around them, less
with every level and less for text that is mostly links. The best container is
kept, with siblings that score well or read like prose.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A tag ends at the next "<" if it is not closed before, so that a page of unclosed tags is read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title|iframe)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a block of their own; others run on within a line.
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_BOILERPLATE = set("aside button dialog footer head menu nav select".split())
#: Names in class, id or role that mark what is not part of an article.
_MARKS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promoted recommended "
    "related replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks of what is no article even where it holds most of a page's prose.
_NEVER = set("comment comments consent cookie cookies disqus notice notices replies respond".split())
#: Words that may stand beside a mark in a name, as in "site-footer"; "with-sidebar" marks nothing.
_BESIDE = set("area block bottom box container global inner left list main page right section site top wrap wrapper".split())
_PARAGRAPHS = set("p pre blockquote td li dd".split())
#: Elements beside the best container that belong to it however short they are.
_CONTENT = _PARAGRAPHS | set("dl figure h1 h2 h3 h4 h5 h6 ol section table ul".split())
#: What ends an element whose end tag was left out; a paragraph ends at any block.
_ENDED_BY = {
    "p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}
#: Characters outside links from which a block's text counts as prose.
_PROSE = 80
#: Points are halved with every level; what is less than this share of them is not passed on.
_LEAST_SHARE = 1e-6


@dataclass
class _Node:
    tag: str
    parent: _Node | None = None
    parts: list = field(default_factory=list)  # texts, child blocks and breaks in page order
    text: int = 0
    linked: int = 0
    score: float = 0.0


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): a or b or c for name, a, b, c in reversed(_ATTRIBUTE.findall(text))}


def _role(tag: str, attributes: str, in_article: bool) -> str:
    """"boilerplate" for what is never part of an article or not shown, "marked" for what may hold one, or ""."""
    if tag in _BOILERPLATE or (tag == "header" and not in_article):
        return "boilerplate"
    own = {name.lower(): a or b or c for name, a, b, c in reversed(_ATTRIBUTE.findall(attributes))}
    if own.get("hidden", "false").lower() != "false" or own.get("aria-hidden", "").lower() == "true" or _NOT_SHOWN.search(own.get("style", "")):
        return "boilerplate"
    names = " ".join(own.get(key, "") for key in ("class", "id", "role")).lower().split()
    marks = [name for name in names if _is_mark(name)]
    if any(not _NEVER.isdisjoint(re.split(r"[^a-z]+", name)) for name in marks):
        return "boilerplate"
    return "marked" if tag == "form" or marks else ""


@lru_cache(4096)
def _is_mark(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return not _MARKS.isdisjoint(words) and words <= _MARKS | _BESIDE


def _tree(page: str) -> tuple[_Node, list[_Node]]:
    """The page's blocks without boilerplate; unclosed paragraphs end where the next block starts.

    A marked element that holds most of the page's prose is read like any other,
    unless it is marked as comments or a notice.
    """
    opened: set[int] = set()
    while True:
        root, nodes, prose = _read(page, opened)
        most = max(prose, key=prose.__getitem__)
        if most < 0 or 2 * prose[most] <= sum(prose.values()):
            return root, nodes
        opened.add(most)


def _read(page: str, opened: set[int]) -> tuple[_Node, list[_Node], dict[int, int]]:
    """The tree, and the length of the prose in each marked element left out, by its place; -1 is for the tree's own."""
    root = node = _Node("root")
    nodes, at, links = [root], 0, 0
    skipped: list[str] = []
    prose, marked, outside, run = {-1: 0}, -1, 0, 0
    within: Counter[str] = Counter()  # open elements around the current place

    def say(text: str) -> None:
        nonlocal run
        if not links:
            run += len(text.strip())
        if text and not skipped:
            text = html.unescape(text)
            node.parts.append(text)
            size = len(text.strip())
            node.text += size
            node.linked += size * (links > 0)

    def end_run() -> None:
        nonlocal run
        if run >= _PROSE and (marked >= 0 or not skipped):
            prose[marked] += run
        run = 0

    for token in _TOKEN.finditer(page):
        say(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS or tag in skipped:
            end_run()
        while not closing and len(skipped) > 1 and tag in _ENDED_BY.get(skipped[-1], ()):
            skipped.pop()
        if skipped and (
            tag in _BLOCKS and tag not in skipped and within[tag] if closing
            else len(skipped) == 1 and tag in _ENDED_BY.get(skipped[0], ())
        ):
            skipped.clear()
            marked, links = -1, outside
        if skipped:
            if tag == "a":
                links = 0 if closing else 1
            if tag == skipped[0] or tag in _BLOCKS:
                if not closing and tag not in _VOID:
                    skipped.append(tag)
                elif closing and tag in skipped:
                    while skipped.pop() != tag:
                        pass
            if not skipped:
                marked, links = -1, outside
            continue
        if tag == "a":
            links = max(0, links + (-1 if closing else 1))
        elif tag in ("br", "hr"):
            node.parts.append(" ")
        elif tag == "body" or tag == "html":
            continue
        elif closing:
            if tag in _BLOCKS and within[tag]:
                while node.tag != tag:
                    within[node.tag] -= 1
                    node = node.parent
                within[tag] -= 1
                node = node.parent
                links = 0
        elif tag not in _VOID and token.start() not in opened and (role := _role(tag, token[4], within["article"] > 0)):
            end_run()
            skipped.append(tag)
            outside = links
            if role == "marked":
                marked = token.start()
                prose[marked] = 0
        elif tag in _BLOCKS:
            if node.tag == "p" or (node.tag == tag and tag in ("li", "dd", "dt", "td", "th", "tr")):
                within[node.tag] -= 1
                node = node.parent
            child = _Node(tag, node)
            node.parts.append(child)
            nodes.append(child)
            within[tag] += 1
            node = child
    say(page[at:])
    end_run()
    return root, nodes, prose


def _text(node: _Node) -> list[str]:
    """Texts of the blocks of a node in page order."""
    out, line, todo = [], [], [iter(node.parts)]
    while todo:
        part = next(todo[-1], None)
        if isinstance(part, str):
            line.append(part)
            continue
        out.append(" ".join("".join(line).split()))
        line = []
        if part is None:
            todo.pop()
        else:
            todo.append(iter(part.parts))
    return [block for block in out if block]


def main_text(page: str | None) -> str:
    """The article of a page: blocks joined by a space, empty if there is none."""
    root, nodes = _tree(page or "")
    for node in nodes:
        if not node.text or node.linked * 2 > node.text:
            continue
        own = [part for part in node.parts if isinstance(part, str)]
        points = (1 + sum(part.count(",") for part in own) + min(node.text / 100, 3)) * (1 - node.linked / node.text)
        holder = node.parent if node.tag in _PARAGRAPHS and node.parent else node
        share = 1.0
        while holder is not None and share > _LEAST_SHARE:
            holder.score += points * share
            holder, share = holder.parent, share / 2
    inside: dict[int, list[int]] = {}
    for node in reversed(nodes):
        total = inside.setdefault(id(node), [0, 0])
        total[0] += node.text
        total[1] += node.linked
        if node.parent is not None:
            above = inside.setdefault(id(node.parent), [0, 0])
            above[0] += total[0]
            above[1] += total[1]

    def links(node: _Node) -> float:
        text, linked = inside[id(node)]
        return linked / text if text else 0.0

    best = max(nodes, key=lambda node: node.score * (1 - links(node)))
    around = best.parent
    while around is not None:
        if around.tag in ("article", "main"):
            best = around
        around = around.parent
    if not best.score:
        return ""
    if best.parent is None or best.tag in ("article", "main"):
        articles = [n for n in nodes if n.tag == best.tag and n.parent is best.parent] if best.tag == "article" else [best]
        return " ".join(block for node in articles for block in _text(node))
    kept = []
    for part in best.parent.parts:
        if part is best or (
            isinstance(part, _Node)
            and links(part) < 0.25
            and (part.score >= 0.2 * best.score or part.tag in _CONTENT)
        ):
            kept += _text(part)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Adds ``text`` to the rows of ``pages``, from their column ``html``.

    Character references are decoded and white space is made single. Null and
    empty pages, and pages without prose, give an empty text. Repeated rows stay
    repeated; an earlier column ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def texts(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in column:
            yield series.map(main_text, na_action=None)

    return pages.withColumn("text", texts(F.col("html").cast("string")))
