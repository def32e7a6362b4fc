"""Main text of web pages: blocks labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# As in browsers, a quotation mark opens a value only after an equals sign.
_ATTRIBUTES = r"""(?:[^>=]|=(?:\s*+(?:"[^"]*"|'[^']*'))?+)*+"""
_RAW = "script|style|title|textarea|template|iframe|noscript"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>|<[!?/][^>]*>",
    re.S | re.I,
)
# All markup but comments and elements of raw text that the page leaves open.
_ENDED = re.compile(rf"-->\Z|</(?:{_RAW})\s*>\Z|\A<(?!!--|(?:{_RAW})\b)", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that stay inside a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is seldom part of an article.
APART = frozenset("nav footer aside form menu dialog button select head".split())
#: Words in class, id or role that mark boilerplate.
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo related"
    " search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Marks that sites also give to what surrounds or makes up an article.
LAYOUT = frozenset("form widget sidebar header menu modal dialog popup search share social toolbar aside".split())
ARTICLE = frozenset("article main".split())
#: What a mark costs the text inside, more than any text wins back, unless much of the page has that mark.
MARKED = 12.0


class Block(NamedTuple):
    """Text between two block-level tags, the element that holds it and how likely it is content."""

    text: str
    parent: int
    content: float


def _marks(tag: str, attributes: str, in_article: bool) -> frozenset[str]:
    """What marks an element as boilerplate: its tag, and words of its class, id and role."""
    if tag in ARTICLE or tag in ("html", "body"):
        return frozenset()
    names = {w for m in _NAMED.findall(attributes) for w in re.split(r"[^a-z]+", m.lower())} if "=" in attributes else set()
    own = {tag} if tag in APART or tag == "header" and not in_article else set()
    return APART_NAMES.intersection(names) | own


def _costs(texts: list[tuple[int, frozenset[str]]]) -> dict[str, float]:
    """What each mark costs, given the length of every block's text outside links and its marks.

    The more of the page's text has a mark, the less the mark tells: nothing from
    nine tenths of it on, or half for the marks in :data:`LAYOUT`.
    """
    total = sum(n for n, _ in texts) or 1
    share: dict[str, float] = {}
    for n, marks in texts:
        for mark in marks:
            share[mark] = share.get(mark, 0.0) + n / total
    return {m: MARKED * (1 - min(x / (0.5 if m in LAYOUT else 0.9), 1.0) ** 6) for m, x in share.items()}


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in order.

    The text and links inside a block and the elements around it set how likely
    it is content: long texts are, lists of links are not.
    """
    found: list[Block] = []
    around: list[tuple[int, frozenset[str], bool]] = []  # for each block: text outside links, marks, in an article
    stack: list[tuple[str, int, frozenset[str], bool]] = [("", 0, frozenset(), False)]  # tag, number, marks, in an article
    parts: list[str] = []
    n_elements, linked, in_link, at = 0, 0, False, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            leaning = min(len(text) / 60, 4.0) - 4.5 * min(linked / len(text), 1.0) + 0.3
            found.append(Block(text, stack[-1][1], leaning))
            around.append((max(len(text) - linked, 0), *stack[-1][2:]))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    until, unended = html.rfind(">") + 1, False  # beyond it no tag ends, only a comment or script may go on
    for markup in _MARKUP.finditer(html, 0, until):
        if markup.start() > at:
            add(html[at : markup.start()])
        at = markup.end()
        unended = at == until and not _ENDED.search(markup[0])
        tag = (markup[3] or "").lower()
        if tag == "a":
            in_link = not markup[2]
        elif tag == "br":
            parts.append(" ")
        if not tag or tag == "br" or tag in INLINE:
            continue
        flush()
        in_link = False
        if markup[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        while stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            stack.pop()
        if tag == "body":
            del stack[1:]
        if tag not in VOID:
            n_elements += 1
            marks, in_article = stack[-1][2:]
            own = _marks(tag, markup[4], in_article)
            stack.append((tag, n_elements, marks | own if own else marks, in_article or tag in ARTICLE))
    add(html[at:until] + ("" if unended else html[until:].split("<!--", 1)[0]))
    flush()
    costs = _costs([x[:2] for x in around])
    for i, (_, marks, in_article) in enumerate(around):
        cost = max((costs[m] for m in marks), default=0.0)
        article = 5.0 * (1 - cost / MARKED) if in_article else 0.0
        found[i] = found[i]._replace(content=found[i].content + article - cost)
    return found


def minimum_cut(content: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes to call content at the least cost.

    A node labelled against its leaning costs the leaning's size, a tie whose
    ends differ costs its strength.  Flow runs from nodes that lean to content
    over ties to those that lean away.  A search from all sources at once gives
    every node its distance, and all shortest paths are filled before the next
    search.  Nodes that in the end can no longer reach a drain are content.
    """
    spare = list(content)
    room: list[dict[int, float]] = [{} for _ in content]
    for a, b, strength in ties:
        room[a][b] = room[a].get(b, 0.0) + strength
        room[b][a] = room[b].get(a, 0.0) + strength
    while True:
        sources = [i for i, x in enumerate(spare) if x > 1e-9]
        distance = dict.fromkeys(sources, 0)
        edge, drained = sources, False
        while edge and not drained:
            reached = []
            for i in edge:
                for j, free in room[i].items():
                    if free > 1e-9 and j not in distance:
                        distance[j] = distance[i] + 1
                        drained |= spare[j] < -1e-9
                        reached.append(j)
            edge = reached
        if not drained:
            break
        untried = {i: iter(room[i]) for i in distance}
        for source in sources:
            path = [source]
            while path and spare[source] > 1e-9:
                end = path[-1]
                if spare[end] < -1e-9:
                    flow = min(spare[source], -spare[end], *(room[a][b] for a, b in zip(path, path[1:])))
                    for a, b in zip(path, path[1:]):
                        room[a][b] -= flow
                        room[b][a] += flow
                    spare[source] -= flow
                    spare[end] += flow
                    path = [source]
                    untried[source] = iter(room[source])
                    continue
                for j in untried[end]:
                    if distance.get(j) == distance[end] + 1 and room[end][j] > 1e-9:
                        path.append(j)
                        break
                else:
                    distance[end] = -1  # leads nowhere
                    path.pop()
    drained_by = [i for i, x in enumerate(spare) if x < -1e-9]
    seen = set(drained_by)
    while drained_by:
        i = drained_by.pop()
        for j in room[i]:
            if j not in seen and room[j][i] > 1e-9:
                seen.add(j)
                drained_by.append(j)
    return [i not in seen for i in range(len(spare))]


def main_text(html: str) -> str:
    """The article of a page: its content blocks, joined by an empty line; empty if there are none.

    Blocks next to each other hold together, more so inside one element, and so
    do blocks of one element with others between them.
    """
    page = blocks(html)
    last: dict[int, int] = {}
    ties = []
    for i, block in enumerate(page):
        if i:
            ties.append((i - 1, i, 0.6 if page[i - 1].parent == block.parent else 0.3))
        if last.get(block.parent, i - 1) < i - 1:
            ties.append((last[block.parent], i, 0.4))
        last[block.parent] = i
    labels = minimum_cut([b.content for b in page], ties)
    return "\n\n".join(b.text for b, is_content in zip(page, labels) if is_content)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the article) of every row of ``pages``; a null page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) if html else "" for html in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    chosen = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html")
    return chosen.mapInArrow(extract, "page_id long, url string, text string")
