"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes them to its ancestors,
the nearest ones most.  A container's points are discounted by the share of its text that lies
in links; the best container and those of its siblings that are not mostly links are the article.
Menus, adverts, forms, comments and the like are left out before scoring.  A name such as
``content-sidebar-wrap`` only hints at one: what bears it stays if it holds most of the page's points.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from lodestar.llm.shingles import values

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]*))?")
_WORD = re.compile(r"[a-z]+")
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript template iframe svg object".split())
_DROPPED = set("nav footer aside form button select dialog menu head".split()) | _RAW
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Words in a class, id or role that mark what is not the article.
_UNWANTED = set(
    "ad ads advert advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead "
    "comment comments disqus reply replies share sharing social related recommended newsletter subscribe subscription "
    "signup login pagination pager search toolbar widget complementary contentinfo hidden skip".split()
)
# Words that say no more than the unwanted one beside them.
_NEUTRAL = set("site page main top bottom left right side header block section box bar list item inner outer area primary secondary global text links link wrapper container".split())
_MOSTLY_LINKS = 0.5
# Open elements that a start tag ends: a list item ends the item before it, and so on.
_ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"li": {"ul", "ol"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}
_REACH = 5  # ancestors that get points
# Parts of a text that are no containers of their own; their points go to what holds them.
_PARTS = set("p pre blockquote h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table thead tbody tfoot tr td th".split())


@dataclass
class _Element:
    tag: str
    parent: int
    dropped: bool
    link: bool
    hinted: bool = False  # its name only hints at what is unwanted
    end: int = 0
    points: float = 0.0
    text: int = 0
    linked: int = 0


@dataclass
class _Page:
    elements: list[_Element] = field(default_factory=lambda: [_Element("html", -1, False, False)])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # element, text, characters in links


def _unwanted(tag: str, attributes: str) -> bool | None:
    """Whether an element is none of the article; None if its name only hints at it."""
    if tag in _DROPPED:
        return True
    hinted = False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name == "style":
            if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
        elif name in ("class", "id", "role") and tag not in ("html", "body", "article", "main"):
            for token in value.split():
                words = set(_WORD.findall(token))
                if words & _UNWANTED:
                    if words <= _UNWANTED | _NEUTRAL or tag not in _BLOCKS:
                        return True
                    hinted = True
    return None if hinted else False


def _dropped_hints(page: _Page, points: list[float]) -> set[int]:
    """Elements with a hinting name that hold no more than half of all points outside others of their kind."""
    elements = page.elements
    hinted = [e.hinted for e in elements]
    if not any(hinted):
        return set()
    own, nearest = [0.0] * len(elements), [0] * len(elements)
    for i in range(1, len(elements)):
        nearest[i] = i if hinted[i] else nearest[elements[i].parent]
    for (holder, _, _), p in zip(page.blocks, points, strict=True):
        own[nearest[holder]] += p
    dropped = set()
    for i in range(len(elements) - 1, 0, -1):
        if hinted[i]:
            if own[i] > sum(points) / 2:
                own[nearest[elements[i].parent]] += own[i]
            else:
                dropped.add(i)
    return dropped


def _parse(source: str) -> _Page:
    """Elements in page order, and the text of each block under the element that holds it."""
    page = _Page()
    elements, open_elements = page.elements, [0]
    pieces: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            holder = next(i for i in reversed(open_elements) if elements[i].tag in _BLOCKS)
            page.blocks.append((holder, text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(elements[i].tag in _BLOCKS for i in open_elements[depth:]):
            flush()
        for i in open_elements[depth:]:
            elements[i].end = len(elements)
        del open_elements[depth:]

    def say(text: str) -> None:
        nonlocal linked
        if text and not elements[open_elements[-1]].dropped:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            if elements[open_elements[-1]].link:
                linked += len(text)

    at = 0
    while found := _MARKUP.search(source, at):
        say(source[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            depth = next((d for d in range(len(open_elements) - 1, 0, -1) if elements[open_elements[d]].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in _BLOCKS:
            flush()
            ends = _ENDED_BY.get(tag, set()) | {"p"}
            scope = _SCOPES.get(tag, set()) | {"table"} - {"tr"}
            for depth in range(len(open_elements) - 1, 0, -1):
                name = elements[open_elements[depth]].tag
                if name in ends:
                    close(depth)
                elif name in scope or (name in _BLOCKS and tag not in _ENDED_BY):
                    break
        if tag in _VOID:
            if tag == "br":
                say(" ")
            continue
        parent = open_elements[-1]
        within = any(elements[i].tag in ("article", "main") for i in open_elements[-_REACH:])
        unwanted = _unwanted(tag, found[3])
        dropped = elements[parent].dropped or bool(unwanted) or (tag == "header" and not within)
        elements.append(_Element(tag, parent, dropped, elements[parent].link or tag == "a", unwanted is None))
        if found[3].rstrip().endswith("/") and tag in _RAW:
            elements[-1].end = len(elements)
            continue
        open_elements.append(len(elements) - 1)
        if tag in _RAW:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = closing.end() if closing else len(source)
            close(len(open_elements) - 1)
    say(source[at:])
    close(0)
    return page


def main_text(source: str | None) -> str:
    """The article of one page: its blocks in page order, one a line; empty if there is none."""
    if not source:
        return ""
    page = _parse(source)
    elements = page.elements
    earned = [(1 + t.count(",") + min(len(t) / 100, 3)) * (1 - linked / len(t)) for _, t, linked in page.blocks]
    hints = _dropped_hints(page, earned)
    if hints:
        gone = [False] * len(elements)
        for i in range(1, len(elements)):
            gone[i] = i in hints or gone[elements[i].parent]
        kept = [k for k, (holder, _, _) in enumerate(page.blocks) if not gone[holder]]
        page.blocks, earned = [page.blocks[k] for k in kept], [earned[k] for k in kept]
    for (holder, text, linked), points in zip(page.blocks, earned, strict=True):
        at, share = holder, 1.0
        while elements[at].tag in _PARTS:
            at = elements[at].parent
        for step in range(_REACH):
            if at < 0:
                break
            elements[at].points += points * share
            at, share = elements[at].parent, 1 / (step + 2)
        elements[holder].text += len(text)
        elements[holder].linked += linked
    for i in range(len(elements) - 1, 0, -1):
        elements[elements[i].parent].text += elements[i].text
        elements[elements[i].parent].linked += elements[i].linked
    score = [e.points * (1 - e.linked / e.text) if e.text else 0.0 for e in elements]
    best = max(range(len(elements)), key=lambda i: (score[i], i))
    if not score[best]:
        return ""
    parent = elements[best].parent
    if parent >= 0 and elements[parent].tag in ("article", "main"):
        return "\n".join(t for holder, t, _ in page.blocks if parent <= holder < elements[parent].end)
    # The best container, what its parent says itself, and the siblings that are not mostly links.
    spans = [
        (i, e.end)
        for i, e in enumerate(elements)
        if i == best or (best and e.parent == parent and e.text and e.linked <= _MOSTLY_LINKS * e.text)
    ]
    starts = [low for low, _ in spans]

    def inside(holder: int) -> bool:
        at = bisect_right(starts, holder) - 1
        return at >= 0 and holder < spans[at][1]

    return "\n".join(t for holder, t, linked in page.blocks if inside(holder) or (holder == parent and linked <= _MOSTLY_LINKS * len(t)))


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars.

    A null or empty page has an empty text.  Repeated rows are each read, pages of any length whole,
    and no pages give no rows.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(source) for source in values(batch["html"])]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extracted, f"page_id {kind}, url string, text string, n_chars long")
