"""Main text of web pages by the distribution of text over their lines.

Markup is stripped, so that a page becomes lines, one per block.  A line counts
with the length of its text outside links; menus, page headers and footers,
sidebars, notices, adverts, forms and comments go.  Summed over a sliding window
of lines, the lengths surge where the article begins and dive where it ends,
measured by what is usual on the page.  Everything between is kept, with the
heading before it and the short lines that stand in the same elements.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskgraph.llm.arrow_batches import map_texts

WINDOW = 3
# Share of the page's usual window that a surge must reach, and of the usual line that text begins and ends with.
SURGE, FULL = 0.25, 0.25

# Elements whose content is no text.  A page's head has text only in its title, so it need not be closed.
_RAW = "script|style|noscript|template|svg|math|iframe|object|title|textarea|select|canvas|audio|video"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.I | re.S)
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary "
    "table tbody td tfoot th thead title tr ul".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind begins.
_OPEN_ENDED = frozenset("p li dt dd td th tr option".split())
_ASIDE = frozenset("nav aside footer form menu dialog button".split())
# Words in a class, id or role that mark what is not part of the article.
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alerts?|side-?bar|menu|"
    r"nav\w*|breadcrumbs?|comments?|replies|respond|disqus|share|sharing|social|related|recommended|newsletter|"
    r"subscribe|signup|login|popup|modal|overlay|footer|masthead|toolbar|widget|pagination|pager|complementary|"
    r"contentinfo|search)(?:$|[\s_-])", re.I)
# Elements that are no part of the article, however much text they hold.
_NEVER = frozenset("nav aside footer menu dialog button".split())
_REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LINK = re.compile(r"(?:^|\s)href\s*=", re.I)
# Elements that structure a text; others lay out the page.
_IN_TEXT = frozenset("blockquote center dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


@dataclass
class Line:
    """A block of a page: its text and length outside links, the layout element around it, and where it lies."""

    text: str
    weight: int
    frame: int
    heading: bool
    in_article: bool
    in_main: bool


def page_lines(page: str) -> list[Line]:
    """The blocks of a page that have text, without those that are no part of an article.

    An element that looks like no part of an article still is one if it holds an article
    or main element, or most of the text of a page without these.
    """
    # Blocks: parts of text with their weight and the innermost suspect around them (or -1), and where the block lies.
    blocks: list[tuple[list[tuple[str, int, int]], tuple[int, bool, bool, bool]]] = []
    text: list[tuple[str, int, int]] = []
    link = 0
    depth = {"article": 0, "main": 0}
    frames = 0
    marked = False  # whether the page has an article or main element
    # Open elements with the innermost suspect around their content and the innermost layout element.
    opened: list[tuple[str, int, int]] = []
    outer: list[int] = []  # per suspect the one around it, or -1
    holds: list[int] = []  # per suspect the length of its text
    wraps: list[bool] = []  # per suspect whether an article or main element lies in it
    never: list[bool] = []  # per suspect whether its length doesn't count

    def suspect() -> int:
        return opened[-1][1] if opened else -1

    def end_line():
        nonlocal text, link
        if text:
            heading = any(name in _HEADINGS for name, _, _ in opened[-2:])
            blocks.append((text, (opened[-1][2] if opened else 0, heading, depth["article"] > 0, depth["main"] > 0)))
        text, link = [], 0

    def add(part: str):
        if part:
            text.append((part, 0 if link else len(part) - sum(map(part.count, " \t\r\n")), suspect()))

    at = 0
    for tag in _MARKUP.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        closing, attributes = tag[2] == "/", tag[4]
        if name == "br":
            add(" ")
        if name in _BLOCKS:
            end_line()
        if closing:
            if name in depth:
                depth[name] = max(0, depth[name] - 1)
            if name == "a":
                link = 0
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == name:
                    del opened[k:]
                    break
                if name not in _BLOCKS and opened[k][0] in _BLOCKS:
                    break  # an inline end tag closes no block
        elif name not in _EMPTY and not attributes.endswith("/"):
            if opened and (opened[-1][0] == name in _OPEN_ENDED or opened[-1][0] == "p" and name in _BLOCKS):
                opened.pop()
            names = " ".join("".join(m.groups("")) for m in _NAMES.finditer(attributes)) if attributes else ""
            around = suspect()
            frames += name not in _IN_TEXT
            frame = frames if name not in _IN_TEXT else opened[-1][2] if opened else 0
            if name in depth:
                marked, k = True, around
                while k >= 0 and not wraps[k]:
                    wraps[k] = True
                    k = outer[k]
            if ((name in _ASIDE or (name == "header" and not depth["article"]) or _ASIDE_NAMES.search(names)
                 or (attributes and _HIDDEN.search(attributes))) and name not in ("html", "body", "article", "main")):
                outer.append(around)
                holds.append(0)
                wraps.append(False)
                never.append(name in _NEVER or bool(_REPLIES.search(names)))
                opened.append((name, len(outer) - 1, frame))
            elif name in _BLOCKS or (opened and opened[-1][0] == name):
                opened.append((name, around, frame if name in _BLOCKS else opened[-1][2]))
            if name in depth:
                depth[name] += 1
            elif name == "a" and _LINK.search(attributes):
                link = 1
    add(page[at:])
    end_line()
    whole = 0
    for parts, _ in blocks:
        for _, length, k in parts:
            whole += length
            if k >= 0:
                holds[k] += length
    for k in range(len(outer) - 1, -1, -1):
        if outer[k] >= 0:
            holds[outer[k]] += holds[k]
    dropped: list[bool] = []  # a suspect comes after the one around it
    for k, around in enumerate(outer):
        most = not marked and not never[k] and 2 * holds[k] > whole
        dropped.append((around >= 0 and dropped[around]) or not (wraps[k] or most))
    dropped.append(False)  # for -1, no suspect
    lines = []
    for parts, place in blocks:
        kept = [part for part in parts if not dropped[part[2]]]
        if joined := " ".join(html.unescape("".join(part for part, _, _ in kept)).split()):
            lines.append(Line(joined, sum(length for _, length, _ in kept), *place))
    return lines


def _usual(values: list[int]) -> float:
    """The mean over all characters of the value that theirs belongs to."""
    return sum(v * v for v in values) / max(1, sum(values))


def main_text(page: str | None, window: int = WINDOW) -> str:
    """The article's blocks, one per line; empty if the page has none."""
    lines = page_lines(page or "")
    weights = [line.weight for line in lines]
    sums = [sum(weights[k:k + window]) for k in range(len(lines))]
    dense = [k for k, total in enumerate(sums) if total and total >= SURGE * _usual(sums)]
    if not dense:
        return ""
    full = [k for k in range(dense[0], min(dense[-1] + window, len(lines))) if weights[k] >= FULL * _usual(weights)]
    start, end = full[0], full[-1] + 1
    # An article element, or else a main element, with most of the text is the article as a whole.
    for inside in ([line.in_article for line in lines], [line.in_main for line in lines]):
        if 2 * sum(w for w, marked in zip(weights[start:end], inside[start:end]) if marked) > sum(weights[start:end]):
            return "\n".join(line.text for line, marked in zip(lines, inside) if marked)
    frames = {lines[k].frame for k in full}
    while end < len(lines) and lines[end].frame in frames:
        end += 1
    while start and (lines[start - 1].frame in frames or lines[start - 1].heading):
        start -= 1
    return "\n".join(line.text for line in lines[start:end])


def extract_main_text(pages: DataFrame, page: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``main_text``, the main text of each page; null and empty pages have an empty one.

    Whole pages are read, also those that are cut off or have unclosed elements.
    """
    return map_texts(pages, page, lambda: lambda value: (main_text(value),), "main_text string", keep)
