"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element gives a line. Menus, headers, footers,
sidebars, notices, adverts, forms and reader comments give blank lines instead, as does the
edge of an article. The lengths of the lines are summed over a sliding window: where the sum
rises over a threshold text surges, where it falls below it text dives. The heaviest stretch
between such points is the main text. If it lies in an article element, the edges of that
element are the better surge and dive points.

What looks like a menu or notice by its name may be a wrapper of the whole page: an element
that holds the largest article or, on a page without any, most of the text is never left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from quantlake.llm.rows import map_batches

WINDOW_LINES = 3
#: Characters in a window from which on it is running text; on a page without such a window all text is.
SURGE_CHARS = 80

#: A comment, a tag or a declaration. Only behind an equals sign does a quote open a value; without
#: one a tag ends at the first ">". What has no end runs to that of the page, so each character is
#: read once.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.DOTALL)
#: Elements whose content isn't text of the page.
HIDDEN = {"head", "script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas", "audio", "video", "textarea", "select", "button", "title"}
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
#: Elements, and words of a class, id or role, that mark what surrounds the article.
AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
AROUND_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo", "cookie", "cookies",
    "disqus", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that may stand in a head; any other one ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that end when one of these begins, and the elements in which that holds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "option": {"option"}}
SCOPES = {"ul", "ol", "menu", "dl", "table", "select", "article", "main", "body"}
#: Elements that surround an article even if they hold most of a page's text.
NEVER_MAIN = {"nav", "footer", "menu"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


def _surrounds(name: str, attributes: str) -> bool:
    if name in AROUND:
        return True
    if not attributes or name in ("html", "body", "main", "article") or name in INLINE:
        return False
    return any(word in AROUND_WORDS for value in NAMED.findall(attributes) for word in value.strip("\"'").lower().split())


class _Page:
    """The elements of a page, each with the number of its parent, and its text in order."""

    def __init__(self, page: str):
        self.names, self.parents, self.around = ["html"], [0], [False]
        #: (element, text), with None for the end of a line.
        self.pieces: list[tuple[int, str | None]] = []
        self.open, self.counts, self.hidden = [0], Counter(), 0
        at = 0
        while tag := TAG.search(page, at):
            self._text(page[at : tag.start()])
            at = tag.end()
            name, closing = (tag[2] or "").lower(), bool(tag[1])
            if not name:
                continue
            if name in RAW and not closing:
                end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
            if closing:
                self._line(name)
                self._end({name}, set() if name not in INLINE else None)
            else:
                self._begin(name, tag[3])
        self._text(page[at:])

    def _text(self, text: str) -> None:
        if self.names[self.open[-1]] == "head" and text.strip():
            self._pop()
        if text and not self.hidden:
            self.pieces.append((self.open[-1], text))

    def _line(self, name: str) -> None:
        if not self.hidden and name not in INLINE:
            self.pieces.append((self.open[-1], None))

    def _pop(self) -> None:
        name = self.names[self.open.pop()]
        self.counts[name] -= 1
        self.hidden -= name in HIDDEN

    def _end(self, names: set[str], scopes: set[str] | None) -> None:
        """End the innermost open element of ``names``, unless one of ``scopes`` lies in between,
        or, for None, anything but inline elements."""
        if not any(self.counts[n] > 0 for n in names):
            return
        for back, element in enumerate(reversed(self.open), 1):
            name = self.names[element]
            if name in names:
                for _ in range(back):
                    self._pop()
                return
            if name in scopes if scopes is not None else name not in INLINE:
                return

    def _begin(self, name: str, attributes: str) -> None:
        if self.names[self.open[-1]] == "head" and name not in IN_HEAD:
            self._pop()
        if name not in INLINE and name not in HIDDEN:
            self._end({"p"}, None)
        if name in ENDS:
            self._end(ENDS[name], SCOPES)
        self._line(name)
        if name == "br" and not self.hidden:
            self.pieces.append((self.open[-1], " "))
        if name in VOID or name in ("html", "body"):
            return
        self.names.append(name)
        self.parents.append(self.open[-1])
        # A header in an article holds its headline.
        self.around.append(_surrounds(name, attributes) and not (name == "header" and self.counts["article"] > 0))
        self.open.append(len(self.names) - 1)
        self.counts[name] += 1
        self.hidden += name in HIDDEN
        if self.around[-1] and not self.hidden:
            self.pieces.append((self.open[-1], ""))

    def left_out(self) -> list[bool]:
        """By element, whether it is or lies in something that surrounds the main text."""
        sizes, inside = [0] * len(self.names), self.around[:]
        for element, text in self.pieces:
            sizes[element] += len(text.strip()) if text else 0
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.parents[i]] += sizes[i]
        for i in range(1, len(inside)):
            inside[i] |= inside[self.parents[i]]
        articles = [i for i, name in enumerate(self.names) if name in ("article", "main")]
        out = self.around[:]
        if articles:
            i = max(articles, key=lambda i: (not inside[i], sizes[i]))
            while i:
                out[i], i = False, self.parents[i]
        else:
            out = [o and (name in NEVER_MAIN or 2 * size <= sizes[0]) for o, name, size in zip(out, self.names, sizes)]
        for i in range(1, len(out)):
            out[i] |= out[self.parents[i]]
        return out


def page_lines(page: str) -> list[tuple[str, int]]:
    """(text, article) of each line; blank lines stand for what surrounds an article.
    ``article`` numbers the outermost article or main element, 0 outside of any."""
    parsed = _Page(page)
    out, articles = parsed.left_out(), [0] * len(parsed.names)
    for i in range(1, len(articles)):
        articles[i] = articles[parsed.parents[i]] or (i if parsed.names[i] in ("article", "main") else 0)
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    before = 0

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            lines.append((text, before))

    for element, text in parsed.pieces:
        article = -1 if out[element] else articles[element]
        if article != before:
            end_line()
            lines.extend([("", 0)] * WINDOW_LINES)
            before = article
        if text is None:
            end_line()
        elif article >= 0:
            parts.append(text)
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The main text, one line per block; empty for a null or empty page or one without text."""
    lines = page_lines(page or "")
    lengths = np.array([len(text) for text, _ in lines] or [0])
    blocks = np.convolve(lengths, np.ones(WINDOW_LINES, np.int64))
    edges = np.diff(np.concatenate([[0], blocks >= (SURGE_CHARS if blocks.max() >= SURGE_CHARS else 1), [0]]).astype(np.int8))
    stretches = list(zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)))
    if not stretches:
        return ""
    surge, dive = max(stretches, key=lambda s: blocks[s[0] : s[1]].sum())
    # A window reaches back from its last line, so the last ones begin where the text ends.
    found = lines[surge : max(surge + 1, dive - WINDOW_LINES + 1)]
    owner = next((article for text, article in found if article), 0)
    return "\n".join(text for text, article in (lines if owner else found) if text and article == owner)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    work = lambda rows: {"page_id": rows["page_id"], "url": rows["url"], "text": [main_text(page) for page in rows["html"]]}
    return map_batches(pages.select("page_id", "url", "html"), work, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
