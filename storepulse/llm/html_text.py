"""Main text of web pages by composite text density.

Every element of the page gets a density: characters per tag, adjusted for the share of linked text. The
element whose children have the greatest sum of densities holds the article. Elements that by their name, role
or class are menus, notices, adverts, forms or comments are left out, unless the page's text lies in them: a form
or a wrapper named after its sidebar may hold the whole article.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr
    math menclose mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtext munder
    munderover semantics""".split())
#: Elements whose content is never part of the running text.
NO_TEXT = frozenset("""annotation annotation-xml audio button canvas datalist head iframe noscript object script select style svg template
    textarea title video""".split())
LEFT_OUT = frozenset("aside dialog footer form menu nav".split())
_IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
_BESIDE = r"""(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav\w*|newsletter|
    notices?|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"""
_HINTS = re.compile(rf"(?:^|[\s_-]){_BESIDE}(?:$|[\s_-])", re.X | re.I)
#: Inside an article only whole names count: its sections may be called "market-share" or "related-work".
_NAMES = re.compile(rf"(?:^|\s){_BESIDE}(?:$|\s)", re.X | re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MINOR = frozenset("aside dialog footer header menu nav".split())
_COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus_thread|respond)(?:$|\s)", re.I)
_HOLDS_TEXT = frozenset(("html", "body", "main", "article"))
#: An element that is closed by the start of others, and where the search for it ends.
_ROWS = {"tbody", "thead", "tfoot", "tr", "td", "th"}
_CLOSED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
              "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
              "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select", "datalist"}),
              "optgroup": ({"option", "optgroup"}, {"select"}), "tbody": (_ROWS, {"table"}), "thead": (_ROWS, {"table"}),
              "tfoot": (_ROWS, {"table"})}
_UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class _Element:
    __slots__ = ("tag", "parent", "first", "end", "chars", "tags", "link_chars", "link_tags", "density", "sum",
                 "aside", "minor", "out", "plain", "titled")

    def __init__(self, tag: str, parent: "_Element | None", first: int):
        self.tag, self.parent, self.first, self.end = tag, parent, first, first
        self.aside = self.minor = self.titled = False
        self.out = tag in NO_TEXT or parent is not None and parent.out
        self.plain = 0
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


class PageText(HTMLParser):
    """The elements of a page in page order, and the pieces of text between their tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.open = [_Element("", None, 0)]
        self.n_open: Counter[str] = Counter()
        self.elements = list(self.open)
        self.links = self.drawings = 0
        self.feed(_UNFINISHED.sub("", html))
        self.close()
        while self.open:
            self._end()
        self._leave_out()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.n_open["head"]:
            self._end_through("head")
        elif self.open[-1].tag == "head" and tag not in _IN_HEAD:
            self._end()
        if tag not in INLINE:
            self._close_implied(tag)
            self.pieces.append(" ")
        if tag in VOID:
            return
        element = _Element(tag, self.open[-1], len(self.pieces))
        if not element.out:
            self._judge(element, dict(attrs) if attrs else {})
        self.open.append(element)
        self.n_open[tag] += 1
        self.elements.append(element)
        self.links += tag == "a"
        self.drawings += tag in ("svg", "math")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self.drawings and tag not in VOID:
            self._end()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append(" ")
        if not self.n_open[tag]:
            return
        for x in reversed(self.open):
            if x.tag == tag:
                self._end_through(tag)
                return
            if tag in INLINE and (x.aside or x.out) and x.tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        size = len(data.strip())
        if size and self.open[-1].tag == "head":
            self._end()
        self.pieces.append(data)
        self.open[-1].chars += size
        if self.links:
            self.open[-1].link_chars += size

    def _judge(self, element: _Element, attrs: dict[str, str | None]) -> None:
        """Note whether the element's name or attributes say that it stands beside the article."""
        tag, names = element.tag, f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        if tag in LEFT_OUT or tag == "header" and not (self.n_open["article"] or self.n_open["main"]):
            element.aside = True
        elif tag not in _HOLDS_TEXT and attrs:
            hints = _NAMES if self.n_open["article"] else _HINTS
            element.aside = (
                "hidden" in attrs or attrs.get("aria-hidden") == "true" or (attrs.get("role") or "").lower() in _ROLES
                or tag not in _HEADINGS and bool(hints.search(names)) or "display:none" in (attrs.get("style") or "").replace(" ", "").lower())
        element.minor = element.aside and (tag in _MINOR or bool(_COMMENTS.search(names)))

    def _leave_out(self) -> None:
        """Leave out what stands beside the article, then add up the counts of the elements that remain.

        An element stays if it has more unlinked text than all that remains without it and also holds the page's
        heading or main element. A form or wrapper without these needs most of the page's text and three times as
        much as remains, or ten times if an article remains. Comments and footers can be longer than a short
        article, so they need the heading.
        """
        for x in reversed(self.elements):
            x.plain += 0 if x.out else x.chars - x.link_chars
            x.titled |= x.tag in ("h1", "main")
            if x.parent and not x.out:
                x.parent.plain += x.plain
                x.parent.titled |= x.titled and x.tag != "header"
        inside: dict[_Element, list[_Element]] = defaultdict(list)
        around = {self.elements[0]: self.elements[0]}
        for x in self.elements[1:]:
            around[x] = x if x.aside else around[x.parent]
            if x.aside:
                inside[around[x.parent]].append(x)
        whole = self.elements[0].plain
        beside = inside[self.elements[0]]
        rest = whole - sum(x.plain for x in beside)
        least = 10 if any(x.tag in ("article", "main") and x.plain and around[x] is self.elements[0]
                          for x in self.elements) else 3
        while held := [x for x in beside if x.plain > rest and (
                x.titled and x.tag != "header" or not x.minor and x.plain > least * rest and 2 * x.plain > whole)]:
            best = max(held, key=lambda x: x.plain)
            best.aside = False
            beside = [x for x in beside if x is not best] + inside[best]
            rest = whole - sum(x.plain for x in beside)
        for x in self.elements[1:]:
            x.out = x.out or x.aside or x.parent.out
        for x in self.elements:
            if x.out and not x.parent.out:
                self.pieces[x.first:x.end] = [""] * (x.end - x.first)
        self.elements = [x for x in self.elements if not x.out]
        for x in reversed(self.elements[1:]):
            x.parent.chars += x.chars
            x.parent.link_chars += x.link_chars
            x.parent.tags += x.tags + 1
            x.parent.link_tags += x.link_tags + (x.tag == "a")

    def _close_implied(self, tag: str) -> None:
        """End the paragraph, list item or cell that this block element ends by starting."""
        ended, limits = _CLOSED_BY.get(tag, (set(), set()))
        if not self.n_open["p"] and not any(map(self.n_open.__getitem__, ended)):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if (name := self.open[i].tag) in ended or name == "p":
                while len(self.open) > i:
                    self._end()
            elif name in limits or name in _HOLDS_TEXT or not ended and name not in INLINE:
                return

    def _end(self) -> None:
        """Close the innermost element."""
        element = self.open.pop()
        self.n_open[element.tag] -= 1
        element.end = len(self.pieces)
        self.links -= element.tag == "a"
        self.drawings -= element.tag in ("svg", "math")

    def _end_through(self, tag: str) -> None:
        """Close the innermost element of this name and all within it."""
        while self.open[-1].tag != tag:
            self._end()
        self._end()

    def text(self, element: _Element | None = None) -> str:
        """The text of an element, or of the page, with every run of white space as one space."""
        pieces = self.pieces if element is None else self.pieces[element.first:element.end]
        return " ".join("".join(pieces).split())

    def article(self) -> _Element:
        """The element that holds the article.

        Of the elements with the greatest sum of child densities the innermost is taken. It is widened while
        the element around it, below the body, is at least as dense as the body; an article element ends this.
        """
        body = next((x for x in self.elements if x.tag == "body"), self.elements[0])
        share = body.link_chars / max(body.chars, 1)
        for x in self.elements:
            x.density = _density(x, share)
            if x.parent:
                x.parent.sum += x.density
        best = max(reversed(self.elements), key=lambda x: x.sum)
        if best in (self.elements[0], body) or best.tag == "html":
            inner = [x for x in self.elements if x.tag in ("article", "main")]
            whole = [x for x in inner if 2 * x.chars > body.chars]
            return whole[0] if whole else body if body.chars >= self.elements[0].chars else self.elements[0]
        while best.tag != "article" and best.parent not in (None, body) and best.parent.density >= body.density:
            best = best.parent
        around = best
        while around.parent:
            around = around.parent
            if around.tag == "article":
                best = around
        return best


def _density(x: _Element, body_share: float) -> float:
    """Composite text density; ``body_share`` is the linked share of the body's text."""
    if not x.chars:
        return 0.0
    tags, linked, link_tags = max(x.tags, 1), max(x.link_chars, 1), max(x.link_tags, 1)
    base = math.log(x.chars / max(x.chars - x.link_chars, 1) * x.link_chars + body_share * x.chars + math.e)
    return x.chars / tags * math.log(max(x.chars * tags / (linked * link_tags), 1.0) + 1e-9) / base


def main_text(html: str | None) -> str:
    """The article of a page; empty for a null or empty page."""
    if not html:
        return ""
    page = PageText(html)
    return page.text(page.article())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and its length ``n_chars`` for every page.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by one
    space in page order. A null page has an empty text. Repeated rows are returned as often as they occur.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")
