"""Main text of web pages, found by scoring the element tree.

Every block of text gives points for its length and its commas, fewer the more
of it is links. The points go to the element around the block and, halved at
each step, to the elements further out. The element with the most points holds
the article; neighbours that score well belong to it too. Elements that are not
part of an article by their name, role or class are left out from the start.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventlens.llm.common import columns

#: Elements whose text stands in a block of its own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
NEVER = frozenset(
    "applet aside audio button canvas datalist dialog footer head iframe label legend math menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
#: Roles of elements that never hold article text.
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Words in a class or id that name menus, notices, adverts, comments and the like.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: With these, a class describes the layout around an aside: "has-sidebar".
LAYOUT_WORDS = frozenset("has no with without".split())
#: With these, "header" means the head of an article and not of the page.
ARTICLE_WORDS = frozenset("article entry post story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements that end an open one of the same kind, and the elements that this does not reach beyond.
ENDS_LIKE = {
    **dict.fromkeys(("li",), (frozenset(("li",)), frozenset(("ul", "ol", "menu")))),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), frozenset(("dl",)))),
    **dict.fromkeys(("td", "th"), (frozenset(("td", "th")), frozenset(("tr", "table")))),
    **dict.fromkeys(("tr",), (frozenset(("tr",)), frozenset(("table",)))),
}
#: How far points travel outwards.
LEVELS = 8
#: A neighbour belongs to the article if it has this share of the best element's points.
NEIGHBOUR_SHARE = 0.2
#: Most of a neighbour's text that may be links.
LINKED_SHARE = 0.3

_COMMAS = re.compile("[,،、，]")
_NAMES = re.compile("[a-z]+")
#: A start or end tag: slash, name, attributes. Quoted values may hold ">".
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""")
_ATTRIBUTE = re.compile(r"""([^\s"'/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
#: Elements whose content is not markup, with what ends them.
_RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "iframe")}


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in NEVER or (tag == "header" and not in_article):
        return True
    given = {name.lower(): value.lower() for name, value in _ATTRIBUTE.findall(attributes)} if attributes else {}
    if not given or tag in ("html", "body", "main", "article"):
        return False
    if "hidden" in given or given.get("role", "").strip("\"' ") in ROLES:
        return True
    names = {*_NAMES.findall(f"{given.get('class', '')} {given.get('id', '')}")}
    if "header" in names and not in_article and not names & ARTICLE_WORDS:
        return True
    return bool(names & ASIDE_WORDS) and not names & LAYOUT_WORDS


class _Blocks:
    """The blocks of text of a page, each with the element around it.

    Elements are numbered in page order; number 0 is the page itself.
    """

    def __init__(self, html: str) -> None:
        self.tags, self.parents = [""], [-1]
        #: Open elements: name, number of the block element, whether it is left out.
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        self.count: Counter[str] = Counter()
        self.blocks: list[tuple[int, str, int]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.read(html)
        self.end_block()

    def read(self, html: str) -> None:
        at = 0
        while (start := html.find("<", at)) >= 0:
            self.add_text(html[at:start])
            tag = _TAG.match(html, start)
            if tag:
                at = tag.end()
                name = tag[2].lower()
                if tag[1]:
                    self.end_element(name)
                elif name in _RAW:
                    end = _RAW[name].search(html, at)
                    at = end.end() if end else len(html)
                else:
                    self.start_element(name, tag[3])
            elif html.startswith("<!--", start):
                end = html.find("-->", start + 2)
                at = end + 3 if end >= 0 else len(html)
            elif html[start + 1 : start + 2] in ("!", "?", "/"):
                end = html.find(">", start)
                at = end + 1 if end >= 0 else len(html)
            elif html[start + 1 : start + 2].isalpha():
                at = start  # a tag without an end: the rest is text
                break
            else:
                self.add_text("<")
                at = start + 1
        self.add_text(html[at:])

    def add_text(self, text: str) -> None:
        if text and not self.open[-1][2]:
            text = unescape(text)
            self.parts.append(text)
            if self.count["a"]:
                self.linked += len(text)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1], text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def end_last(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """End the innermost open element of ``tags``, unless one of ``within`` is further in."""
        if not any(self.count[tag] for tag in tags):
            return
        at = len(self.open) - 1
        while self.open[at][0] not in tags:
            if self.open[at][0] in within:
                return
            at -= 1
        ended = [tag for tag, _, _ in self.open[at:]]
        self.count.subtract(ended)
        if not BLOCKS.isdisjoint(ended):
            self.end_block()
        del self.open[at:]

    def start_element(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS or tag == "hr":
            self.end_last(frozenset(("p",)), BLOCKS - {"p"})
            if tag in ENDS_LIKE:
                self.end_last(*ENDS_LIKE[tag])
            elif tag in ("article", "main"):
                self.end_last(frozenset(("nav", "header", "aside")), frozenset(("article", "main")))
            self.end_block()
        if tag == "br":
            self.add_text(" ")
        if tag in EMPTY:
            return
        _, number, left_out = self.open[-1]
        left_out = left_out or _is_aside(tag, attributes, self.count["article"] > 0)
        if tag in BLOCKS:
            self.parents.append(number)
            number = len(self.tags)
            self.tags.append(tag)
        self.open.append((tag, number, left_out))
        self.count[tag] += 1

    def end_element(self, tag: str) -> None:
        self.end_last(frozenset((tag,)), frozenset())


def _within(parents: list[int], top: set[int]) -> list[bool]:
    """Whether each element is, or lies in, one of ``top``."""
    inside = [number in top for number in range(len(parents))]
    for number in range(1, len(parents)):
        inside[number] = inside[number] or inside[parents[number]]
    return inside


def article_text(html: str) -> str:
    """The article's blocks of text, one on each line; empty if the page has no text."""
    page = _Blocks(html)
    parents, tags, blocks = page.parents, page.tags, page.blocks
    forms = _within(parents, {i for i, tag in enumerate(tags) if tag == "form"})
    outside = [block for block in blocks if not forms[block[0]]]
    if 2 * sum(len(text) for _, text, _ in outside) >= sum(len(text) for _, text, _ in blocks):
        blocks = outside  # otherwise the form is a frame around the whole page
    if not blocks:
        return ""

    points, length, linked = ([0.0] * len(tags) for _ in range(3))
    for number, text, links in blocks:
        length[number] += len(text)
        linked[number] += links
        given = (len(text) / 100 + len(_COMMAS.findall(text))) * (1 - links / len(text))
        # A paragraph's points are for the element that holds it.
        at = parents[number] if tags[number] in ("p", "li", "pre", "blockquote", *HEADINGS) else number
        for _ in range(LEVELS):
            if at < 0:
                break
            points[at] += given
            given, at = given / 2, parents[at]
    for number in range(len(tags) - 1, 0, -1):
        length[parents[number]] += length[number]
        linked[parents[number]] += linked[number]
    score = [p * (1 - part / max(whole, 1)) for p, part, whole in zip(points, linked, length)]
    best = max(range(len(tags)), key=score.__getitem__)

    for kind in ("article", "main"):
        at = best
        while at >= 0 and tags[at] != kind:
            at = parents[at]
        if at >= 0:  # the page itself says where its article starts and ends
            kept = _within(parents, {at})
            return "\n".join(text for number, text, _ in blocks if kept[number])

    def belongs(number: int) -> bool:
        if parents[number] != parents[best] or linked[number] > LINKED_SHARE * length[number]:
            return False
        return tags[number] == "p" or (tags[number] in HEADINGS and number < best) or score[number] >= NEIGHBOUR_SHARE * score[best]

    kept = _within(parents, {best, *filter(belongs, range(1, len(tags)))})
    return "\n".join(text for number, text, _ in blocks if kept[number])


@F.arrow_udf(StringType())
def main_text(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Main text of pages given as a column of HTML; null counts as empty."""
    for page in pages:
        yield pa.array([article_text(html.as_py() or "") for html in page], type=pa.string())


def extract_pages(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out; character references are decoded. Both
    columns take the place of columns of those names. A null or empty page has
    an empty text. Broken markup is read as browsers do where it matters for
    the text: unclosed elements end with the one around them.
    """
    others = columns(c for c in pages.columns if c not in ("text", "n_chars"))
    found = pages.select(*others, main_text(pages[html]).alias("text"))
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
