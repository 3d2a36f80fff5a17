"""Main text of web pages, by classifying flat text blocks.

A page is read as a flat row of text blocks. Each block is described by its
word count and link density, those of its neighbours, and the kind of element
that it lies in. A decision tree, grown from a small labelled table, tells
article text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never text to read.
SILENT = {"script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas", "audio", "video", "head",
          "title", "select", "option", "button", "textarea", "datalist"}
#: Elements that stand inside a line of text; all others end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements around an article, and those around what surrounds it.
ARTICLE = {"article", "main"}
AROUND = {"nav", "footer", "aside", "menu", "dialog", "header"}
#: Words in class, id or role that may mark such surroundings; a wrapper of the whole page can have them too.
AROUND_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|"
    r"header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|"
    r"respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])")
#: Names that start like this belong to reader comments, in which each comment may be an article element.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?(?![_-](?:open|closed|on|off|enabled|disabled))|disqus|replies|respond)(?:$|[\s_-])")

#: Labelled blocks: words in the block before, in this one and in the next; percent of words in links for the same three;
#: place (0 unmarked, 1 in an article, 2 in its surroundings, 3 in what only a name calls so); whether the block is main text.
LABELLED = [
    # In an article: headings, long and short paragraphs, also beside links and adverts, are text; rows of links are not.
    (12, 10, 80, 0, 0, 0, 1, 1), (10, 80, 60, 0, 0, 0, 1, 1), (80, 1, 45, 0, 0, 0, 1, 1), (60, 2, 0, 0, 0, 0, 1, 1),
    (1, 1, 1, 0, 0, 0, 1, 1), (1, 12, 70, 100, 0, 0, 1, 1), (90, 3, 12, 0, 0, 0, 1, 1), (2, 150, 1, 0, 0, 0, 1, 1),
    (25, 2, 3, 0, 0, 0, 1, 1), (3, 40, 6, 0, 0, 0, 1, 1), (0, 5, 0, 0, 0, 0, 1, 1), (20, 25, 20, 0, 10, 0, 1, 1),
    (12, 3, 40, 0, 0, 0, 1, 1), (60, 90, 14, 0, 0, 0, 1, 1), (6, 9, 30, 0, 40, 0, 1, 1), (70, 4, 9, 0, 0, 100, 1, 1),
    (200, 30, 8, 0, 3, 0, 1, 1), (5, 1, 2, 0, 0, 0, 1, 1), (30, 4, 2, 0, 100, 100, 1, 0), (4, 6, 5, 100, 100, 100, 1, 0),
    # Around an article: menus, adverts, notices, footers and reader comments, short or long.
    (1, 1, 1, 100, 100, 100, 2, 0), (6, 12, 10, 100, 0, 0, 2, 0), (1, 40, 9, 100, 0, 0, 2, 0), (70, 14, 0, 0, 0, 0, 2, 0),
    (3, 9, 0, 0, 20, 0, 2, 0), (40, 30, 35, 0, 0, 0, 2, 0), (0, 12, 0, 0, 0, 0, 2, 0), (80, 120, 60, 0, 0, 0, 2, 0),
    (10, 80, 60, 0, 0, 0, 2, 0), (60, 2, 1, 0, 0, 0, 2, 0), (12, 10, 80, 0, 0, 0, 2, 0), (2, 3, 40, 0, 0, 0, 2, 0),
    (90, 25, 12, 0, 0, 0, 2, 0), (5, 60, 3, 0, 5, 0, 2, 0), (1, 5, 90, 100, 60, 0, 2, 0), (30, 7, 20, 0, 0, 0, 2, 0),
    (150, 45, 50, 0, 0, 0, 2, 0), (2, 20, 2, 0, 0, 0, 2, 0), (45, 1, 60, 0, 0, 0, 2, 0), (9, 9, 9, 0, 0, 0, 2, 0),
    # On pages that don't mark their article: long blocks with few links, and short ones between them.
    (0, 70, 50, 0, 5, 0, 0, 1), (50, 45, 3, 0, 0, 0, 0, 1), (60, 8, 55, 0, 0, 0, 0, 1), (35, 60, 40, 0, 8, 0, 0, 1),
    (0, 25, 0, 0, 0, 0, 0, 1), (0, 1, 1, 0, 100, 100, 0, 0), (1, 1, 12, 100, 100, 0, 0, 0), (45, 3, 4, 0, 0, 100, 0, 0),
    (4, 5, 3, 50, 60, 100, 0, 0), (2, 3, 2, 0, 0, 0, 0, 0), (5, 7, 6, 100, 90, 100, 0, 0), (3, 30, 2, 100, 95, 100, 0, 0),
    # Where only a name speaks against a block: long ones with few links are text, adverts and rows of links are not.
    (0, 70, 50, 0, 5, 0, 3, 1), (50, 45, 3, 0, 0, 0, 3, 1), (8, 60, 40, 0, 8, 0, 3, 1), (35, 90, 12, 0, 0, 0, 3, 1),
    (60, 8, 55, 0, 0, 0, 3, 0), (70, 14, 80, 0, 0, 0, 3, 0), (1, 20, 60, 100, 0, 0, 3, 0), (90, 25, 70, 0, 0, 0, 3, 0),
    (2, 3, 2, 0, 0, 0, 3, 0), (5, 7, 6, 100, 90, 100, 3, 0), (3, 60, 2, 100, 95, 100, 3, 0), (40, 50, 45, 0, 80, 0, 3, 0),
]

#: Elements that may stand in a page's head; any other one, and text, ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
UNENDED = re.compile(r"<[A-Za-z/!?]")
#: What ends a paragraph that is still open.
AFTER_P = set("address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
              "hgroup hr main menu nav ol p pre search section table ul".split())
#: Elements without an end tag end where one of these starts, unless another list or table lies between.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "option": ({"option", "optgroup"}, {"select", "datalist"}), "td": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}),
            "th": ({"td", "th", "tr", "tbody", "tfoot"}, {"table"}), "tr": ({"tr", "tbody", "tfoot"}, {"table"})}


class _Blocks(HTMLParser):
    """Collects (text, words, percent of words in links, place) of each block, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, float, int]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.names: Counter[str] = Counter()
        self.text: list[str] = []
        self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            words = text.count(" ") + 1
            self.blocks.append((text, words, 100 * min(1.0, self.links / words), self.open[-1][1] if self.open else 0))
        self.text, self.links = [], 0

    def end_element(self, tag: str, within: set[str] = frozenset()) -> None:
        """End the last open ``tag`` and all that is open in it, unless it lies outside one of ``within``."""
        if not self.names[tag]:
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if self.open[at][0] in within:
                return
            at -= 1
        self.names.subtract(name for name, _, _ in self.open[at:])
        del self.open[at:]

    def end_implied(self, tag: str) -> None:
        """End what HTML ends without an end tag where ``tag`` starts."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.end_element("head")
        if tag in AFTER_P:
            self.end_element("p", {"button", "table", "td", "th", "caption", "object", "template"})
        for name, (after, within) in ENDED_BY.items():
            if tag in after:
                self.end_element(name, within)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
        self.end_implied(tag)
        if tag in EMPTY:
            return
        place, silent = self.open[-1][1:] if self.open else (0, False)
        named = " ".join(v.lower() for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        if place != 2 and tag not in ("html", "body"):
            if tag in AROUND and not (tag == "header" and place == 1) or COMMENTS.search(named):
                place = 2
            elif tag in ARTICLE:
                place = 1
            elif AROUND_WORDS.search(named) or tag == "form" and place == 1:
                place = 3
        self.open.append((tag, place, silent or hidden or tag in SILENT))
        self.names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.end_element(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_element("head")
        if self.open and self.open[-1][2]:
            return
        self.text.append(data)
        if any(tag == "a" for tag, _, _ in self.open[-8:]):
            self.links += len(data.split())


def blocks(html: str | None) -> list[tuple[str, int, float, int]]:
    html = html or ""
    # After the last > no tag can end: what starts there as one is no text, and the parser would search to the end from each.
    unended = UNENDED.search(html, html.rfind(">") + 1)
    parser = _Blocks()
    parser.feed(html[:unended.start()] if unended else html)
    parser.close()
    parser.end_block()
    return parser.blocks


def grow_tree(rows: list[tuple], depth: int = 6) -> tuple | int:
    """A decision tree on rows that end in their label: (column, limit, branch up to the limit, branch above) or a label."""
    labels = [r[-1] for r in rows]
    if depth == 0 or len(set(labels)) == 1:
        return int(2 * sum(labels) >= len(labels))
    best = None
    for column in range(len(rows[0]) - 1):
        values = sorted({r[column] for r in rows})
        for low, high in zip(values, values[1:]):
            sides = [r[-1] for r in rows if r[column] <= low], [r[-1] for r in rows if r[column] > low]
            impurity = sum(sum(s) * (len(s) - sum(s)) / len(s) for s in sides)
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, (low + high) / 2
    if best is None:
        return int(2 * sum(labels) >= len(labels))
    _, column, limit = best
    return (column, limit, grow_tree([r for r in rows if r[column] <= limit], depth - 1),
            grow_tree([r for r in rows if r[column] > limit], depth - 1))


def classify(tree: tuple | int, row: tuple) -> int:
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if row[column] <= limit else high
    return tree


def main_text(html: str | None, tree: tuple | int) -> str:
    """The blocks of ``html`` that ``tree`` takes for article text, with an empty line between them."""
    found = blocks(html)
    edge = [("", 0, 0.0, 0)]
    kept = [own[0] for before, own, after in zip(edge + found, found, found[1:] + edge)
            if classify(tree, (before[1], own[1], after[1], before[2], own[2], after[2], own[3]))]
    return "\n\n".join(kept)


def extract(pages: DataFrame, labelled: list[tuple] | None = None) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. Null and
    empty pages, and pages without article text, give an empty text. Repeated
    rows are repeated. Pages are read to their end, whatever their length;
    unclosed and misplaced tags don't stop the reading. ``labelled`` replaces
    the built-in table of labelled blocks.
    """
    tree = grow_tree(labelled or LABELLED)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [main_text(h, tree) for h in batch["html"]]})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(run, "page_id long, url string, text string")
