"""Main text of web pages by composite text density.

A page becomes a tree of elements without those that never hold an article
(menus, forms, scripts, notices, adverts, comments). Every element's density is
its characters per tag, adjusted for how much of them is link text; the element
whose children's densities add up to most marks the article: all of the article
or main element around it is kept, or itself if there is none. The least density
on the path from it up to the body is the threshold that other elements outside
must reach to be kept as well; loose text beside it stays.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start a block of text of their own.
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that are never part of an article.
ASIDE = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea input iframe object svg canvas dialog menu".split()
)
# Elements that a form holds only if the page, or most of it, is inside the form.
WHOLE = frozenset({"article", "main", "h1"})
# Names in class, id or role that mark such parts in other elements. Only whole names count: "has-sidebar" is the page around one.
ASIDE_WORD = (
    r"(?:ad|ads|adv|advert|adverts|advertisement|sponsor|sponsored|promo|banner|cookie|cookies|consent|notice|popup|modal|newsletter|subscribe"
    r"|nav|navbar|navigation|menu|breadcrumb|breadcrumbs|sidebar|side-bar|widget|related|share|sharing|social|header|footer|comment|comments|commentlist|disqus|reply|replies)"
)
ASIDE_NAME = re.compile(
    rf"(?<!\S)(?:(?:site|main|page|post|entry|article|top|bottom|global|primary|secondary|mobile)[_-]+)*{ASIDE_WORD}"
    rf"(?:[_-]+(?:{ASIDE_WORD}|left|right|top|bottom|container|wrapper|wrap|box|area|list|section|block|bar|buttons?|links?|form|inner|items?|posts|articles|text|message|overlay|unit|slot|[0-9]+))*(?!\S)",
    re.IGNORECASE,
)
# An article that is a reader's comment.
COMMENT_NAME = re.compile(r"(?<!\S)(?:[a-z]+[_-]+)?(?:comment|reply)(?:[_-]\S*)?(?!\S)", re.IGNORECASE)
# Start tags that end an open paragraph or item of the same kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Element:
    __slots__ = ("tag", "parent", "parts", "aside", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Element | None, aside: bool):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.parts: list[Element | str] = []


class Tree(HTMLParser):
    """Builds the element tree, closing what authors left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("body", None, False)
        self.elements = [self.root]
        # Open elements by tag, so that an end tag without a start costs no search.
        self.open: Counter[str] = Counter()
        # Open forms that may yet turn out to be wrapped around the whole page.
        self.forms: list[Element] = []

    def _close(self, tags: set[str], within: frozenset[str] = frozenset()) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        while node.parent is not None and self.at is not node.parent:
            self._leave()

    def _leave(self) -> None:
        if self.forms and self.forms[-1] is self.at:
            self.forms.pop()
        self.open[self.at.tag] -= 1
        self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in BLOCK:
            self._close({"p"}, BLOCK - {"p"})
        if tag in ENDS:
            self._close(ENDS[tag], frozenset({"ul", "ol", "dl", "table", "select"}))
        names = COMMENT_NAME if tag == "article" else ASIDE_NAME
        marked = tag != "main" and any(k in ("class", "id", "role") and v and names.search(v) or k == "hidden" and tag != "article" for k, v in attrs)
        node = Element(tag, self.at, tag in ASIDE or marked)
        if tag in WHOLE:
            for form in self.forms:
                form.aside = False
            self.forms.clear()
        self.at.parts.append(node)
        self.elements.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1
            if tag == "form" and not marked:
                self.forms.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body"):
            self._leave()

    def handle_endtag(self, tag):
        if tag in ("html", "body") or tag in VOID:
            return
        # An end tag inside a block does not reach beyond that block.
        self._close({tag}, BLOCK if tag not in BLOCK else frozenset())

    def handle_data(self, data):
        self.at.parts.append(data)


def _measure(elements: list[Element]) -> None:
    """Fill in what lies in parts left out, then characters, tags and densities, children before parents."""
    for node in elements[1:]:
        node.aside = node.aside or node.parent.aside
    for node in reversed(elements):
        if node.aside:
            node.chars = node.tags = node.link_chars = node.link_tags = 0
            continue
        inner = [p for p in node.parts if isinstance(p, Element) and not p.aside]
        own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(p.chars for p in inner)
        node.tags = len(inner) + sum(p.tags for p in inner)
        node.link_chars = node.chars if node.tag == "a" else sum(p.link_chars for p in inner)
        node.link_tags = sum((p.tag == "a") + p.link_tags for p in inner)
    body = elements[0]
    linked = body.link_chars / body.chars if body.chars else 0.0
    for node in reversed(elements):
        if node.aside or not node.chars:
            node.density = node.total = 0.0
            continue
        tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        base = math.log(node.chars / max(node.chars - node.link_chars, 1) * node.link_chars + linked * node.chars + math.e)
        ratio = node.chars / links * tags / link_tags
        node.density = node.chars / tags * (math.log(max(ratio, 1.0)) / math.log(base) if base > 1 + 1e-9 else math.log(max(ratio, 1.0)) + 1)
        node.total = sum(p.density for p in node.parts if isinstance(p, Element) and p.tag in BLOCK)


def _blocks(node: Element, blocks: list[list[str]]) -> None:
    """Append the text below ``node``, a new list for each block; iterative, since pages can nest deeply."""
    stack: list = [node]
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif not part.aside:
            if part.tag == "br":
                blocks[-1].append(" ")
            edge = [None] if part.tag in BLOCK else []
            stack += edge + part.parts[::-1] + edge


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space within a block as single spaces."""
    if not html:
        return ""
    tree = Tree()
    tree.feed(html)
    tree.close()
    _measure(tree.elements)
    best = max(tree.elements, key=lambda e: e.total)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    # The outermost article, since articles can hold others; else the outermost main element.
    whole = max((i for i, e in enumerate(path) if e.tag == "article"), default=None)
    if whole is None:
        whole = max((i for i, e in enumerate(path) if e.tag == "main"), default=0)
    for child, parent in zip(path[whole:], path[whole + 1 :]):
        parent.parts = [p for p in parent.parts if p is child or isinstance(p, str) or p.density >= threshold]
    blocks: list[list[str]] = [[]]
    _blocks(tree.root, blocks)
    lines = (" ".join("".join(b).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with a column html) with ``text``, each page's main text, in place of the html.

    A null or empty html, or a page without an article, gives an empty text. A
    column named text is replaced; an empty table stays empty.
    """
    pages = pages.drop("text")
    place = pages.columns.index("html")
    fields = [f for f in pages.schema.fields if f.name != "html"]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(place)], pa.string())
            columns = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*columns, texts], names=[*(f.name for f in fields), "text"])

    schema = pages.select(*(F.col(f.name) for f in fields), F.lit("").alias("text")).schema
    return pages.mapInArrow(extracted, schema)
