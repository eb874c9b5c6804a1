"""Main text of web pages by composite text density.

A page becomes a tree of elements. An element's density is its characters per tag,
lowered where much of the text sits in links. The element whose children have the largest
sum of densities holds the article; the least dense element between it and the body gives
the threshold that parts of the article have to reach. Menus, notices, forms and the like
never count as text.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article's text.
SKIPPED = frozenset("""audio button canvas datalist dialog footer frame frameset head iframe input menu meter nav noframes
    noscript object option optgroup output progress script select style svg template textarea title video""".split())
# Elements that stand beside the article, unless nearly all of the page's text is in them.
MOSTLY_BESIDE = frozenset("aside form header".split())
# Elements whose content is plain text up to their own end tag.
RAW = frozenset("iframe noembed noframes noscript script style textarea title xmp".split())
# Start tags that may stand in a page's head; all others end it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noscript script style template title".split())
# Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp
    rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section table ul""".split())
# Elements whose paragraphs are apart from those around them.
APART = frozenset("audio button canvas caption marquee object table td template th video".split())
# Elements that go on in the next block if a block around them ends first.
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
# Parts of a table whose end tags may be missing.
ROW_PARTS = {"tr", "td", "th", "caption", "colgroup"}
TABLE_PARTS = ROW_PARTS | {"thead", "tbody", "tfoot"}
# Start tags that end an open element of their kind, and the elements that keep them apart.
ENDS_SIBLING = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": (ROW_PARTS, {"table"}), "thead": (TABLE_PARTS, {"table"}), "tbody": (TABLE_PARTS, {"table"}),
                "tfoot": (TABLE_PARTS, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
                "rt": ({"rt", "rp"}, {"ruby"}), "rp": ({"rt", "rp"}, {"ruby"}), "option": ({"option"}, {"select"}),
                "a": ({"a"}, APART), "button": ({"button"}, APART - {"button"})}
# Words in a class, id or role that mark what surrounds an article.
BESIDE = re.compile(r"""(?x)(?<![a-z0-9])(?:
    ad|ads|adv|advert|adverts|advertisement|advertising|adsense|adslot|banner|sponsor|sponsored|promo|promotion|promoted|
    menu|menubar|nav|navbar|navigation|breadcrumb|breadcrumbs|pagination|pager|toolbar|toc|
    sidebar|sidenav|aside|complementary|widget|widgets|related|recommended|trending|footer|masthead|contentinfo|
    comment|comments|commentlist|disqus|respond|replies|reply|
    cookie|cookies|consent|gdpr|notice|notices|alert|popup|modal|overlay|dialog|
    share|sharing|social|newsletter|subscribe|subscription|signup|login|search|searchbox|copyright|disclaimer
    )(?![a-z0-9])""")
# Names that only tell what else an element holds, such as with-sidebar.
HOLDS = re.compile(r"(?<![a-z0-9-])(?:has|with|without|no)-[a-z0-9-]+")
# An element beside the article is taken for the article itself if it has this many times the text outside all such elements.
OUTWEIGHS = 5
COMMENT_END = re.compile(r"--!?>")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """A page element with its text pieces and child elements in page order.

    ``beside`` marks one that seems to stand beside the article, ``hidden`` one that is never
    text and keeps no content, and ``skipped`` everything in either.
    """

    __slots__ = ("beside", "chars", "content", "density", "hidden", "link_chars", "link_tags", "parent", "skipped", "sum",
                 "tag", "tags")

    def __init__(self, tag: str, parent: Element | None, beside: bool = False, hidden: bool = False):
        self.tag, self.parent, self.beside, self.content = tag, parent, beside, []
        self.hidden = hidden or parent is not None and parent.hidden
        self.skipped = beside or self.hidden or parent is not None and parent.skipped
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.sum = 0.0


class PageTree(HTMLParser):
    """Builds the tree of a page, closing elements where browsers do; takes the whole page in one ``feed``.

    The depths at which each kind of element is open are kept, so that deep nesting costs no more than shallow.
    """

    CDATA_CONTENT_ELEMENTS = tuple(RAW)

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("body", None)
        self.path = [self.root]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.shown_blocks: list[int] = []
        self.first_skipped = 0  # depth of the outermost skipped element that is open, if any

    # What isn't finished at the end of the page is dropped, as in browsers.

    def _or_end(self, end: int) -> int:
        return end if end >= 0 else len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        return self._or_end(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._or_end(super().parse_endtag(i))

    def parse_pi(self, i: int) -> int:
        return self._or_end(super().parse_pi(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = COMMENT_END.search(self.rawdata, i + 2)
        return self._or_end(end.end() if end else -1)

    def parse_html_declaration(self, i: int) -> int:
        """Document types and sections such as ``<![if IE]>`` end at the next ``>``, whatever they say."""
        return self._or_end(self.rawdata.find(">", i) + 1 or -1)

    def _seems(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
        """Whether an element seems to stand beside the article, and whether it is never text."""
        if tag in SKIPPED:
            return False, True
        if tag in ("html", "body", "article", "main"):
            return False, False
        given = dict(attrs)
        if "hidden" in given or given.get("aria-hidden") == "true" or HIDDEN.search((given.get("style") or "").lower()):
            return False, True
        if tag in MOSTLY_BESIDE and not (tag == "header" and self.depths["article"]):
            return True, False
        names = re.sub(r"([a-z])([A-Z])", r"\1-\2", " ".join(given.get(k) or "" for k in ("class", "id", "role")))
        return bool(BESIDE.search(HOLDS.sub("", names.lower().replace("_", "-")))), False

    def _last(self, tags: Iterable[str]) -> int:
        """Depth of the innermost open element of these kinds, or 0."""
        return max((self.depths[t][-1] for t in tags if self.depths[t]), default=0)

    def _first(self, tags: Iterable[str], within: Iterable[str]) -> int:
        """Depth of the outermost open element of these kinds inside the innermost of ``within``, or 0."""
        barrier = self._last(within)
        return min((self.depths[t][bisect_right(self.depths[t], barrier)] for t in tags
                    if self.depths[t] and self.depths[t][-1] > barrier), default=0)

    def _open(self, node: Element) -> None:
        depth = len(self.path)
        self.depths[node.tag].append(depth)
        if node.tag not in INLINE and not node.parent.skipped:
            self.shown_blocks.append(depth)
        if node.skipped and not node.parent.skipped:
            self.first_skipped = depth
        self.path.append(node)

    def _close(self, depth: int) -> None:
        """Close the element at ``depth``, if it isn't 0, and all in it."""
        while 0 < depth < len(self.path):
            self.depths[self.path.pop().tag].pop()
            if self.shown_blocks and self.shown_blocks[-1] == len(self.path):
                self.shown_blocks.pop()

    def _end_paragraph(self) -> None:
        """Close an open paragraph; a skipped link or the like that is open in it goes on behind it."""
        paragraph = self._first({"p"}, APART)
        if not paragraph:
            return
        cut = self.path[self.first_skipped] if self.path[-1].skipped and self.first_skipped > paragraph else None
        self._close(paragraph)
        if cut and cut.tag in FORMATTING:
            self._add(cut.tag, cut.beside, cut.hidden)

    def _add(self, tag: str, beside: bool, hidden: bool) -> None:
        at = self.path[-1]
        node = Element(tag, at, beside, hidden)
        if not at.hidden:
            at.content.append(node)
        if tag not in VOID:
            self._open(node)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.path[-1].tag == "head" and tag not in IN_HEAD:
            self._close(len(self.path) - 1)
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._end_paragraph()
        if tag in ENDS_SIBLING:
            self._close(self._first(*ENDS_SIBLING[tag]))
        self._add(tag, *self._seems(tag, attrs))

    def handle_endtag(self, tag: str) -> None:
        depth = self._last({tag})
        if tag not in INLINE or not self.shown_blocks or self.shown_blocks[-1] < depth:
            self._close(depth)  # a stray end tag doesn't close the block around it

    def handle_data(self, data: str) -> None:
        if self.path[-1].tag == "head" and data.strip():
            self._close(len(self.path) - 1)
        if not self.path[-1].hidden:
            self.path[-1].content.append(data)


def _page_order(root: Element) -> list[Element]:
    """All elements, each before what it holds."""
    found, open_nodes = [], [root]
    while open_nodes:
        node = open_nodes.pop()
        found.append(node)
        open_nodes.extend(x for x in reversed(node.content) if isinstance(x, Element))
    return found


def _leave_out_surroundings(nodes: list[Element]) -> None:
    """Empty what stands beside the article.

    Where one such element has nearly all text of the page, it and those around it hold the article after all.
    """
    part, linked, own = {}, set(), Counter()
    for node in nodes:
        part[node] = node if node.beside or not node.parent else part[node.parent]
        if node.tag == "a" or node.parent in linked:
            linked.add(node)
        else:
            own[part[node]] += sum(len(x.strip()) for x in node.content if isinstance(x, str))
    largest = max(nodes, key=lambda n: own[n])
    if own[largest] > OUTWEIGHS * own[nodes[0]]:
        while largest:
            largest.beside, largest = False, largest.parent
    for node in nodes:
        node.skipped = node.beside or node.hidden or node.parent is not None and node.parent.skipped
        if node.skipped:
            node.content = []


def _measure(nodes: list[Element]) -> None:
    """Work out characters, tags, composite density and the children's density sum of each element."""
    for node in reversed(nodes):
        for x in node.content:
            if isinstance(x, str):
                node.chars += len(x.strip())
            else:
                node.chars += x.chars
                node.tags += x.tags + 1
                node.link_chars += x.link_chars
                node.link_tags += x.link_tags
        if node.tag == "a" and not node.skipped:
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    body = nodes[0]
    linked = body.link_chars / max(1, body.chars)
    for node in nodes:
        plain = max(1, node.chars - node.link_chars)
        per_tag = node.chars / max(1, node.tags)
        base = math.log(node.chars * node.link_chars / plain + linked * node.chars + math.e)
        ratio = node.chars * max(1, node.tags) / (max(1, node.link_chars) * max(1, node.link_tags))
        node.density = per_tag * math.log(max(ratio, 1)) / math.log(base + 1) if node.chars else 0.0
    for node in nodes[1:]:
        node.parent.sum += node.density


def _blocks(node: Element, threshold: float) -> Iterator[str]:
    """Text of each block below ``node`` in page order, without link lists below the threshold."""
    line: list[str] = []
    steps: list[object] = [node]
    while steps:
        x = steps.pop()
        if isinstance(x, str):
            line.append(x)
        elif x is None:
            yield "".join(line)
            line = []
        elif x.tag == "br" or x.skipped and x.tag in INLINE:
            line.append(" ")
        elif x is node or x.density >= threshold or x.link_chars * 2 <= x.chars:
            inline = x.tag in INLINE
            steps += [None] * (not inline)
            steps += reversed(x.content)
            steps += [None] * (not inline)
    yield "".join(line)


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if the page shows no text.

    Where the page marks articles itself, the text is that of the marked article around the
    densest part, and of all others that reach the threshold. Pages may be malformed or
    nested to any depth: tags are closed where browsers close them, and unfinished tags and
    comments at the end are dropped.
    """
    parser = PageTree()
    parser.feed(html or "")
    parser.close()
    _leave_out_surroundings(_page_order(parser.root))
    nodes = _page_order(parser.root)
    _measure(nodes)
    best = max(nodes, key=lambda n: n.sum)  # the outermost of equals
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    marked = [n for n in around if n.tag == "article"][-1:] or [n for n in around if n.tag == "main"][:1]
    best = marked[0] if marked else best
    threshold = min(n.density for n in around[around.index(best):])
    parts, inside = [], set()
    for node in nodes:
        if node.parent in inside:
            inside.add(node)
        elif node is best or best.tag == node.tag == "article" and node.density >= threshold:
            inside.add(node)
            parts.append(node)
    lines = (" ".join(b.split()) for part in parts for b in _blocks(part, threshold))
    return "\n".join(b for b in lines if b)


def page_text(html: Column | str) -> Column:
    """Main text of each page."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return texts(html)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    Null and empty pages, and pages without an article, have an empty text. Malformed and
    deeply nested pages are read as ``main_text`` says. Repeated rows are all returned;
    further columns are not read.
    """
    return (pages.select("page_id", "url", page_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
