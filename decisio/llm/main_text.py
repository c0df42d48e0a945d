"""Main text of web pages by tag-path ratios.

Every block of text hangs at the end of a path of tags from the root. Over the
blocks of one path, articles have much text and much punctuation per block,
while menus, notices and footers have little of either. The two ratios are
fused, smoothed over neighbouring paths, and a threshold selects the strong
paths. The content node is the marked article that holds most of their text or,
without one, the element around their blocks. It counts with all it holds, short
list items, table cells and captions too, and nothing outside it does.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from decisio.llm.common import read_table, text_of

# Elements that never hold text of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a block of text; they neither end it nor belong to its path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split())
# Elements whose content is never part of an article.
SKIPPED = frozenset(
    "aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title".split())
# Elements that a head can hold; any other ends it, even without an end tag.
HEAD_PARTS = frozenset("base head link meta noscript script style template title".split())
# Class names, ids and roles that mark a part of a page as something other than its article.
SIDE_WORD = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comment(s|er|ers|form|list)?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?")
# They may be joined with each other and with these, as in site-footer or comment-list; no-sidebar or comments-open say
# something about the article itself.
FILLERS = frozenset(
    "area article articles author bar block body bottom box button buttons card container count entry form gdpr group holder inner "
    "item items left link links list main outer panel post posts right row section signup site slot text top user users wrap "
    "wrapper".split())
HEADINGS = re.compile("(article|entry|post|section)[_-]header")
# Elements that hold the article whatever their class says.
NEVER_SIDE = frozenset({"html", "body", "main", "article"})
# A paragraph ends where one of these begins, even without an end tag.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
    "ol p pre section table ul".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = frozenset("ul ol dl table".split())
PUNCTUATION = frozenset(".,;:!?…。，；：！？、")
SHARE_OF_BEST = 0.1  # paths with at least this share of the best ratio are strong
MARKED_SHARE = 0.1  # of the text of strong paths that a marked article must hold to be the content node
# Elements that hold one block each; what belongs together is what stands around them.
SINGLE = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split())


def marks_side(names: str) -> bool:
    """Whether one of the names, taken whole, stands for a side part."""
    for name in names.lower().split():
        words = [word for word in re.split("[_-]", name) if word not in FILLERS]
        if words and not HEADINGS.fullmatch(name) and all(map(SIDE_WORD.fullmatch, words)):
            return True
    return False


class Element(NamedTuple):
    tag: str
    skipped: bool  # whether its content is left out
    number: int  # in page order
    path: int  # the number of its tag path
    article: int  # the outermost article around it, itself included; 0 without one
    main: int


class Block(NamedTuple):
    inside: Element
    text: str


class Blocks(HTMLParser):
    """The blocks of text of a page in order, each with the element that holds it; parts that can't be the article are left out.

    Work and memory follow the length of the page, however deep its elements nest.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, 0, 0, 0, 0)]
        self.open_tags: dict[str, int] = defaultdict(int)
        self.parent, self.last = [0], [0]  # of each element the one around it, and the last one inside it
        self.paths: dict[tuple[int, str], int] = {}
        self.path_parent = [0]
        self.text: list[str] = []
        self.found: list[Block] = []

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.found.append(Block(self.open[-1], text))
        self.text = []

    def pop(self, tag: str, stops: frozenset = frozenset()) -> None:
        """Close the innermost open ``tag`` and all that is open inside it, unless an element of ``stops`` lies between."""
        if not self.open_tags[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                for element in self.open[at:]:
                    self.last[element.number] = len(self.parent) - 1
                    self.open_tags[element.tag] -= 1
                del self.open[at:]
                return
            if self.open[at].tag in stops:
                return

    def end_head(self) -> None:
        """Close a head that something outside a head follows."""
        if self.open[-1].tag == "head":
            self.end_block()
            self.pop("head")

    def close(self) -> None:
        super().close()
        self.end_block()
        for element in self.open:
            self.last[element.number] = len(self.parent) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.pop("head")
        elif tag not in HEAD_PARTS:
            self.end_head()
        if tag == "br":
            self.text.append(" ")
        names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
        side = tag in SKIPPED or bool(names) and tag not in NEVER_SIDE and marks_side(names)
        if tag in VOID and tag != "hr" or tag in INLINE and not side:
            return
        self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.pop("p", frozenset({"table", "button"}))
        for sibling in SIBLINGS.get(tag, ()):
            self.pop(sibling, CONTAINERS)
        if tag not in VOID:
            above, number = self.open[-1], len(self.parent)
            if tag == "header":  # of the page, unless it opens an article
                side = not (above.article or above.main)
            path = self.paths.setdefault((above.path, f"{tag}.{names}"), len(self.path_parent))
            if path == len(self.path_parent):
                self.path_parent.append(above.path)
            self.parent.append(above.number)
            self.last.append(number)
            self.open_tags[tag] += 1
            self.open.append(Element(tag, above.skipped or side, number, path, above.article or number * (tag == "article"),
                                     above.main or number * (tag == "main")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self.end_block()
            self.pop(tag)

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not self.open[-1].skipped:
            self.text.append(data)


def path_ratios(page: Blocks) -> dict[int, float]:
    """Text and punctuation per block of each path, fused, then smoothed over the paths with the same parent."""
    count, letters, marks = defaultdict(int), defaultdict(int), defaultdict(int)
    for inside, text in page.found:
        punctuation = sum(map(text.count, PUNCTUATION))
        for key in (inside.path, (page.path_parent[inside.path],)):
            count[key] += 1
            letters[key] += len(text)
            marks[key] += punctuation
    fused = {key: letters[key] / count[key] * math.sqrt(1 + marks[key] / count[key]) for key in count}
    return {inside.path: max(fused[inside.path], fused[(page.path_parent[inside.path],)]) for inside, _ in page.found}


def content_node(page: Blocks, strong: list[Block]) -> int:
    """The number of the element that holds the article, given the blocks of strong paths."""
    for kind in ("article", "main"):
        held = defaultdict(int)
        for inside, text in strong:
            held[getattr(inside, kind)] += len(text)
        total = sum(held.values())
        held.pop(0, None)
        if held and max(held.values()) >= MARKED_SHARE * total:
            return max(held, key=held.get)
    around = [page.parent[inside.number] if inside.tag in SINGLE else inside.number for inside, _ in strong]
    node = min(around)
    while page.last[node] < max(around):
        node = page.parent[node]
    return node


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, two line ends between them; empty if there is none."""
    page = Blocks()
    page.feed(html)
    page.close()
    if not page.found:
        return ""
    ratios = path_ratios(page)
    least = SHARE_OF_BEST * max(ratios.values())
    node = content_node(page, [block for block in page.found if ratios[block.inside.path] >= least])
    return "\n\n".join(text for inside, text in page.found if node <= inside.number <= page.last[node])


def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    The whole html is read; NULL counts as empty and gives an empty text.
    Character references are decoded and white space within a block becomes one
    space. ``n_chars`` counts code points.
    """
    return pages.select("page_id", "url", text_of("html").alias("html")).mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    return extract_main_text(read_table(spark, root, "pages"))
