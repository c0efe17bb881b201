"""The main text of web pages, block by block.

A page is cut into flat text blocks.  Blocks in regions that the markup
names as menus, notices, comments and the like go first, unless such a
region turns out to hold the article.  A decision tree then judges each
block by its word count and link density and those of the blocks on both
sides; it learns from the small labelled table below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.common import slices, text_or_empty

# A quote opens a value only behind an equals sign.  Nothing is tried twice: the groups never give back.
_TAG = re.compile(r"""<(/?)([a-z][^\s/>]*)((?>[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>""", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is never text of the page; an unclosed script or style runs to the end.
RAW = frozenset(("script", "style"))
SKIPPED = RAW | frozenset("noscript template textarea select button svg iframe object title".split())
# Elements that don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# Elements that the next one of their kind ends, and what encloses a series of them.
ITEMS = frozenset("li dt dd tr td th".split())
SERIES = frozenset("ul ol dl table".split())
MAIN = frozenset(("article", "main"))
# Regions that aren't the article, by element, and by a word in a class, id or role.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog head".split())
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising advertorial aside banner breadcrumb breadcrumbs "
                        "comment comments complementary consent contentinfo cookie cookies disclaimer disqus footer gdpr "
                        "login menu modal nav navbar navigation newsletter notice notices notification paywall popup promo "
                        "promotion recommended related replies reply respond search share sharing sidebar signup social "
                        "sponsor sponsored subscribe subscription toolbar widget".split())
ASIDE_NAMES = frozenset("header site-header".split())
# A name with one of these tells what is inside or missing, as in has-sidebar, comments-open and ad-free.
DESCRIBING = frozenset("has with without no not hide open closed enabled disabled free".split())


class Block(NamedTuple):
    """What the tree sees of a block; link density is the share of its words in links.

    ``place`` is 2 inside the page's article element, 0 beside it, and 1 on a page without one.
    """
    place: int
    words: int
    links: float
    words_before: int
    links_before: float
    words_after: int
    links_after: float


# Blocks of made-up pages, labelled by hand: features in the order of Block, then 1 for article text.
LABELLED = [
    # Inside the article element: headlines, paragraphs of any length, links between them.
    (2, 8, 0.0, 0, 0.0, 70, 0.0, 1), (2, 1, 0.0, 8, 0.0, 1, 0.0, 1), (2, 70, 0.0, 8, 0.0, 55, 0.0, 1),
    (2, 12, 1.0, 60, 0.0, 45, 0.0, 1), (2, 4, 1.0, 3, 1.0, 5, 1.0, 1), (2, 3, 0.0, 2, 1.0, 4, 1.0, 1),
    (2, 33, 0.0, 0, 0.0, 0, 0.0, 1), (2, 5, 0.6, 80, 0.0, 0, 0.0, 1), (2, 2, 1.0, 0, 0.0, 9, 0.0, 1),
    # Also what would be a menu elsewhere: lists of sources, bylines, short items.
    (2, 2, 1.0, 1, 1.0, 3, 1.0, 1), (2, 5, 1.0, 4, 1.0, 6, 0.0, 1), (2, 30, 0.9, 3, 1.0, 25, 1.0, 1),
    (2, 2, 1.0, 60, 0.0, 1, 1.0, 1), (2, 4, 1.0, 35, 0.0, 0, 0.0, 1), (2, 16, 0.8, 9, 0.7, 12, 1.0, 1),
    (2, 4, 0.0, 2, 1.0, 3, 1.0, 1), (2, 3, 0.0, 0, 0.0, 1, 1.0, 1), (2, 4, 0.0, 2, 1.0, 0, 0.0, 1),
    (2, 2, 0.0, 0, 0.0, 2, 0.0, 1), (2, 1, 1.0, 0, 0.0, 1, 1.0, 1), (2, 7, 0.0, 1, 1.0, 0, 0.0, 1),
    # Beside it, nothing counts.
    (0, 60, 0.0, 40, 0.0, 50, 0.0, 0), (0, 12, 0.0, 0, 0.0, 30, 0.0, 0), (0, 2, 1.0, 1, 1.0, 3, 1.0, 0),
    (0, 25, 0.1, 2, 1.0, 0, 0.0, 0), (0, 5, 0.0, 9, 0.0, 7, 0.0, 0), (0, 90, 0.0, 0, 0.0, 70, 0.0, 0),
    (0, 7, 0.0, 50, 0.0, 60, 0.0, 0), (0, 35, 0.2, 20, 0.0, 1, 1.0, 0),
    # Pages without one: paragraphs and headlines.
    (1, 60, 0.0, 8, 0.0, 45, 0.0, 1), (1, 35, 0.1, 50, 0.0, 28, 0.0, 1), (1, 22, 0.0, 70, 0.0, 3, 1.0, 1),
    (1, 90, 0.2, 0, 0.0, 0, 0.0, 1), (1, 41, 0.0, 1, 1.0, 2, 0.0, 1), (1, 24, 0.0, 3, 1.0, 2, 1.0, 1),
    (1, 70, 0.3, 1, 1.0, 9, 1.0, 1), (1, 150, 0.2, 0, 0.0, 1, 1.0, 1), (1, 18, 0.0, 2, 1.0, 2, 1.0, 1),
    (1, 7, 0.0, 2, 1.0, 65, 0.0, 1), (1, 6, 0.0, 1, 1.0, 8, 0.0, 1), (1, 3, 0.0, 1, 1.0, 5, 0.0, 1),
    (1, 5, 0.0, 0, 0.0, 7, 0.0, 1), (1, 8, 0.0, 6, 0.0, 60, 0.0, 1), (1, 6, 0.0, 48, 0.0, 52, 0.0, 1),
    (1, 5, 0.0, 40, 0.0, 0, 0.0, 1), (1, 4, 0.0, 30, 0.0, 2, 1.0, 1), (1, 7, 0.0, 5, 0.0, 0, 0.0, 1),
    (1, 2, 0.0, 6, 0.0, 1, 1.0, 1), (1, 9, 0.4, 30, 0.0, 20, 0.0, 1), (1, 4, 0.0, 0, 0.0, 0, 0.0, 1),
    (1, 3, 0.0, 1, 1.0, 2, 0.0, 1), (1, 2, 0.0, 2, 1.0, 1, 0.0, 1), (1, 1, 0.0, 0, 0.0, 1, 0.0, 1),
    (1, 12, 1.0, 50, 0.0, 40, 0.0, 1), (1, 3, 1.0, 25, 0.0, 60, 0.0, 1), (1, 6, 0.8, 70, 0.0, 30, 0.1, 1),
    # Menus, lists of links, and short texts among them.
    (1, 2, 1.0, 1, 1.0, 3, 1.0, 0), (1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (1, 1, 1.0, 0, 0.0, 6, 0.0, 0),
    (1, 5, 1.0, 4, 1.0, 6, 0.0, 0), (1, 3, 1.0, 2, 1.0, 50, 0.0, 0), (1, 30, 0.9, 3, 1.0, 25, 1.0, 0),
    (1, 2, 1.0, 60, 0.0, 1, 1.0, 0), (1, 4, 1.0, 35, 0.0, 0, 0.0, 0), (1, 16, 0.8, 9, 0.7, 12, 1.0, 0),
    (1, 8, 0.7, 40, 0.0, 7, 0.9, 0), (1, 4, 0.0, 2, 1.0, 3, 1.0, 0), (1, 5, 0.0, 3, 1.0, 2, 1.0, 0),
    (1, 2, 0.0, 1, 1.0, 1, 1.0, 0), (1, 3, 0.0, 0, 0.0, 1, 1.0, 0), (1, 6, 0.0, 0, 0.0, 2, 1.0, 0),
    (1, 4, 0.0, 2, 1.0, 0, 0.0, 0), (1, 7, 0.0, 1, 1.0, 0, 0.0, 0),
]
def learn_tree(rows: list[tuple]) -> tuple | int:
    """Grow a decision tree on rows whose last value is the label.

    A node is (feature, threshold, tree at or below it, tree above it); a
    leaf is the label of its majority.
    """
    labels = [row[-1] for row in rows]
    majority = int(2 * sum(labels) >= len(labels))
    if len(set(labels)) == 1:
        return majority

    def impurity(part: list[tuple]) -> float:
        ones = sum(row[-1] for row in part)
        return ones * (len(part) - ones) / len(part)

    best = None
    for feature in range(len(rows[0]) - 1):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            cut = (low + high) / 2
            below = [row for row in rows if row[feature] <= cut]
            above = [row for row in rows if row[feature] > cut]
            cost = impurity(below) + impurity(above)
            if best is None or cost < best[0]:
                best = cost, feature, cut, below, above
    if best is None:
        return majority
    return best[1], best[2], learn_tree(best[3]), learn_tree(best[4])


def is_article(tree: tuple | int, block: Block) -> bool:
    while not isinstance(tree, int):
        tree = tree[2] if block[tree[0]] <= tree[1] else tree[3]
    return bool(tree)


def _named_aside(attributes: str) -> bool:
    names = " ".join("".join(found) for found in _NAMES.findall(attributes)).lower().replace("_", "-").split()
    return any(name in ASIDE_NAMES or not ASIDE_WORDS.isdisjoint(name.split("-")) and DESCRIBING.isdisjoint(name.split("-"))
               for name in names)


class _Region:
    """A part of the page that its element or a name sets aside."""

    def __init__(self):
        self.words, self.has_article, self.has_headline, self.is_wrapper = 0, False, False, False


class _Text(NamedTuple):
    text: str
    words: int
    links: float
    in_article: bool
    regions: tuple[_Region, ...]


class _Open(NamedTuple):
    tag: str
    regions: tuple[_Region, ...]
    in_article: bool


def _markup(page: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether closing, and attributes of each tag, in one pass from left to right.

    Comments and elements without text come out as tags without a name.
    """
    lowered, last, at = None, page.rfind(">"), page.find("<")
    unclosed = set()
    while 0 <= at < last:
        found = _TAG.match(page, at)
        end, name, closing, attributes = at + 1, None, False, ""
        if found:
            end, name, closing, attributes = found.end(), found[2].lower(), bool(found[1]), found[3]
            if name in SKIPPED and not closing:
                lowered = page.lower() if lowered is None else lowered
                lowered = lowered if len(lowered) == len(page) else page
                close = -1 if name in unclosed else lowered.find(f"</{name}", end)
                if close >= 0:
                    end = page.find(">", close) + 1 or len(page)
                else:
                    unclosed.add(name)
                    end = len(page) if name in RAW else end
                name = ""
        elif page.startswith("<!--", at):
            end, name = page.find("-->", at + 4) + 3, ""
            end = len(page) if end == 2 else end
        elif page[at + 1] in "!?/":
            end, name = page.find(">", at) + 1, ""
        if name is not None:
            yield at, end, name, closing, attributes
        at = page.find("<", end)


def text_blocks(page: str) -> list[_Text]:
    """The page's blocks in order, each with the regions that it lies in."""
    blocks: list[_Text] = []
    stack, open_tags = [_Open("", (), False)], Counter()
    parts: list[str] = []
    linked, in_link, at, articles, own = 0, False, 0, 0, ()

    def end_block() -> None:
        nonlocal linked, own
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            links = min(1.0, linked / words)
            regions = stack[-1].regions + own
            for region in regions:
                region.words += words
            blocks.append(_Text(text, words, links, stack[-1].in_article, regions))
        parts.clear()
        linked, own = 0, ()

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    def close(tag: str) -> None:
        while True:
            last = stack.pop().tag
            open_tags[last] -= 1
            if last == tag:
                return

    for start, end, tag, closing, attributes in _markup(page):
        add(page[at:start])
        at = end
        if tag == "a":
            in_link = not closing
        if not tag or tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = False
        if closing:
            if open_tags[tag]:
                close(tag)
            continue
        if tag in VOID:
            continue
        if tag == "body":
            stack, open_tags = stack[:1], Counter()
        elif tag in ITEMS and open_tags[tag]:
            enclosing = next(n for n in range(len(stack) - 1, -1, -1) if stack[n].tag == tag or stack[n].tag in SERIES)
            if stack[enclosing].tag == tag:
                close(tag)
        _, regions, in_article = stack[-1]
        named = tag not in ("html", "body") and _named_aside(attributes)
        if named or tag in ASIDE_TAGS or tag == "header" and not in_article:
            new = (_Region(),)
            if tag == "p":
                own = new  # often unclosed, so it lasts until the next block
                continue
            regions += new
        elif tag in MAIN:
            articles += 1
            if articles == 1:
                for region in regions:
                    region.has_article = True
            in_article = in_article or all(region.has_article for region in regions)
        elif tag == "h1":
            for region in regions:
                region.has_headline = True
        if tag != "p":
            stack.append(_Open(tag, regions, in_article))
            open_tags[tag] += 1
    add(page[at:])
    end_block()
    return blocks


def article_blocks(blocks: list[_Text], tree: tuple | int) -> list[str]:
    """The texts of those blocks that belong to the article."""
    total = sum(block.words for block in blocks)
    opening = next((block for block in blocks if block.words >= 10 and block.links < 0.5
                    and all(2 * region.words > total for region in block.regions)), None)
    for region in opening.regions if opening else ():
        region.is_wrapper = region.has_headline
    # A region with the first article, or with headline, opening and most of the page, only has a misleading name.
    left = [block for block in blocks if all(region.has_article or region.is_wrapper for region in block.regions)]
    inside = sum(block.words for block in left if block.in_article)
    elements = 4 * inside >= sum(block.words for block in left)
    sides = [(0, 0.0), *((block.words, block.links) for block in left), (0, 0.0)]
    return [block.text for n, block in enumerate(left) if is_article(tree, Block(
        2 * block.in_article if elements and inside else 1, block.words, block.links, *sides[n], *sides[n + 2]))]


def main_text(page: str, tree: tuple | int) -> str:
    """The article of ``page``: its blocks joined by line feeds."""
    return "\n".join(article_blocks(text_blocks(page), tree))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """``page_id, url, text``: the main text of every page, one row per input row.

    A null or empty page, or one without an article, has an empty text.
    White space inside a block becomes one space.  Other columns are ignored.
    """
    tree = learn_tree(LABELLED)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [main_text(page, tree) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        text_or_empty(html_column).alias("html")).mapInArrow(
                            extract, "page_id long, url string, text string")
