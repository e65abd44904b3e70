"""The main text of web pages, from flat text blocks and a small decision tree.

A page is cut into blocks at its block-level tags. Each block is described by its number
of words and its link density, those of its neighbours, and where it stands: in an article,
in a part marked as a menu, notice or the like, or as a heading. A decision tree, grown
from a small table of labelled blocks, tells which blocks belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.texts import text_udf

FEATURES = (
    "words links words_before links_before words_after links_after marked article heading"
).split()

#: Labelled blocks: the features in their order (links: share of words in links), then 1 for
#: article text and 0 for the rest.
LABELLED_BLOCKS = """
 6 1.00   0 0.00   5 1.00  1 0 0  0
 1 1.00   1 1.00   1 1.00  1 0 0  0
 2 1.00   1 1.00   9 0.00  1 0 0  0
 9 0.00   2 1.00  12 0.00  1 0 0  0
30 0.00   2 1.00   8 0.00  1 0 0  0
70 0.02  40 0.00  60 0.00  1 0 0  0
 8 0.00   6 0.00   0 0.00  1 0 0  0
11 0.00   9 0.00   0 0.00  1 0 0  0
14 0.20  60 0.00   0 0.00  1 0 0  0
 6 0.00   3 1.00  50 0.00  1 0 1  0
 5 0.00   1 1.00  90 0.00  1 0 0  0
45 0.00  50 0.00   9 0.00  1 1 0  0
 3 0.00   9 0.00   4 0.00  1 1 1  0
20 0.10  35 0.00  30 0.00  1 1 0  0
60 0.00  55 0.00  70 0.00  1 1 0  0
12 0.00   9 0.00  60 0.00  0 1 1  1
 4 0.00   0 0.00  80 0.00  0 1 1  1
 3 0.00   1 1.00   2 0.00  0 1 1  1
60 0.00  12 0.00  45 0.05  0 1 0  1
 2 0.00  40 0.00  55 0.00  0 1 0  1
 1 0.00   2 0.00   1 0.00  0 1 0  1
90 0.10  60 0.00  10 0.00  0 1 0  1
 7 0.30  50 0.00  60 0.00  0 1 0  1
12 0.00  30 0.00   9 0.00  0 1 0  1
25 0.00   8 0.00   3 1.00  0 1 0  1
33 0.00  20 0.00   0 0.00  0 1 0  1
15 0.20   5 1.00  18 0.00  0 1 0  1
 8 0.00  70 0.00   6 0.00  0 1 0  1
50 0.00  33 0.00   2 1.00  0 1 0  1
10 0.00  40 0.00   6 0.50  0 1 0  1
 6 0.00  30 0.00  12 0.30  0 1 0  1
 1 0.00   1 0.00   1 1.00  0 1 0  1
 3 0.00  15 0.00   4 0.80  0 1 0  1
 2 0.00   0 0.00   9 0.40  0 1 1  1
 1 0.00   0 0.00   0 0.00  1 0 0  0
 5 1.00  70 0.00   3 1.00  0 1 0  1
 1 1.00   1 1.00   0 0.00  0 1 0  1
 1 1.00  60 0.00   1 1.00  0 1 0  1
 2 1.00   1 1.00   2 1.00  0 1 0  1
 3 1.00   5 1.00   0 0.00  0 1 0  1
10 0.90  40 0.00   8 0.90  0 1 0  1
 4 1.00  30 0.00  25 0.00  0 0 0  1
12 0.80  50 0.00  60 0.00  0 0 0  1
 5 1.00   9 0.00   7 0.00  0 0 0  1
 2 1.00   3 0.00  90 0.00  0 0 0  1
20 0.90  14 0.00   4 0.00  0 0 0  1
 3 1.00  80 0.10   2 0.00  0 0 0  1
 1 1.00   2 0.00   3 0.00  0 0 0  1
 3 1.00   2 1.00  40 0.00  0 0 0  0
 3 1.00   1 1.00   3 0.00  0 0 0  0
 8 0.70  30 0.80  12 0.00  0 0 0  0
 1 1.00   4 1.00  90 0.00  0 0 0  0
30 0.90   9 0.80   2 0.00  0 0 0  0
 2 1.00  60 0.90   5 0.10  0 0 0  0
 2 1.00  30 0.00   1 1.00  0 0 0  0
 4 1.00   3 0.00   9 1.00  0 0 0  0
15 0.90  90 0.00  20 0.80  0 0 0  0
 1 1.00   5 0.00  40 0.90  0 0 0  0
 3 1.00  14 0.10   2 0.70  0 0 0  0
 1 1.00   1 1.00   1 1.00  0 0 0  0
 2 1.00   1 1.00   2 1.00  0 0 0  0
25 0.70  20 0.80  30 0.75  0 0 0  0
35 0.60   6 1.00   9 1.00  0 0 0  0
 1 1.00   0 0.00   1 1.00  0 0 0  0
 3 1.00   0 0.00   0 0.00  0 0 0  0
 2 1.00   0 0.00  50 0.00  0 0 0  0
 6 1.00   0 0.00   3 0.00  0 0 0  0
 1 0.00   0 0.00   0 0.00  0 0 0  1
 4 0.00   6 0.00   5 0.00  0 0 0  1
 3 0.00  12 0.00   8 0.10  0 0 0  1
 5 0.00   0 0.00  40 0.00  0 0 0  1
 8 0.00  60 0.00   0 0.00  0 0 0  1
 9 0.00   1 1.00   6 0.00  0 0 0  1
 2 0.00   3 1.00  30 0.00  0 0 0  1
65 0.00   8 0.00  50 0.00  0 0 0  1
40 0.05  65 0.00  70 0.00  0 0 0  1
28 0.00  12 0.00   6 0.00  0 0 0  1
70 0.00   9 1.00   3 0.00  0 0 0  1
 4 0.00  40 0.90   0 0.00  0 0 0  1
 8 0.00   1 1.00  70 0.00  0 0 1  1
 2 0.00   0 0.00   6 0.00  0 0 1  1
 5 0.00  60 0.00  90 0.00  0 0 1  1
 1 0.00   2 1.00   3 0.00  0 0 1  1
 8 0.00  60 0.00   3 1.00  0 0 0  1
 3 0.00  15 0.00   1 1.00  0 0 0  1
14 0.10  30 0.00   1 1.00  0 0 0  1
 2 0.00   4 0.00  20 0.80  0 0 0  1
60 0.00   3 0.00   2 1.00  0 0 0  1
 5 0.00  90 0.10   6 0.90  0 0 0  1
 3 0.00  50 0.00   2 1.00  0 0 1  0
 4 0.00   1 1.00   2 1.00  0 0 1  0
 1 0.00   8 0.00   5 1.00  0 0 1  0
 6 0.00   0 0.00   1 1.00  0 0 1  0
 2 0.00  90 0.00   9 0.80  0 0 1  0
 9 0.00  20 0.00   3 0.90  0 0 1  0
 4 0.00   0 0.00   1 1.00  0 0 0  0
 5 0.00   2 1.00   3 1.00  0 0 0  0
 8 0.00   1 1.00   2 0.90  0 0 0  0
 1 0.00  30 0.90   4 1.00  0 0 0  0
 9 0.00   0 0.00  20 0.80  0 0 0  0
 3 0.00   6 0.80  50 0.70  0 0 0  0
16 0.00   0 0.00   3 1.00  0 0 0  1
25 0.00   3 1.00   1 1.00  0 0 0  1
80 0.00   3 1.00   4 0.80  0 0 0  1
30 0.00  20 0.90  40 0.70  0 0 0  1
14 0.00   1 1.00   9 1.00  0 0 0  1
 7 0.00   5 0.00   8 1.00  0 0 0  1
 6 0.00   9 0.00   2 0.90  0 0 0  1
10 0.00   3 0.10   4 1.00  0 0 0  1
 2 0.00   2 0.00   1 1.00  0 0 0  1
11 0.00  70 0.00  30 1.00  0 0 0  1
 1 0.00  25 0.00  12 1.00  0 0 0  1
 4 0.00  45 0.10   3 0.80  0 0 0  1
 5 0.00  70 1.00   3 1.00  0 0 0  0
 2 0.00   2 1.00   1 1.00  0 0 0  0
11 0.00   5 1.00   8 1.00  0 0 0  0
 7 0.00  90 0.80   2 0.90  0 0 0  0
 1 0.00   3 1.00  60 1.00  0 0 0  0
10 0.00  12 0.90   5 0.70  0 0 0  0
"""

#: Words of class, id and role attributes, and tags, that mark what stands around an article.
MARKS = set(
    """ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer disqus
    footer form gdpr header login masthead menu menubar modal nav navbar navigation newsletter
    notice notification pagination popup promo promotion related replies reply search share
    sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split()
)
MARKED_TAGS = {"nav", "footer", "aside", "form", "header", "dialog", "menu"}
#: Parts of names that tell of a state of the page, such as "has-sidebar" or "search-enabled".
STATES = set("has with no without is enabled disabled active inactive on off".split())
#: Tags whose text is not shown or not read. But for the head, they stand within a line.
SILENT = set(
    "head title script style noscript template svg iframe object select textarea button".split()
)
#: A page may leave out the tags that end the head and begin the body.
HEAD_TAGS = set("head title base link meta script style noscript template".split())
INLINE = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr br input""".split()
)
#: Formulas are part of the sentence that they stand in.
INLINE |= set(
    """math annotation annotation-xml maction maligngroup malignmark menclose merror mfenced
    mfrac mglyph mi mlabeledtr mlongdiv mmultiscripts mn mo mover mpadded mphantom mprescripts
    mroot mrow ms mscarries mscarry msgroup msline mspace msqrt msrow mstack mstyle msub msubsup
    msup mtable mtd mtext mtr munder munderover none semantics""".split()
)
#: A tag that the page's end cuts off; it is no text.
UNFINISHED = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


@dataclass
class Block:
    text: str
    words: int
    links: float
    marked: bool
    article: bool
    heading: bool


class _Blocks(HTMLParser):
    """Collects a page's text blocks. An element left open ends with the one around it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Open elements: tag, marked, in an article, silent.
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.parts: list[str] = []
        self.linked = 0
        #: How many elements were open where the current link began; 0 outside links.
        self.link_at = 0
        self.heading = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            _, marked, article, _ = self.open[-1]
            share = min(1.0, self.linked / words)
            self.blocks.append(Block(text, words, share, marked, article, self.heading))
        self.parts, self.linked, self.heading = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self.leave("head")
        if tag == "a":
            self.link_at = len(self.open) if dict(attrs).get("href") is not None else 0
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID or tag in INLINE:
            return
        _, marked, article, silent = self.open[-1]
        if tag in SILENT:
            self.open.append((tag, marked, article, True))
            return
        self.end_block()
        if tag in ("p", "li") or tag in HEADINGS:
            if self.open[-1][0] == tag:
                self.close_from(len(self.open) - 1)
        if tag in ("html", "body"):
            self.close_from(1)
            return
        _, marked, article, silent = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split()
        # Compound names on an article tell of what is around or in it.
        whole = tag in ("article", "main")
        parts = [{name} if whole else set(re.split(r"[^a-z]+", name)) for name in names]
        hinted = any(name & MARKS and not name & STATES for name in parts)
        if whole:
            marked, article = hinted or (marked and article), True
        elif hinted or (tag in MARKED_TAGS and not (tag == "header" and article)):
            marked = True
        self.open.append((tag, marked, article, silent))
        self.heading = tag in HEADINGS

    def finish(self) -> None:
        """Take what an unfinished tag or reference at the page's end has held back."""
        super().close()
        self.end_block()

    def close_from(self, i: int) -> None:
        """End the open elements from the i-th on, and a link that began inside them."""
        del self.open[i:]
        if i < self.link_at:
            self.link_at = 0

    def leave(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                return

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link_at = 0
        if tag not in INLINE and tag not in VOID:
            if tag not in SILENT:
                self.end_block()
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.link_at:
                self.linked += len(data.split())


def text_blocks(html: str | None) -> list[Block]:
    parser = _Blocks()
    parser.feed(UNFINISHED.sub("", html or ""))
    parser.finish()
    return parser.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """FEATURES of each block; a missing neighbour has no words and no links."""
    own = np.array([(b.words, b.links) for b in blocks], dtype=float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    place = np.array([(b.marked, b.article, b.heading) for b in blocks], dtype=float)
    return np.hstack(
        [own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], place.reshape(-1, 3)]
    )


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 9):
    """A decision tree by Gini impurity: a label, or (feature, cut, tree below, tree above)."""
    share = y.mean()
    if depth == 0 or share in (0.0, 1.0):
        return int(share >= 0.5)
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= cut
            p, q = y[low].mean(), y[~low].mean()
            impurity = low.sum() * p * (1 - p) + (~low).sum() * q * (1 - q)
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, f, cut
    if best is None:
        return int(share >= 0.5)
    _, f, cut = best
    low = x[:, f] <= cut
    return f, cut, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def default_tree():
    table = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def classify(tree, features: np.ndarray) -> np.ndarray:
    """The tree's label, 0 or 1, for each row."""
    if isinstance(tree, int):
        return np.full(len(features), tree)
    f, cut, below, above = tree
    low = features[:, f] <= cut
    out = np.empty(len(features), dtype=int)
    out[low], out[~low] = classify(below, features[low]), classify(above, features[~low])
    return out


def main_text(html: str | None, tree=None) -> str:
    """The article's blocks in page order, parted by an empty line; empty if there are none."""
    blocks = text_blocks(html)
    chosen = classify(tree or default_tree(), block_features(blocks))
    return "\n\n".join(b.text for b, keep in zip(blocks, chosen, strict=True) if keep)


def extract_main_text():
    """A column function: the main text of an HTML page; empty for null."""

    @text_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(page) for page in pages], dtype=object)

    return extract


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extract_main_text()("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
