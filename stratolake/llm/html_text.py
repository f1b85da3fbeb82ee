"""Main text of web pages: flat text blocks, classified by a small decision tree.

Markup is flattened into a list of text blocks.  Each block is described by
its word count and link density, those of its neighbours, and whether it lies
inside page furniture (menus, footers, adverts, comments and the like) or
inside an article.  A decision tree trained on the labelled blocks below tells
text from furniture; the blocks it keeps are joined in page order.

Defined results: null and empty pages, and pages without text blocks, give an
empty text; unclosed and cut-off markup is read as far as it goes; repeated
rows give equal texts.
"""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.textbytes import text_slices
from stratolake.sources import tables

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote counts only right after an equals sign; one that is never closed takes the rest of the page.
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?|[^>=])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_BLANKS = re.compile(r"[\x20\x09-\x0D]+")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|menu|nav\w*|sidebar|breadcrumbs?|footer|masthead|site-?header"
    r"|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|disqus|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
FURNITURE_TAGS = set("nav footer aside form button dialog menu head".split())

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "furniture", "article")
#: Made-up blocks: the features above, then 1 for text and 0 for furniture.
LABELLED_BLOCKS = (
    (40, 0.0, 35, 0.0, 60, 0.0, 0, 1, 1),
    (1, 0.0, 40, 0.0, 55, 0.0, 0, 1, 1),
    (6, 0.0, 0, 0.0, 45, 0.0, 0, 1, 1),
    (3, 0.0, 8, 1.0, 2, 0.0, 0, 1, 1),
    (90, 0.1, 12, 0.0, 2, 0.0, 0, 1, 1),
    (25, 0.2, 60, 0.0, 30, 0.1, 0, 1, 1),
    (2, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1),
    (300, 0.0, 250, 0.0, 400, 0.0, 0, 1, 1),
    (150, 0.0, 500, 0.0, 1, 0.0, 0, 1, 1),
    (1, 0.0, 300, 0.0, 350, 0.0, 0, 1, 1),
    (10, 0.0, 15, 0.0, 1, 1.0, 0, 1, 1),
    (20, 0.0, 1, 1.0, 12, 0.0, 0, 1, 1),
    (3, 0.0, 150, 0.0, 9, 0.0, 0, 1, 1),
    (11, 0.0, 3, 0.0, 7, 0.0, 0, 1, 1),
    (25, 0.0, 40, 0.0, 0, 0.0, 0, 1, 1),
    (2, 0.0, 40, 0.0, 0, 0.0, 0, 1, 1),
    (3, 0.0, 40, 0.0, 5, 1.0, 0, 1, 1),
    (1, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    (60, 0.0, 20, 0.0, 0, 0.0, 0, 0, 1),
    (5, 1.0, 0, 0.0, 45, 0.0, 0, 1, 1),
    (8, 1.0, 12, 0.0, 60, 0.1, 0, 1, 1),
    (3, 1.0, 40, 0.0, 25, 0.0, 0, 1, 1),
    (4, 1.0, 30, 0.0, 5, 1.0, 0, 1, 0),
    (3, 1.0, 4, 1.0, 6, 1.0, 0, 1, 0),
    (6, 1.0, 5, 1.0, 0, 0.0, 0, 1, 0),
    (6, 1.0, 4, 1.0, 23, 0.0, 0, 1, 1),
    (3, 1.0, 18, 0.0, 3, 1.0, 0, 1, 0),
    (4, 1.0, 25, 0.0, 0, 0.0, 0, 1, 0),
    (5, 1.0, 3, 1.0, 0, 0.0, 0, 0, 0),
    (5, 1.0, 0, 0.0, 0, 0.0, 0, 0, 0),
    (4, 1.0, 0, 0.0, 6, 1.0, 0, 0, 0),
    (9, 1.0, 20, 0.0, 30, 0.0, 0, 0, 0),
    (6, 1.0, 30, 0.0, 5, 1.0, 0, 0, 0),
    (7, 1.0, 2, 0.0, 50, 0.0, 0, 0, 0),
    (7, 0.9, 70, 0.0, 9, 1.0, 0, 1, 0),
    (55, 0.0, 40, 0.0, 38, 0.0, 0, 0, 1),
    (30, 0.1, 12, 0.0, 44, 0.0, 0, 0, 1),
    (18, 0.0, 60, 0.0, 50, 0.1, 0, 0, 1),
    (8, 0.0, 35, 0.0, 42, 0.0, 0, 0, 1),
    (5, 0.0, 2, 1.0, 48, 0.0, 0, 0, 1),
    (16, 0.0, 3, 0.0, 4, 0.0, 0, 0, 1),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0),
    (2, 0.0, 1, 0.0, 3, 1.0, 0, 0, 0),
    (4, 0.0, 5, 0.5, 0, 0.0, 0, 0, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 0, 0),
    (12, 0.8, 4, 1.0, 6, 1.0, 0, 0, 0),
    (40, 0.9, 30, 0.0, 35, 0.0, 0, 0, 0),
    (9, 0.0, 1, 1.0, 30, 0.0, 1, 0, 0),
    (60, 0.0, 50, 0.0, 45, 0.0, 1, 0, 0),
    (35, 0.0, 60, 0.0, 20, 0.0, 1, 1, 0),
    (5, 0.0, 70, 0.0, 0, 0.0, 1, 1, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0),
    (14, 0.0, 80, 0.0, 0, 0.0, 1, 0, 0),
    (300, 0.0, 250, 0.0, 400, 0.0, 1, 0, 0),
    (150, 0.0, 500, 0.0, 1, 0.0, 1, 1, 0),
    (1, 0.0, 300, 0.0, 350, 0.0, 1, 1, 0),
    (10, 0.0, 15, 0.0, 1, 1.0, 1, 0, 0),
    (20, 0.0, 1, 1.0, 12, 0.0, 1, 0, 0),
    (3, 0.0, 150, 0.0, 9, 0.0, 1, 0, 0),
    (11, 0.0, 3, 0.0, 7, 0.0, 1, 1, 0),
)


def train_tree(rows: list[tuple], least_gain: float = 1e-9) -> tuple:
    """A decision tree over the labelled rows: nested (feature, limit, at most, above), or a leaf's 0 or 1."""

    def impurity(some: list[tuple]) -> float:
        share = sum(r[-1] for r in some) / len(some)
        return len(some) * share * (1 - share)

    best = (least_gain, None)
    for feature in range(len(rows[0]) - 1):
        values = sorted({r[feature] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [r for r in rows if r[feature] <= limit], [r for r in rows if r[feature] > limit]
            gain = impurity(rows) - impurity(sides[0]) - impurity(sides[1])
            if gain > best[0]:
                best = (gain, (feature, limit, *sides))
    if best[1] is None:
        return int(2 * sum(r[-1] for r in rows) >= len(rows))
    feature, limit, below, above = best[1]
    return feature, limit, train_tree(below), train_tree(above)


@functools.cache
def _tree() -> tuple:
    return train_tree(list(LABELLED_BLOCKS))


def is_text(features: tuple) -> bool:
    node = _tree()
    while isinstance(node, tuple):
        feature, limit, below, above = node
        node = below if features[feature] <= limit else above
    return bool(node)


def text_blocks(page: str) -> list[tuple[str, int, float, int, int]]:
    """The page's text blocks: (text, words, link density, in furniture, in an article)."""
    blocks, pieces, linked = [], [], []
    open_tags: list[tuple[str, bool, bool]] = []
    furniture = article = link = 0

    def close_block() -> None:
        text = _BLANKS.sub(" ", html.unescape("".join(pieces))).strip(" ")
        if text:
            words = text.count(" ") + 1
            inside = len(_BLANKS.sub(" ", html.unescape(" ".join(linked))).split()) if linked else 0
            blocks.append((text, words, min(1.0, inside / words), int(furniture > 0), int(article > 0)))
        pieces.clear()
        linked.clear()

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            pieces.append(page[at : found.start()])
            if link:
                linked.append(pieces[-1])
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "a":
            link = 0 if found[2] else 1
        elif tag == "br":
            pieces.append(" ")
        if tag in INLINE:
            continue
        close_block()
        if tag in VOID:
            continue
        if found[2]:
            # Close up to the matching tag; a stray end tag closes nothing.
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == tag:
                    for _, was_furniture, was_article in open_tags[depth:]:
                        furniture -= was_furniture
                        article -= was_article
                    del open_tags[depth:]
                    break
        elif tag not in ("p", "li"):
            names = " ".join(x for m in _NAMES.findall(found[4]) for x in m if x) if found[4] else ""
            is_article = tag in ("article", "main")
            # A header or footer belongs to the page unless it stands inside an article.
            is_furniture = tag in FURNITURE_TAGS or (tag == "header" and not article) or bool(names and _FURNITURE.search(names))
            is_furniture = is_furniture and tag not in ("html", "body") and not is_article
            open_tags.append((tag, is_furniture, is_article))
            furniture += is_furniture
            article += is_article
    pieces.append(page[at:])
    close_block()
    return blocks


def main_text(page: str | None) -> str:
    """The blocks that the tree takes for text, one per line."""
    blocks = text_blocks(page or "")
    around = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    return "\n".join(
        text
        for i, (text, words, links, furniture, article) in enumerate(blocks)
        if is_text((words, links, *around[i], *around[i + 2], furniture, article))
    )


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, _, _ in text_slices(batch.column("html"), 1 << 20):
                part = batch.slice(start, stop - start)
                texts = pa.array([main_text(p) for p in part.column("html").to_pylist()], pa.string())
                yield pa.record_batch([part.column("page_id").cast(pa.int64()), part.column("url").cast(pa.string()), texts], schema=schema)

    return pages.select("page_id", "url", "html").mapInArrow(convert, "page_id BIGINT, url STRING, text STRING")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract(tables.read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
