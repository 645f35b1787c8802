"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of words and tags.  Tags score below zero.  A word scores by the
elements that it stands in: how much more often their names and classes hold article
text than anything else, learned from pages that mark their article themselves.
One linear scan finds the contiguous stretch with the highest sum; words in it that
score below zero (an advert between two paragraphs) are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.corpus import chosen, read_table

#: Pages that the weights are learned from, at most about so many.
TRAINING_PAGES = 20_000
TAG_SCORE = -0.1
STRONGEST = 4.0

PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?!svg[^>]*/>)(script|style|title|textarea|template|noscript|iframe|svg|select|button)(?=[\s/>])[^>]*+>"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:"[^"]*+"|'[^']*+'|[^>"'])*+)>"""
    r"|<[!?/][^>]*+>"
    r"|(?P<text>[^<]++|<)", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strong sub sup "
             "time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that say nothing about what they hold; their classes may.
PLAIN = INLINE | VOID | set("html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
                            "caption blockquote pre figure figcaption center section details summary".split())
#: Names that usually hold an article, and names that usually hold something else.
ARTICLE = set("article main content post entry story article-body post-content entry-content".split())
OTHER = set("head nav menu navigation navbar breadcrumb breadcrumbs header masthead footer aside sidebar widget ad "
            "ads advert advertisement sponsored promo banner cookie cookies consent notice alert popup modal form "
            "search login newsletter subscribe comment comments disqus reply replies related recommended share "
            "sharing social complementary contentinfo".split())
#: Words of evidence that the two lists above count for.
PRIOR_WORDS = 1000


def stretches(html: str) -> Iterator[tuple[str, tuple[str, ...], bool]]:
    """Text pieces and tags of a page in order: (text, names that enclose it, whether a block ends here).

    Tags have no text.  An element that is never closed ends with the one around it.
    """
    open_elements: list[tuple[str, tuple[str, ...]]] = []
    around: tuple[str, ...] = ()
    for piece in PIECE.finditer(html):
        if text := piece["text"]:
            yield text, around, False
            continue
        if not (name := piece["name"]):
            yield "", around, False
            continue
        name = name.lower()
        if piece["end"]:
            for at in range(len(open_elements) - 1, -1, -1):
                if open_elements[at][0] == name:
                    around = open_elements[at][1]
                    del open_elements[at:]
                    break
        elif name not in VOID:
            found = NAMES.findall(piece["attributes"]) if "=" in piece["attributes"] else ()
            own = tuple(word.lower() for value in found for word in "".join(value).split())
            if name not in PLAIN:
                own = (name, *own)
            if own or name not in INLINE and name != "p" and name != "li":
                open_elements.append((name, around))
                around += own
        yield "", around, name not in INLINE


def name_words(html: str) -> Counter:
    """Words inside (True) and outside (False) the article of a page by enclosing name."""
    counts: Counter = Counter()
    for text, around, _ in stretches(html):
        if n := len(text.split()):
            inside = "article" in around or "main" in around
            counts.update({(name, inside): n for name in around})
    return counts


def learn_weights(pages: DataFrame, most: int = TRAINING_PAGES) -> dict[str, float]:
    """Log odds that a word enclosed by a name belongs to the article.

    Learned from about ``most`` pages with one ``article`` or ``main`` element, chosen by a hash.
    """
    marked = pages.where(F.regexp_count("html", F.lit(r"(?i)<(article|main)\b")) == 1)
    share = most / max(1, pages.count())
    if share < 1:
        marked = marked.where(chosen("page_id", share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for html in batch.column("html"):
                total.update(name_words(html.as_py()))
        keys = list(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.bool_()),
             pa.array([total[k] for k in keys], pa.int64())], ["name", "inside", "n"])

    counts = Counter({(name, True): PRIOR_WORDS for name in ARTICLE} | {(name, False): PRIOR_WORDS for name in OTHER})
    for row in (marked.select("html").mapInArrow(count, "name string, inside boolean, n long")
                .groupBy("name", "inside").agg(F.sum("n").alias("n")).toLocalIterator()):
        counts[row.name, row.inside] += row.n
    odds = {name: log((counts[name, True] + 1) / (counts[name, False] + 1)) for name, _ in counts}
    return {name: max(-STRONGEST, min(STRONGEST, weight)) for name, weight in odds.items()}


def word_score(around: tuple[str, ...], weights: dict[str, float]) -> float:
    """The weight of the most telling name around a word, the innermost of equals; 0.5 without any."""
    best = 0.5
    for name in around:
        weight = weights.get(name, 0.0)
        if abs(weight) >= abs(best):
            best = weight
    return best


def main_text(html: str, weights: dict[str, float]) -> str:
    """Text of the best stretch of a page: references decoded, white space runs as one space."""
    scores: dict[tuple[str, ...], float] = {}
    kept: list[str] = []                 # text since the start of the current stretch
    best_sum = total = 0.0
    best: tuple[int, int] = (0, 0)
    start = 0
    for text, around, ends_block in stretches(html):
        if not text:
            total += TAG_SCORE
            if ends_block:
                kept.append(" ")
        else:
            if around not in scores:
                scores[around] = word_score(around, weights)
            score = scores[around]
            text = unescape(text)
            total += score * len(text.split())
            kept.append(text if score > 0 else " ")
        if total <= 0:
            total, start = 0.0, len(kept)
        elif total > best_sum:
            best_sum, best = total, (start, len(kept))
    return " ".join("".join(kept[best[0]:best[1]]).split())


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """page_id, url and text of every page; null, empty and wordless pages have an empty text.

    Repeated rows give their row again; an empty table gives none; other columns are not looked at.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", weights) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    pages = read_table(spark, folder, "pages")
    return extract_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
