"""The main text of web pages, block by block.

A page is cut into flat blocks of text at the borders of its block elements.
Each block has a word count and a link density (share of words inside links), and
those of its neighbours; where it stands says whether an element around it is
page furniture by its tag or plain name, hints at furniture somewhere in its class
names, or is an article.  Hints often describe a wrapper's layout, so they end at
an article, and long blocks outweigh them.  A decision tree, trained on the small
table of labelled blocks below, picks the main text.

Scripts, styles, comments and other content that browsers don't show are never
text.  Character references are decoded, white space in a block becomes one
space, and blocks are joined by line ends in page order.  Null and empty pages
give an empty text; unclosed and stray tags are tolerated.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|svg|iframe|object|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>|<[!?/][^>]*+>",
    re.S | re.I,
)
_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html label legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_FURNITURE = frozenset("nav footer aside form button menu dialog fieldset label".split())
_ARTICLE = frozenset(("article", "main"))
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'=/>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_HINT = re.compile(
    r"(?:^|[\W_])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|notices?|notification|alert|banner|side-?bar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|masthead|site-header|page-header|header|contentinfo|complementary|search|comments?|comment-\w+|replies|respond|disqus|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|signup|login|popup|modal|overlay|widget|toolbar|pagination|copyright)(?:$|[\W_])",
    re.I,
)

# Names that as a whole say what an element holds.
_NAME = re.compile(
    r"(?:^|[\s\"'])(?:ads?|advert\w*|sponsored|cookies?(?:-\w+)?|consent|side-?bar|menu|nav|navbar|navigation|breadcrumbs?|footer|contentinfo|complementary|"
    r"comments?|comment-\w+|replies|respond|disqus|share|sharing|social|newsletter|popup|modal|pagination)(?:$|[\s\"'])",
    re.I,
)
# Names that inside an article hint at furniture, but also at parts of its text.
_RELATED = re.compile(r"(?:^|[\s\"'])(?:related|recommended)(?:-\w+)?(?:$|[\s\"'])", re.I)
_NOTICE = re.compile(r"(?:©|\(c\)|copyright\b|all rights reserved)", re.I)

FEATURES = ["furniture", "hint", "article", "words", "links", "words_before", "links_before", "words_after", "links_after"]
# Blocks of usual pages: the features in order, then 1 for main text.
LABELLED_BLOCKS = [
    (1, 0, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (1, 0, 0, 2, 1.0, 1, 1.0, 2, 1.0, 0), (1, 0, 0, 12, 0.0, 3, 1.0, 40, 0.0, 0), (1, 0, 0, 60, 0.0, 12, 0.0, 80, 0.0, 0),
    (1, 0, 1, 25, 0.0, 90, 0.0, 30, 0.0, 0), (1, 0, 1, 4, 1.0, 60, 0.0, 5, 1.0, 0), (1, 0, 0, 200, 0.0, 90, 0.0, 0, 0.0, 0), (1, 0, 1, 110, 0.1, 80, 0.0, 3, 0.0, 0),
    (1, 0, 0, 8, 0.3, 70, 0.0, 0, 0.0, 0), (1, 0, 1, 2, 0.0, 45, 0.0, 50, 0.0, 0), (1, 0, 0, 30, 0.5, 1, 0.0, 9, 1.0, 0), (1, 0, 1, 9, 0.0, 9, 0.0, 9, 0.0, 0),
    (0, 0, 1, 9, 0.0, 2, 1.0, 80, 0.0, 1), (0, 0, 1, 80, 0.0, 9, 0.0, 70, 0.1, 1), (0, 0, 1, 70, 0.1, 80, 0.0, 2, 0.0, 1), (0, 0, 1, 2, 0.0, 70, 0.1, 40, 0.0, 1),
    (0, 0, 1, 1, 0.0, 40, 0.0, 8, 0.0, 1), (0, 0, 1, 40, 0.4, 1, 0.0, 8, 0.0, 1), (0, 0, 1, 6, 1.0, 40, 0.0, 30, 0.0, 1), (0, 0, 1, 300, 0.0, 6, 1.0, 8, 0.5, 1),
    (0, 0, 1, 1, 1.0, 12, 0.0, 30, 0.0, 1), (0, 0, 1, 5, 0.0, 8, 0.0, 0, 0.0, 1), (0, 0, 1, 12, 0.0, 4, 1.0, 5, 1.0, 1), (0, 0, 1, 30, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 1, 3, 0.0, 2, 1.0, 2, 1.0, 1), (0, 0, 1, 4, 0.0, 3, 0.0, 2, 1.0, 1), (0, 0, 1, 2, 0.0, 6, 0.0, 0, 0.0, 1), (0, 0, 1, 1, 0.0, 1, 0.0, 1, 0.0, 1),
    (0, 0, 1, 3, 0.5, 4, 1.0, 0, 0.0, 1), (0, 0, 1, 20, 0.8, 60, 0.0, 3, 1.0, 1), (0, 0, 1, 2, 1.0, 1, 1.0, 7, 0.0, 1), (0, 0, 1, 6, 0.5, 4, 1.0, 0, 0.0, 1),
    (0, 0, 0, 90, 0.0, 7, 0.0, 60, 0.0, 1), (0, 0, 0, 60, 0.1, 90, 0.0, 50, 0.0, 1), (0, 0, 0, 50, 0.0, 60, 0.1, 3, 1.0, 1), (0, 0, 0, 25, 0.0, 6, 0.0, 45, 0.0, 1),
    (0, 0, 0, 7, 0.0, 1, 1.0, 90, 0.0, 1), (0, 0, 0, 3, 0.0, 60, 0.0, 55, 0.0, 1), (0, 0, 0, 8, 0.0, 50, 0.0, 35, 0.1, 1), (0, 0, 0, 18, 0.2, 40, 0.0, 40, 0.0, 1),
    (0, 0, 0, 25, 0.0, 30, 0.0, 5, 0.3, 1), (0, 0, 0, 20, 0.0, 22, 0.0, 0, 0.0, 1), (0, 0, 0, 12, 0.0, 0, 0.0, 0, 0.0, 1), (0, 0, 0, 14, 0.1, 25, 0.0, 2, 1.0, 1),
    (0, 0, 0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 0, 0, 2, 1.0, 1, 1.0, 7, 0.0, 0), (0, 0, 0, 5, 1.0, 50, 0.0, 4, 1.0, 0), (0, 0, 0, 40, 0.9, 3, 1.0, 6, 1.0, 0),
    (0, 0, 0, 3, 0.0, 2, 1.0, 2, 1.0, 0), (0, 0, 0, 6, 0.5, 4, 1.0, 0, 0.0, 0), (0, 0, 0, 4, 0.0, 3, 0.0, 2, 1.0, 0), (0, 0, 0, 20, 0.8, 60, 0.0, 3, 1.0, 0),
    # only a hint: short or link-rich blocks are furniture, long ones among their like are main text
    (0, 1, 0, 1, 1.0, 0, 0.0, 1, 1.0, 0), (0, 1, 0, 3, 0.0, 2, 1.0, 40, 0.0, 0), (0, 1, 0, 12, 0.0, 3, 1.0, 9, 0.0, 0), (0, 1, 1, 5, 0.0, 50, 0.0, 0, 0.0, 0),
    (0, 1, 1, 4, 1.0, 60, 0.0, 5, 1.0, 0), (0, 1, 0, 30, 0.6, 40, 0.0, 9, 1.0, 0), (0, 1, 0, 8, 0.3, 70, 0.0, 0, 0.0, 0), (0, 1, 1, 9, 0.0, 9, 0.0, 9, 0.0, 0),
    (0, 1, 0, 90, 0.0, 7, 0.0, 60, 0.0, 1), (0, 1, 0, 60, 0.1, 90, 0.0, 50, 0.0, 1), (0, 1, 0, 50, 0.0, 60, 0.1, 3, 1.0, 1), (0, 1, 0, 45, 0.0, 40, 0.0, 40, 0.0, 1),
    (0, 1, 1, 80, 0.0, 70, 0.0, 60, 0.0, 1), (0, 1, 0, 120, 0.0, 45, 0.0, 0, 0.0, 1),
    # a list of links is part of its article
    (0, 0, 1, 3, 1.0, 4, 1.0, 3, 1.0, 1), (0, 0, 1, 5, 1.0, 6, 1.0, 4, 1.0, 1), (0, 0, 1, 7, 1.0, 5, 1.0, 8, 1.0, 1), (0, 0, 1, 4, 1.0, 3, 1.0, 6, 1.0, 1),
    # titles and last lines of pages without an article
    (0, 0, 0, 4, 0.0, 0, 0.0, 60, 0.0, 1), (0, 0, 0, 2, 0.0, 0, 0.0, 40, 0.0, 1), (0, 0, 0, 6, 0.0, 3, 1.0, 30, 0.0, 1), (0, 1, 0, 2, 0.0, 50, 0.0, 0, 0.0, 0),
    (0, 1, 0, 6, 0.0, 70, 0.0, 0, 0.0, 0), (0, 1, 1, 3, 1.0, 3, 1.0, 3, 1.0, 0), (0, 1, 1, 2, 1.0, 2, 1.0, 0, 0.0, 0),
]


def blocks(html: str) -> list[tuple[str, list[float]]]:
    """The text and the features of each block of a page."""
    found: list[list] = []
    parts: list[str] = []
    linked = at = 0
    open_tags: list[tuple[str, bool, bool, bool]] = []  # name, inside furniture, a hint, an article
    link = False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            _, furniture, hint, article = open_tags[-1] if open_tags else ("", False, False, False)
            again = linked >= words and bool(found) and found[-1][0] == text  # one link text over and over
            hint = hint or again or (not article and _NOTICE.match(text) is not None)
            found.append([text, float(furniture), float(hint), float(article), float(words), min(1.0, linked / words)])
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        text = html[at : token.start()]
        parts.append(text)
        linked += len(text.split()) if link else 0
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            close_block()
            link = False
        elif name == "br":
            parts.append(" ")
        if name == "a":
            link = not token[2] and "href" in _attributes(token[4])
        if token[2]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == name:
                    del open_tags[k:]
                    break
        elif name not in _EMPTY and name in _BLOCKS and not token[4].endswith("/"):
            if name in ("p", "li") and open_tags and open_tags[-1][0] == name:
                open_tags.pop()
            _, furniture, hint, article = open_tags[-1] if open_tags else ("", False, False, False)
            if name in _ARTICLE and not article:
                hint = False
            named, hinted = _furniture(name, token[4], article)
            open_tags.append((name, furniture or named, hint or hinted, article or name in _ARTICLE))
    parts.append(html[at:])
    close_block()
    edge = [0.0, 0.0]
    around = [edge, *(b[4:6] for b in found), edge]
    return [(b[0], [*b[1:], *around[k], *around[k + 2]]) for k, b in enumerate(found)]


def _attributes(text: str) -> dict[str, str]:
    return {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(text)}


def _hidden(text: str) -> bool:
    found = _attributes(text)
    return "hidden" in found or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")) is not None


def _furniture(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element is page furniture, and whether its names hint at it."""
    if name in _FURNITURE or (name == "header" and not in_article):
        return True, False
    if not attributes or name in ("html", "body"):
        return False, False
    if _hidden(attributes):
        return True, False
    if name in _ARTICLE or name == "header":
        return False, False
    names = _NAMED.findall(attributes)
    hint = _RELATED if in_article else _HINT
    return any(_NAME.search(value) for value in names), any(hint.search(value) for value in names)


def train_tree(spark: SparkSession) -> tuple:
    """The decision tree as nested (feature, threshold, left, right) or the label."""
    rows = spark.createDataFrame([([float(x) for x in row[:-1]], float(row[-1])) for row in LABELLED_BLOCKS], "x array<double>, label double").coalesce(1)
    model = DecisionTreeClassifier(maxDepth=8, maxBins=128, seed=1).fit(rows.select(array_to_vector("x").alias("features"), "label"))

    def copied(node) -> tuple | float:
        if node.numDescendants() == 0:
            return node.prediction()
        return node.split().featureIndex(), node.split().threshold(), copied(node.leftChild()), copied(node.rightChild())

    return copied(model._call_java("rootNode"))


def main_text(html: str | None, tree: tuple) -> str:
    """The blocks of ``html`` that the tree takes for main text."""
    chosen = []
    for text, features in blocks(html or ""):
        node = tree
        while isinstance(node, tuple):
            feature, threshold, left, right = node
            node = left if features[feature] <= threshold else right
        if node:
            chosen.append(text)
    return "\n".join(chosen)


def extracted(spark: SparkSession, html: Column) -> Column:
    """The main text of each page; never null."""
    tree = spark.sparkContext.broadcast(train_tree(spark))

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, tree.value) for page in pages], dtype=object)

    return extract(html.cast("string"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    texts = pages.select("page_id", "url", extracted(spark, F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
