"""Main text of web pages as the maximum-scoring subsequence of words and tags.

Every word scores one, every tag costs its weight: the log-odds of standing outside
rather than inside an article, learned from pages that mark their article with an
`article` or `main` element. One linear scan finds the contiguous region of the highest
score. Elements that are never article text (menus, footers, adverts, forms, reader
comments and the like) are taken out whole before tags are weighed and scanned.

Null pages and pages without text give an empty text. Repeated pages give equal texts.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:"[^"]*"|'[^']*'|[^'">])*/>"""
    r"""|<(script|style|noscript|template|svg|iframe|textarea|select|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    r"""|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^'">])*)(?:>|\Z)""",
    re.S | re.I,
)
# Markup behind a tag that never ends, where no quotes can be trusted.
LOOSE_TAG = re.compile(r"<[^<>]*>?")
# Elements that hold no article text, and class, id and role names that say the same of others unless they hold an article or heading.
APART = {"nav", "aside", "footer", "header", "form", "button", "head", "dialog", "menu"}
APART_WORD = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?"
    r"|cookies?|consent|notice|newsletter|subscribe|share|social|related|comments?|footer|header|popup|modal|widget)"
)
APART_NAME = re.compile(rf"{APART_WORD}(?:[-_]+{APART_WORD})*", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")
HOLDERS = {"article": {"article", "main"}, "title": {"h1"}, "heading": {"h1", "h2", "h3", "h4", "h5", "h6"}}
INLINE = set("a abbr b bdi bdo cite code em font i kbd label mark q s samp small span strong sub sup time tt u var wbr".split())


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, text) of a page in order: kind is `text`, `open` or `close`; scripts, styles and comments are left out."""
    at = 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            yield "text", "", page[at : found.start()]
        at = found.end()
        if found[3] and page[at - 1] != ">":
            yield "text", "", LOOSE_TAG.sub(" ", page[found.start() :])
        elif found[3]:
            yield "close" if found[2] else "open", found[3].lower(), found[4]
    if at < len(page):
        yield "text", "", page[at:]


def named_apart(attributes: str) -> bool:
    """Whether a whole class, id or role name marks an element as no article text."""
    return any(
        APART_NAME.fullmatch(word)
        for name, *values in ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")
        for word in "".join(values).split()
    )


def without_apart(parts: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """The tokens outside elements that hold no article text. Such an element without an end loses its tag only.

    An element that holds the article stays, such as a form around the whole page, and so does an article's own header.
    """
    closing: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for i, (kind, name, _) in enumerate(parts):
        if kind == "open":
            opened.setdefault(name, []).append(i)
        elif kind == "close" and opened.get(name):
            closing[opened[name].pop()] = i
    places = {name: [i for i, (kind, tag, _) in enumerate(parts) if kind == "open" and tag in tags] for name, tags in HOLDERS.items()}
    articles = [(i, closing.get(i, i)) for i in places["article"]]

    def holds(i: int, what: str) -> bool:
        at = bisect_left(places[what], i + 1)
        return at < len(places[what]) and places[what][at] <= closing.get(i, i)

    def in_article(i: int) -> bool:
        at = bisect_left(articles, (i, 0))
        return at > 0 and articles[at - 1][1] > i

    def apart(i: int, name: str, attributes: str) -> bool:
        if name in ("html", "body", "article", "main") or holds(i, "article"):
            return False
        if name == "form":
            return not holds(i, "title")
        if name == "header":
            return not (in_article(i) and holds(i, "heading"))
        return name in APART or bool(attributes) and name not in HOLDERS["heading"] and named_apart(attributes) and not holds(i, "heading")

    kept, i = [], 0
    while i < len(parts):
        kind, name, text = parts[i]
        if kind == "open" and apart(i, name, text):
            i = closing.get(i, i)
        else:
            kept.append(parts[i])
        i += 1
    return kept


def main_text(page: str, weights: dict[str, float]) -> str:
    """Text of the best region: its blocks trimmed, inner white space single, joined by spaces."""
    parts = without_apart(list(tokens(page)))
    best = score = 0.0
    start, region = 0, (0, 0)
    for i, (kind, name, text) in enumerate(parts):
        score += len(text.split()) if kind == "text" else -weights.get(name, 0.0)
        if score < 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, region = score, (start, i + 1)
    blocks = [""]
    for kind, name, text in parts[slice(*region)]:
        if kind == "text":
            blocks[-1] += html.unescape(text)
        elif name not in INLINE:
            blocks.append("")
    return " ".join(" ".join(block.split()) for block in blocks if block.strip())


def tag_weights(pages: DataFrame, column: str = "html", sample: int = 2000) -> dict[str, float]:
    """Weights learned from about `sample` pages, chosen by the hash of their content, that mark one article."""
    marked = pages.where(F.col(column).rlike("(?i)<(article|main)[ >]")).select(F.col(column).alias("page"))
    total = marked.count()
    few = marked.where(F.pmod(F.xxhash64("page"), F.lit(1 << 30)) < int(min(1.0, sample / max(total, 1)) * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch["page"].to_pylist():
                depth = 0
                for kind, name, _ in without_apart(list(tokens(page))):
                    edge = name in ("article", "main")
                    depth -= edge and kind == "close"
                    if kind != "text":
                        (inside if depth > 0 and not edge else outside)[name] += 1
                    depth += edge and kind == "open"
        names = sorted(inside | outside)
        yield pa.record_batch(
            {"tag": pa.array(names, pa.string()), "i": pa.array([inside[n] for n in names], pa.int64()), "o": pa.array([outside[n] for n in names], pa.int64())}
        )

    rows = few.mapInArrow(count, "tag string, i long, o long").groupBy("tag").agg(F.sum("i").alias("i"), F.sum("o").alias("o")).collect()
    return {r["tag"]: max(0.0, math.log((r["o"] + 1) / (r["i"] + 1))) for r in rows}


def extract_text(page: Column, weights: dict[str, float]) -> Column:
    """Main text of a column of pages; null pages give an empty text."""

    @F.arrow_udf("string")
    def extract(rows: pa.Array) -> pa.Array:
        return pa.array((main_text(r.as_py() or "", weights) for r in rows), pa.string())

    return extract(page)
