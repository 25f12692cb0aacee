"""Corpus jobs: allow-list HTML cleaning, its audit, and thumbnail planning for an image catalog.

Cleaning needs a real HTML tokenizer, so it is the one place that runs Python
per document: a vectorized (Arrow-batched) pandas UDF around the standard
library's `html.parser`. Everything around it, and all of the thumbnail
planning, is column expressions.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


@dataclass(frozen=True)
class HtmlPolicy:
    """What cleaning keeps: tags, attributes per tag, and URL schemes of links and images."""

    tags: frozenset[str] = frozenset(
        "p br hr h1 h2 h3 h4 h5 h6 ul ol li a em strong b i u s del ins sub sup code pre kbd blockquote q "
        "table thead tbody tfoot tr th td caption img dl dt dd abbr span div".split()
    )
    attributes: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "a": frozenset({"href", "title"}),
            "img": frozenset({"src", "alt", "title", "width", "height"}),
            "abbr": frozenset({"title"}),
            "th": frozenset({"colspan", "rowspan", "align"}),
            "td": frozenset({"colspan", "rowspan", "align"}),
            "ol": frozenset({"start"}),
        }
    )
    url_attributes: frozenset[str] = frozenset({"href", "src"})
    url_schemes: frozenset[str] = frozenset({"http", "https", "mailto"})
    # Elements removed together with everything inside them.
    dropped: frozenset[str] = frozenset({"script", "style", "iframe", "object"})
    link_rel: str = "noopener noreferrer"


DEFAULT_POLICY = HtmlPolicy()
VOID_TAGS = frozenset({"br", "hr", "img"})
_SCHEME = re.compile(r"^([a-zA-Z][a-zA-Z0-9+.\-]*):")
_URL_JUNK = re.compile(r"[\x00-\x20]+")


def _url_allowed(value: str, policy: HtmlPolicy) -> bool:
    """A URL is kept when it has no scheme (relative) or an allowed one; spaces and controls are ignored."""
    compact = _URL_JUNK.sub("", value)
    m = _SCHEME.match(compact)
    return m is None or m.group(1).lower() in policy.url_schemes


class _Cleaner(HTMLParser):
    def __init__(self, policy: HtmlPolicy):
        super().__init__(convert_charrefs=True)
        self.policy = policy
        self.out: list[str] = []
        self.open: list[str] = []
        self.skip: list[str] = []
        self.removed: dict[str, int] = {}

    def _drop(self, tag: str) -> None:
        self.removed[tag] = self.removed.get(tag, 0) + 1

    def handle_starttag(self, tag, attrs):
        if self.skip:
            if tag == self.skip[-1] or tag in self.policy.dropped:
                self.skip.append(tag)
            self._drop(tag)
            return
        if tag in self.policy.dropped:
            self.skip.append(tag)
            self._drop(tag)
            return
        if tag not in self.policy.tags:
            self._drop(tag)
            return
        allowed = self.policy.attributes.get(tag, frozenset())
        parts = []
        for name, value in attrs:
            if name not in allowed or value is None and name in self.policy.url_attributes:
                continue
            value = value or ""
            if name in self.policy.url_attributes and not _url_allowed(value, self.policy):
                continue
            parts.append(f' {name}="{html.escape(value, quote=True)}"')
        if tag == "a":
            parts.append(f' rel="{self.policy.link_rel}"')
        self.out.append(f"<{tag}{''.join(parts)}>")
        if tag not in VOID_TAGS:
            self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.open and tag not in VOID_TAGS and self.open[-1] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.skip:
            if tag == self.skip[-1]:
                self.skip.pop()
            return
        if tag not in self.open:
            return
        while self.open:
            top = self.open.pop()
            self.out.append(f"</{top}>")
            if top == tag:
                break

    def handle_data(self, data):
        if not self.skip:
            self.out.append(html.escape(data, quote=False))

    def result(self) -> str:
        self.close()
        while self.open:
            self.out.append(f"</{self.open.pop()}>")
        return "".join(self.out)


def clean_html_text(text: str | None, policy: HtmlPolicy = DEFAULT_POLICY) -> str | None:
    """Clean one HTML string against `policy`; NULL stays NULL and '' stays ''."""
    if text is None:
        return None
    cleaner = _Cleaner(policy)
    cleaner.feed(text)
    return cleaner.result()


def clean_html_with_removed(text: str | None, policy: HtmlPolicy = DEFAULT_POLICY) -> tuple[str | None, dict[str, int]]:
    """Clean one HTML string and count the start tags removed, by tag name."""
    if text is None:
        return None, {}
    cleaner = _Cleaner(policy)
    cleaner.feed(text)
    return cleaner.result(), cleaner.removed


def removed_tags_udf(policy: HtmlPolicy = DEFAULT_POLICY):
    """A vectorized UDF giving, per HTML string, the count of each removed tag."""

    @pandas_udf("map<string,int>")
    def removed(batch: pd.Series) -> pd.Series:
        return batch.map(lambda v: clean_html_with_removed(v, policy)[1] if isinstance(v, str) else {})

    return removed


def removed_tags(notes: DataFrame, policy: HtmlPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per collection and tag: how many elements cleaning removed and from how many notes."""
    per_note = notes.select("collection", F.explode(removed_tags_udf(policy)(F.col("html"))).alias("tag", "n"))
    return per_note.groupBy("collection", "tag").agg(
        F.sum("n").cast("long").alias("removed"), F.count(F.lit(1)).alias("notes")
    )


def clean_html_udf(policy: HtmlPolicy = DEFAULT_POLICY):
    """A vectorized UDF cleaning an HTML string column with `policy`."""

    @pandas_udf("string")
    def clean(batch: pd.Series) -> pd.Series:
        return batch.map(lambda v: clean_html_text(v, policy) if isinstance(v, str) else None)

    return clean


def sanitize_corpus(notes: DataFrame, policy: HtmlPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every note with its HTML cleaned: `note_id, collection, clean_html`."""
    return notes.select("note_id", "collection", clean_html_udf(policy)(F.col("html")).alias("clean_html"))


def sanitize_audit(notes: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per collection: notes, NULL notes, notes altered, characters removed and notes holding scripts."""
    j = notes.join(cleaned.select("note_id", "clean_html"), "note_id")
    removed = F.coalesce(F.length("html") - F.length("clean_html"), F.lit(0))
    return j.groupBy("collection").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("html").isNull()).alias("null_documents"),
        F.count_if(F.col("html").isNotNull() & (F.col("html") != F.col("clean_html"))).alias("altered"),
        F.sum(removed).cast("long").alias("chars_removed"),
        F.count_if(F.lower(F.col("html")).contains("<script")).alias("script_notes"),
    )


# Thumbnail formats: requested name or file extension (lower-case) to format, and format to output extension.
FORMAT_OF = {"jpg": "JPEG", "jpeg": "JPEG", "png": "PNG", "webp": "WebP"}
EXTENSION_OF = {"JPEG": "jpg", "PNG": "png", "WebP": "webp"}
THUMB_SUFFIX = "_thumb"


def _format_of(ext: Column) -> Column:
    out = None
    for k, v in FORMAT_OF.items():
        out = F.when(ext == k, F.lit(v)) if out is None else out.when(ext == k, F.lit(v))
    return out


def _extension(name: Column) -> Column:
    """The text after the last '.', when that dot is not the first character; else ''."""
    return F.regexp_extract(name, r"^.+\.([^.]*)$", 1)


def thumbnail_worklist(catalog: DataFrame) -> DataFrame:
    """Catalog images to thumbnail, with output format and path, or status `error`.

    Kept: files directly inside `batch_dir` with a jpg, jpeg, png or webp
    extension in any case, whose stem does not end in `_thumb`.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    ext = _extension(name)
    stem = F.when(name.rlike(r"^.+\.[^.]*$"), F.regexp_extract(name, r"^(.+)\.[^.]*$", 1)).otherwise(name)
    base = F.regexp_replace("batch_dir", r"/+$", "")
    prefix = F.concat(base, F.lit("/"))
    rest = F.when(F.col("path").startswith(prefix), F.expr("substring(path, length(regexp_replace(batch_dir, '/+$', '')) + 2)"))
    inside = rest.isNotNull() & (rest != "") & ~rest.contains("/")
    wanted = inside & F.lower(ext).isin(*FORMAT_OF) & ~stem.endswith(THUMB_SUFFIX)
    requested = F.lower(F.col("format"))
    from_output = _format_of(F.lower(_extension(F.regexp_extract(F.coalesce("output", F.lit("")), r"([^/]*)$", 1))))
    fmt = F.when(F.col("format").isNotNull(), _format_of(requested)).otherwise(
        F.coalesce(from_output, _format_of(F.lower(ext)))
    )
    out_ext = F.try_element_at(F.create_map(*[F.lit(x) for kv in EXTENSION_OF.items() for x in kv]), fmt)
    default_out = F.concat(base, F.lit("/"), stem, F.lit(THUMB_SUFFIX + "."), out_ext)
    ok = fmt.isNotNull()
    return catalog.where(wanted).select(
        "image_id",
        "path",
        F.when(ok, fmt).alias("format_name"),
        F.when(ok, F.coalesce(F.col("output"), default_out)).alias("output_path"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def thumbnail_sizes(catalog: DataFrame, max_width: int = 400) -> DataFrame:
    """Thumbnail size of every decodable image: never enlarged, height scaled and rounded half away from zero."""
    w, h = F.col("width"), F.col("height")
    scaled = F.greatest(F.lit(1), F.round(h.cast("double") * (F.lit(float(max_width)) / w.cast("double"))).cast("int"))
    return catalog.where(w.isNotNull() & h.isNotNull() & (w > 0) & (h > 0)).select(
        "image_id",
        F.when(w <= max_width, w).otherwise(F.lit(max_width)).alias("thumb_width"),
        F.when(w <= max_width, h).otherwise(scaled).alias("thumb_height"),
    )


def thumbnail_plan(catalog: DataFrame, max_width: int = 400) -> DataFrame:
    """Selected images with output path, format and target size; unusable ones are left out."""
    ok = thumbnail_worklist(catalog).where(F.col("status") == "ok")
    return ok.join(thumbnail_sizes(catalog, max_width), "image_id").select(
        "image_id", "path", "output_path", "format_name", "thumb_width", "thumb_height"
    )


def thumbnail_problems(catalog: DataFrame, max_width: int = 400) -> DataFrame:
    """Selected images left out of the plan, with why: `format` (worklist error) or `size` (undecodable)."""
    work = thumbnail_worklist(catalog)
    sized = thumbnail_sizes(catalog, max_width).select("image_id")
    bad_format = work.where(F.col("status") == "error").select("image_id", "path", F.lit("format").alias("problem"))
    bad_size = (
        work.where(F.col("status") == "ok")
        .join(sized, "image_id", "left_anti")
        .select("image_id", "path", F.lit("size").alias("problem"))
    )
    return bad_format.unionByName(bad_size)


# Reference SQL (DuckDB) over the image catalog.
THUMBNAIL_SIZES_SQL = """
SELECT image_id,
       CASE WHEN width <= 400 THEN width ELSE 400 END AS thumb_width,
       CASE WHEN width <= 400 THEN height
            ELSE greatest(1, CAST(round(height * (CAST(400 AS DOUBLE) / width)) AS INTEGER)) END AS thumb_height
FROM image_catalog WHERE width > 0 AND height > 0
"""

THUMBNAIL_WORKLIST_SQL = r"""
WITH parts AS (
  SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name, regexp_replace(batch_dir, '/+$', '') AS base
  FROM image_catalog
), named AS (
  SELECT *, regexp_extract(name, '^.+\.([^.]*)$', 1) AS ext,
         CASE WHEN regexp_matches(name, '^.+\.[^.]*$') THEN regexp_extract(name, '^(.+)\.[^.]*$', 1) ELSE name END AS stem,
         CASE WHEN starts_with(path, base || '/') THEN substr(path, length(base) + 2) END AS rest,
         lower(regexp_extract(regexp_extract(coalesce(output, ''), '([^/]*)$', 1), '^.+\.([^.]*)$', 1)) AS out_ext
  FROM parts
), kept AS (
  SELECT *,
         CASE WHEN format IS NOT NULL THEN
                CASE lower(format) WHEN 'jpg' THEN 'JPEG' WHEN 'jpeg' THEN 'JPEG' WHEN 'png' THEN 'PNG' WHEN 'webp' THEN 'WebP' END
              ELSE coalesce(
                CASE out_ext WHEN 'jpg' THEN 'JPEG' WHEN 'jpeg' THEN 'JPEG' WHEN 'png' THEN 'PNG' WHEN 'webp' THEN 'WebP' END,
                CASE lower(ext) WHEN 'jpg' THEN 'JPEG' WHEN 'jpeg' THEN 'JPEG' WHEN 'png' THEN 'PNG' WHEN 'webp' THEN 'WebP' END)
         END AS fmt
  FROM named
  WHERE rest IS NOT NULL AND rest <> '' AND strpos(rest, '/') = 0
    AND lower(ext) IN ('jpg', 'jpeg', 'png', 'webp') AND NOT suffix(stem, '_thumb')
)
SELECT image_id, path, fmt AS format_name,
       CASE WHEN fmt IS NOT NULL THEN coalesce(output, base || '/' || stem || '_thumb.' ||
            CASE fmt WHEN 'JPEG' THEN 'jpg' WHEN 'PNG' THEN 'png' ELSE 'webp' END) END AS output_path,
       CASE WHEN fmt IS NOT NULL THEN 'ok' ELSE 'error' END AS status
FROM kept
"""

THUMBNAIL_PLAN_SQL = f"""
SELECT w.image_id, w.path, w.output_path, w.format_name, s.thumb_width, s.thumb_height
FROM ({THUMBNAIL_WORKLIST_SQL}) w JOIN ({THUMBNAIL_SIZES_SQL}) s USING (image_id)
WHERE w.status = 'ok'
"""
