"""URL allow and block rules by a sort-merge range join.

A host reversed label by label, followed by the path, gives a canonical key under
which all paths below a rule form one interval. A url probes the key of its host and of
every parent domain. Rule starts, rule ends and probes are swept in key order. The running
count of open rules is the height of the stack of nested rules, and the latest rule
opened at that height is its top.

Null urls and urls without `://` have an empty host and path and fit no rule. Of rules
with the same host and path, `block` counts. Repeated pages are judged alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 32


def url_host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _domain(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """`page_id`, `url`, `host`, `path`, the longest fitting `rule` and the `verdict` for every page.

    `rules` has `host`, `path` and `verdict` (`allow` or `block`). A rule fits its host and all
    subdomains, for paths that start with its path. Where none fits, the rule is null and the
    verdict is `default`.
    """
    parted = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        _domain(F.reverse(F.split("host", r"\."))).alias("domain"),
        F.col("path").cast("binary").alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict").alias("found"),
    )
    labels = F.reverse(F.split("host", r"\."))
    probes = (
        parted.where("host != ''").select("host", "path").distinct()
        .withColumn("domain", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _domain(F.slice(labels, 1, n)))))
        .join(known.select("domain").distinct(), "domain", "left_semi")
        .select("domain", F.pmod(F.xxhash64("host", "path"), F.lit(SALTS)).alias("salt"), F.col("path").cast("binary").alias("key"),
                F.lit(1).alias("turn"), F.lit(0).alias("opens"), F.lit(None).cast(known.schema["found"].dataType).alias("found"), "host", "path")
    )
    everywhere = known.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    none = F.lit(None).cast("string")
    starts = everywhere.select("domain", "salt", "key", F.lit(0), F.lit(1), "found", none, none)
    # No text holds byte FF, so this end sorts behind every path that the rule's path begins.
    ends = everywhere.select(
        "domain", "salt", F.concat("key", F.lit(b"\xff")), F.lit(2), F.lit(-1), F.lit(None).cast(known.schema["found"].dataType), none, none
    )
    sweep = Window.partitionBy("domain", "salt").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("domain", "salt", "height").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    fitting = (
        probes.union(starts).union(ends)
        .withColumn("height", F.sum("opens").over(sweep))
        .withColumn("top", F.last("found", ignorenulls=True).over(level))
        .where("turn = 1 AND height > 0")
        .groupBy("host", "path").agg(F.max("top").alias("top"))
    )
    return parted.join(fitting, ["host", "path"], "left").select(
        "page_id", "url", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )
