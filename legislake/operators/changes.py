"""Content-hash manifests and change detection between runs.

A manifest is a table `(path, sha256, version, algorithm, manifest)` with one
row per path. Comparing it with the current files is an equi-join on `path`;
the planner picks a broadcast only when statistics show the manifest is small,
and a sort-merge join otherwise, so no side is assumed to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legislake.functions import content_hash
from legislake.sources.docs import manifest_kind

MANIFEST_VERSION = 1
MANIFEST_ALGORITHM = "sha256"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("manifest", T.StringType()),
    ]
)


def empty_manifest(spark: SparkSession) -> DataFrame:
    """The manifest of a first run: no entries."""
    return spark.createDataFrame([], MANIFEST_SCHEMA)


def _valid() -> F.Column:
    return (F.col("version") == MANIFEST_VERSION) & (F.col("algorithm") == MANIFEST_ALGORITHM)


def manifest_store(stored: DataFrame) -> DataFrame:
    """The usable entries of a stored manifest: version 1 and algorithm `sha256` exactly."""
    return stored.where(_valid()).select("path", "sha256", "manifest")


def manifest_rejects(stored: DataFrame) -> DataFrame:
    """Stored manifest rows of an unsupported version or algorithm; their files count as new."""
    return stored.where(~F.coalesce(_valid(), F.lit(False)))


def fingerprint(files: DataFrame, manifest: str | None = None) -> DataFrame:
    """Manifest rows for `(path, content)` files: lower-case hex SHA-256 of the bytes as stored."""
    kind = F.lit(manifest) if manifest else manifest_kind(F.col("path"))
    return files.select(
        "path",
        content_hash("content").alias("sha256"),
        F.lit(MANIFEST_VERSION).alias("version"),
        F.lit(MANIFEST_ALGORITHM).alias("algorithm"),
        kind.alias("manifest"),
    )


def current_hashes(docs: DataFrame) -> DataFrame:
    """`(path, sha256)` of the newest version of every path.

    Every version is hashed where it is read and only hashes are shuffled to
    pick the newest; copies of a version share its `seq` and its bytes.
    """
    hashed = docs.select("path", "seq", content_hash("content").alias("sha256"))
    return hashed.groupBy("path").agg(F.max_by("sha256", "seq").alias("sha256"))


def corpus_manifest(bill_docs: DataFrame, vote_docs: DataFrame) -> DataFrame:
    """Fingerprint every current fetched file, whatever its name, one row per path."""

    def rows(docs: DataFrame, kind: str) -> DataFrame:
        return current_hashes(docs).select(
            "path",
            "sha256",
            F.lit(MANIFEST_VERSION).alias("version"),
            F.lit(MANIFEST_ALGORITHM).alias("algorithm"),
            F.lit(kind).alias("manifest"),
        )

    return rows(bill_docs, "bills").unionByName(rows(vote_docs, "votes"))


def snapshot_diff(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Label each path `added`, `removed`, `changed` or `unchanged` between two `(path, sha256)` tables."""
    p = previous.select("path", F.col("sha256").alias("previous_sha256"))
    c = current.select("path", F.col("sha256").alias("current_sha256"))
    change = (
        F.when(F.col("previous_sha256").isNull(), F.lit("added"))
        .when(F.col("current_sha256").isNull(), F.lit("removed"))
        .when(F.col("previous_sha256") != F.col("current_sha256"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return p.join(c, "path", "full_outer").select("path", change.alias("change"), "previous_sha256", "current_sha256")


def diff_summary(diff: DataFrame) -> DataFrame:
    """One row: paths per change class and whether anything was added, changed or removed."""
    counts = diff.agg(
        *[F.count_if(F.col("change") == k).alias(k) for k in ("added", "changed", "removed", "unchanged")]
    )
    return counts.withColumn("has_changes", (F.col("added") + F.col("changed") + F.col("removed")) > 0)


def changed_files(picked: DataFrame, manifest: DataFrame) -> DataFrame:
    """Picked files that are new or whose hash differs from their manifest entry, as text.

    `picked` has `path`, `seq` and either `sha256` (hashed where the files were
    read) or `content`; `manifest` is the usable entries. Adds `hash` and
    `status` (`new` or `changed`).
    """
    entries = manifest.select("path", F.col("sha256").alias("_known"))
    digest = F.col("sha256") if "sha256" in picked.columns else content_hash("content")
    tagged = picked.withColumn("hash", digest).join(entries, "path", "left")
    status = F.when(F.col("_known").isNull(), F.lit("new")).when(F.col("_known") != F.col("hash"), F.lit("changed"))
    return tagged.withColumn("status", status).where(F.col("status").isNotNull()).drop("_known")


def classify_candidates(outcomes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Tag each picked document `changed` or skipped against the manifest.

    `outcomes` has `path`, `sha256` and `accepted`; adds boolean `changed`.
    """
    entries = manifest.select("path", F.col("sha256").alias("_known"))
    return (
        outcomes.join(entries, "path", "left")
        .withColumn("changed", F.col("_known").isNull() | (F.col("_known") != F.col("sha256")))
        .drop("_known")
    )


def run_stats(classified: DataFrame) -> DataFrame:
    """Counts per (kind, congress), per kind and for the run, with `has_writes`.

    `classified` has `kind`, `congress`, `changed` and `accepted`, one row per
    candidate document. Totals come from `rollup`, so the counts are computed
    in one aggregation.
    """
    agg = classified.rollup("kind", "congress").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if("changed").alias("changed"),
        F.count_if(~F.col("changed")).alias("skipped"),
        F.count_if(F.col("changed") & F.col("accepted")).alias("processed"),
        F.count_if(F.col("changed") & ~F.col("accepted")).alias("failed"),
    )
    return agg.withColumn("has_writes", F.col("processed") > 0)


def manifest_refresh(manifest: DataFrame, accepted: DataFrame) -> DataFrame:
    """The next manifest: stored usable entries, overwritten by the accepted files' hashes.

    `accepted` has `path` and `sha256`. Rejected files keep their old entry so
    they are retried; entries of files no longer present stay.
    """
    fresh = accepted.select(
        "path",
        "sha256",
        F.lit(MANIFEST_VERSION).alias("version"),
        F.lit(MANIFEST_ALGORITHM).alias("algorithm"),
        manifest_kind(F.col("path")).alias("manifest"),
    )
    kept = manifest.join(fresh.select("path"), "path", "left_anti").select(
        "path",
        "sha256",
        F.lit(MANIFEST_VERSION).alias("version"),
        F.lit(MANIFEST_ALGORITHM).alias("algorithm"),
        manifest_kind(F.col("path")).alias("manifest"),
    )
    return kept.unionByName(fresh)


def save_manifest(manifest: DataFrame, path: str) -> None:
    """Write a manifest table; written after the tables it describes."""
    manifest.write.mode("overwrite").parquet(path)


def load_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved manifest; a missing one is empty."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    except Exception as exc:  # an absent manifest means a first run
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return empty_manifest(spark)
        raise


# Reference SQL (DuckDB) over the fetched-file tables and the stored manifest.
MANIFEST_REJECTS_SQL = """
SELECT path, sha256, version, algorithm, manifest FROM file_manifest
WHERE NOT coalesce(version = 1 AND algorithm = 'sha256', false)
"""

MANIFEST_STORE_SQL = """
SELECT path, sha256, manifest FROM file_manifest WHERE version = 1 AND algorithm = 'sha256'
"""

CORPUS_MANIFEST_SQL = """
SELECT path, lower(sha256(content)) AS sha256, 1 AS version, 'sha256' AS algorithm, 'bills' AS manifest
FROM (SELECT path, arg_max(content, seq) AS content FROM bill_docs GROUP BY path)
UNION ALL
SELECT path, lower(sha256(content)), 1, 'sha256', 'votes'
FROM (SELECT path, arg_max(content, seq) AS content FROM vote_docs GROUP BY path)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH prev AS ({MANIFEST_STORE_SQL}), cur AS ({CORPUS_MANIFEST_SQL})
SELECT coalesce(p.path, c.path) AS path,
       CASE WHEN p.path IS NULL THEN 'added' WHEN c.path IS NULL THEN 'removed'
            WHEN p.sha256 <> c.sha256 THEN 'changed' ELSE 'unchanged' END AS change,
       p.sha256 AS previous_sha256, c.sha256 AS current_sha256
FROM prev p FULL OUTER JOIN cur c ON p.path = c.path
"""

DIFF_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE change = 'added') AS added,
       count(*) FILTER (WHERE change = 'changed') AS changed,
       count(*) FILTER (WHERE change = 'removed') AS removed,
       count(*) FILTER (WHERE change = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE change <> 'unchanged') > 0 AS has_changes
FROM ({SNAPSHOT_DIFF_SQL})
"""
