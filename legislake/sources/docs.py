"""Fetched-file tables: reading them, picking current versions and the files the ingest parses.

A fetched-file table has one row per captured version of a file:
`(seq, path, content, fetched_at)`. Higher `seq` is newer, replayed rows
repeat a `seq`, and rows may arrive in any order. Everything here is a
DataFrame transformation; the current version of a path is found by its `seq`
alone, partially aggregated, so a path with millions of versions costs one
row per map task in the shuffle, not one task holding all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bill types the ingest covers, in the order of the source tree.
BILL_TYPES = ["hr", "s", "hres", "sres", "hjres", "sjres", "hconres", "sconres"]
FIRST_BILL_CONGRESS = 93
FIRST_VOTE_CONGRESS = 101

BILL_XML_NAME = "fdsys_billstatus.xml"

_BILL_FOLDER = r"^(congress/data/(\d+)/bills/(" + "|".join(BILL_TYPES) + r")/([^/]+))/"
_BILL_FILE = _BILL_FOLDER + r"(fdsys_billstatus\.xml|data\.json)$"
_VOTE_FILE = r"^(congress/data/(\d+)/votes/([^/]+)/([^/]+))/data\.json$"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table `{source_dir}/{name}.parquet`."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def current_files(docs: DataFrame) -> DataFrame:
    """The newest version of every path: its row with the greatest `seq`.

    Rows equal in `seq` are copies, so any of them may stand for the version.
    """
    newest = F.max_by(F.struct("seq", "content", "fetched_at"), "seq")
    return docs.groupBy("path").agg(newest.alias("v")).select("path", "v.seq", "v.content", "v.fetched_at")


def _congress(text: Column) -> Column:
    return F.when(text.rlike(r"^\d{1,9}$"), text.cast("int"))


def bill_file_parts(docs: DataFrame) -> DataFrame:
    """Tag rows whose path is a bill status XML or bill JSON directly inside a bill folder.

    Adds `folder`, `congress`, `billtype` (from the path) and `format`
    (`xml` or `json`); other rows are dropped.
    """
    p = F.col("path")
    return (
        docs.where(p.rlike(_BILL_FILE))
        .withColumn("folder", F.regexp_extract(p, _BILL_FILE, 1))
        .withColumn("congress", _congress(F.regexp_extract(p, _BILL_FILE, 2)))
        .withColumn("billtype", F.regexp_extract(p, _BILL_FILE, 3))
        .withColumn("format", F.when(F.regexp_extract(p, _BILL_FILE, 5) == BILL_XML_NAME, "xml").otherwise("json"))
        .where(F.col("congress") >= FIRST_BILL_CONGRESS)
    )


def _only_newest(files: DataFrame, by: str, *keys: str) -> DataFrame:
    """The rows of `files` with the greatest `seq` for their keys, dealt out by the column `by`.

    They are found without their bytes, and the bytes are dealt out before anything sorts them, so that no task sorts all
    that it reads.
    """
    newest = files.groupBy(*keys).agg(F.max("seq").alias("seq")).select("path", "seq")
    return files.join(newest, ["path", "seq"], "left_semi").repartition(by)


def bill_documents(docs: DataFrame) -> DataFrame:
    """One row per bill folder: the document the ingest parses and its JSON sidecar.

    The current `fdsys_billstatus.xml` wins over the current `data.json`,
    whatever its content; a folder with neither is not listed.
    `sidecar` is the current `data.json` of a folder whose document is the XML.
    """
    return _folder_documents(_only_newest(bill_file_parts(docs), "folder", "path"))


def _folder_documents(parts: DataFrame) -> DataFrame:
    """The document of each folder, picked from rows of `bill_file_parts` by `max_by` over `seq`."""
    is_xml = F.col("format") == "xml"
    file = F.struct("path", "seq", "content", "fetched_at")
    agg = parts.groupBy("folder", "congress", "billtype").agg(
        F.max_by(file, F.when(is_xml, F.col("seq"))).alias("xml"),
        F.max_by(file, F.when(~is_xml, F.col("seq"))).alias("json"),
    )
    chosen = F.coalesce(F.col("xml"), F.col("json"))
    return agg.select(
        "folder",
        "congress",
        "billtype",
        chosen["path"].alias("path"),
        chosen["seq"].alias("seq"),
        F.when(F.col("xml").isNotNull(), F.lit("xml")).otherwise(F.lit("json")).alias("format"),
        chosen["content"].alias("content"),
        chosen["fetched_at"].alias("fetched_at"),
        F.when(F.col("xml").isNotNull(), F.col("json")["content"]).alias("sidecar"),
    )


def scan_bill_files(docs: DataFrame) -> DataFrame:
    """Per bill folder, the one current file the ingest parses; picked without reading file contents."""
    parts = bill_file_parts(docs.withColumn("content", F.lit(None).cast("binary")))
    return _folder_documents(parts).select("folder", "congress", "billtype", "path", "seq", "format")


def scan_vote_files(docs: DataFrame) -> DataFrame:
    """Per roll-call folder, its current `data.json`; picked without reading file contents."""
    return vote_documents(docs.withColumn("content", F.lit(None).cast("binary"))).select("folder", "congress", "year", "path", "seq")


def vote_documents(docs: DataFrame) -> DataFrame:
    """Current `data.json` files of roll-call folders, with `folder`, `congress` and `year`."""
    p = F.col("path")
    tagged = (
        docs.where(p.rlike(_VOTE_FILE))
        .withColumn("congress", _congress(F.regexp_extract(p, _VOTE_FILE, 2)))
        .where(F.col("congress") >= FIRST_VOTE_CONGRESS)
    )
    cur = current_files(_only_newest(tagged.select("path", "seq", "content", "fetched_at"), "path", "path"))
    return cur.select(
        F.regexp_extract(p, _VOTE_FILE, 1).alias("folder"),
        _congress(F.regexp_extract(p, _VOTE_FILE, 2)).alias("congress"),
        F.regexp_extract(p, _VOTE_FILE, 3).alias("year"),
        "path",
        "seq",
        "content",
        "fetched_at",
    )


def path_congress(path: Column) -> Column:
    """The congress in a fetched path, NULL without one."""
    return _congress(F.regexp_extract(path, r"^congress/data/(\d+)/", 1))


def manifest_kind(path: Column) -> Column:
    """`bills` or `votes`, from the folder kind in a fetched path."""
    return F.when(path.rlike(r"^congress/data/[^/]+/votes/"), F.lit("votes")).otherwise(F.lit("bills"))


# Reference SQL (DuckDB) over the fetched-file tables, stating what the scans return.
_BILL_FILE_SQL = r"^(congress/data/(\d+)/bills/(hr|s|hres|sres|hjres|sjres|hconres|sconres)/([^/]+))/(fdsys_billstatus\.xml|data\.json)$"
_VOTE_FILE_SQL = r"^(congress/data/(\d+)/votes/([^/]+)/([^/]+))/data\.json$"

SCAN_BILL_FILES_SQL = f"""
WITH cur AS (SELECT path, max(seq) AS seq FROM bill_docs GROUP BY path),
tagged AS (
  SELECT regexp_extract(path, '{_BILL_FILE_SQL}', 1) AS folder,
         TRY_CAST(regexp_extract(path, '{_BILL_FILE_SQL}', 2) AS INTEGER) AS congress,
         regexp_extract(path, '{_BILL_FILE_SQL}', 3) AS billtype,
         path, seq,
         CASE WHEN regexp_extract(path, '{_BILL_FILE_SQL}', 5) = 'fdsys_billstatus.xml' THEN 'xml' ELSE 'json' END AS format
  FROM cur WHERE regexp_matches(path, '{_BILL_FILE_SQL}')
)
SELECT DISTINCT ON (folder) folder, congress, billtype, path, seq, format
FROM tagged WHERE congress >= 93
ORDER BY folder, format = 'xml' DESC
"""

SCAN_VOTE_FILES_SQL = f"""
SELECT regexp_extract(path, '{_VOTE_FILE_SQL}', 1) AS folder,
       TRY_CAST(regexp_extract(path, '{_VOTE_FILE_SQL}', 2) AS INTEGER) AS congress,
       regexp_extract(path, '{_VOTE_FILE_SQL}', 3) AS year,
       path, max(seq) AS seq
FROM vote_docs
WHERE regexp_matches(path, '{_VOTE_FILE_SQL}')
  AND TRY_CAST(regexp_extract(path, '{_VOTE_FILE_SQL}', 2) AS INTEGER) >= 101
GROUP BY path
"""


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """A fetched-file table from a folder tree on any Hadoop file system.

    Every regular file under `root` becomes one row: `path` relative to
    `root`, its bytes, `fetched_at` from the modification time and `seq` from
    the same time in microseconds, so a rewritten file counts as a newer
    version. Spark's file listing skips names starting with `.` or `_`.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _quote_regex(prefix.split("://", 1)[-1].lstrip("/")), "")
    return files.select(
        F.unix_micros(F.col("modificationTime")).alias("seq"),
        rel.alias("path"),
        F.col("content"),
        F.col("modificationTime").alias("fetched_at"),
    )


def _quote_regex(text: str) -> str:
    import re

    return re.escape(text)


def bill_picks(docs: DataFrame) -> DataFrame:
    """The per-folder pick of `bill_documents`, by hash instead of bytes.

    Each version is hashed where it is read, and the pick carries only
    `(path, seq, sha256)` of the chosen file and of the sidecar, so the
    shuffle moves hashes, not file bytes. `with_bill_content` fetches the bytes
    of just the picks a run needs.
    """
    parts = bill_file_parts(docs).withColumn("sha256", F.sha2(F.col("content"), 256))
    is_xml = F.col("format") == "xml"
    file = F.struct("path", "seq", "sha256", "fetched_at")
    agg = parts.groupBy("folder", "congress", "billtype").agg(
        F.max_by(file, F.when(is_xml, F.col("seq"))).alias("xml"),
        F.max_by(file, F.when(~is_xml, F.col("seq"))).alias("json"),
    )
    return _as_picks(agg)


def bill_picks_over(docs: DataFrame, period: str) -> DataFrame:
    """The picks of `bill_picks` as of each `period` (a column of `docs`) in which a folder received files.

    Rows are reduced per (folder, period) first, so a running pick over a folder's periods sees one row
    each, however many versions a hot folder has.
    """
    parts = bill_file_parts(docs).withColumn("sha256", F.sha2(F.col("content"), 256))
    is_xml = F.col("format") == "xml"
    file = F.struct("path", "seq", "sha256", "fetched_at")
    reduced = parts.groupBy("folder", "congress", "billtype", period).agg(
        F.max_by(file, F.when(is_xml, F.col("seq"))).alias("xml"),
        F.max_by(file, F.when(~is_xml, F.col("seq"))).alias("json"),
    )
    upto = Window.partitionBy("folder").orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = reduced.select(
        "folder",
        "congress",
        "billtype",
        period,
        F.max_by("xml", F.col("xml.seq")).over(upto).alias("xml"),
        F.max_by("json", F.col("json.seq")).over(upto).alias("json"),
    )
    return _as_picks(running, period)


def _as_picks(files: DataFrame, *others: str) -> DataFrame:
    """The pick of each folder from its current `xml` and `json`."""
    chosen = F.coalesce(F.col("xml"), F.col("json"))
    has_xml = F.col("xml").isNotNull()
    return files.select(
        "folder",
        "congress",
        "billtype",
        *others,
        chosen["path"].alias("path"),
        chosen["seq"].alias("seq"),
        F.when(has_xml, F.lit("xml")).otherwise(F.lit("json")).alias("format"),
        chosen["sha256"].alias("sha256"),
        chosen["fetched_at"].alias("fetched_at"),
        F.when(has_xml, F.col("json")["path"]).alias("sidecar_path"),
        F.when(has_xml, F.col("json")["seq"]).alias("sidecar_seq"),
    )


def vote_picks_over(docs: DataFrame, period: str) -> DataFrame:
    """The picks of `vote_picks` as of each `period` (a column of `docs`) in which a file was fetched."""
    files = _vote_files(docs).withColumn("sha256", F.sha2(F.col("content"), 256))
    version = F.struct("seq", "sha256", "fetched_at")
    reduced = files.groupBy("path", period).agg(F.max_by(version, "seq").alias("v"))
    upto = Window.partitionBy("path").orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = reduced.select("path", period, F.max_by("v", F.col("v.seq")).over(upto).alias("v"))
    return _vote_parts(running.select("path", period, "v.*"))


def _vote_files(docs: DataFrame) -> DataFrame:
    """Rows of roll-call `data.json` files."""
    found = docs.where(F.col("path").rlike(_VOTE_FILE))
    return found.where(_congress(F.regexp_extract("path", _VOTE_FILE, 2)) >= FIRST_VOTE_CONGRESS)


def _vote_parts(files: DataFrame) -> DataFrame:
    """Adds the `folder`, `congress` and `year` that a roll-call file's path names."""
    p = F.col("path")
    return files.select(
        F.regexp_extract(p, _VOTE_FILE, 1).alias("folder"),
        _congress(F.regexp_extract(p, _VOTE_FILE, 2)).alias("congress"),
        F.regexp_extract(p, _VOTE_FILE, 3).alias("year"),
        *files.columns,
    )


def _bytes_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """`(path, seq, content)` for the wanted versions; the semi-join runs before any shuffle of bytes."""
    rows = docs.select("path", "seq", "content").join(wanted, ["path", "seq"], "left_semi")
    return rows.groupBy("path", "seq").agg(F.any_value("content").alias("content"))


def with_bill_content(picks: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach file bytes to bill picks: `content` of the pick and `sidecar` of its JSON beside an XML.

    Only the picked versions' bytes are read past the scan filter; for a run
    that parses a few changed documents, adaptive execution broadcasts the
    small key set, so unchanged files never leave their scan task.
    """
    wanted = picks.select("path", "seq").unionByName(
        picks.where(F.col("sidecar_path").isNotNull()).select(F.col("sidecar_path").alias("path"), F.col("sidecar_seq").alias("seq"))
    )
    content = _bytes_of(docs, wanted)
    side = content.select(F.col("path").alias("sidecar_path"), F.col("seq").alias("sidecar_seq"), F.col("content").alias("sidecar"))
    return (
        picks.join(content, ["path", "seq"], "left")
        .join(side, ["sidecar_path", "sidecar_seq"], "left")
        .drop("sidecar_path", "sidecar_seq")
    )


def vote_picks(docs: DataFrame) -> DataFrame:
    """`vote_documents` by hash: the current version of each roll-call file as `(path, seq, sha256)`."""
    newest = F.max_by(F.struct("seq", "sha256", "fetched_at"), "seq")
    files = _vote_files(docs).withColumn("sha256", F.sha2(F.col("content"), 256))
    return _vote_parts(files.groupBy("path").agg(newest.alias("v")).select("path", "v.*"))


def with_vote_content(picks: DataFrame, docs: DataFrame) -> DataFrame:
    """Attach file bytes to roll-call picks, reading only the picked versions past the scan."""
    return picks.join(_bytes_of(docs, picks.select("path", "seq")), ["path", "seq"], "left")
