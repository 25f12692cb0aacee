"""Runnable jobs: each reads the fetched-file tables under a folder and returns one DataFrame.

Every function takes `(spark, source_dir)`, where `source_dir` holds the
input tables as `{name}.parquet`, and builds its answer with Spark from those
tables alone. The analytic jobs first run the ingest plan and then the query
over its tables, so a job over the whole input exercises the whole pipeline;
in production the same query functions run over the stored tables instead.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legislake.functions import vote_position as position_label
from legislake.operators import bills as B
from legislake.operators import changes as C
from legislake.operators import checks as K
from legislake.operators import merge as M
from legislake.operators import content as T
from legislake.operators import search as S
from legislake.operators import votes as V
from legislake.plans import analytics as A
from legislake.plans import influence as I
from legislake.plans import pipeline as P
from legislake.plans import records as N
from legislake.plans import report as R
from legislake.plans import sync as Y
from legislake.plans import verify as W
from legislake.plans.ingest import BillIngest, VoteIngest
from legislake.plans.store import Store
from legislake.session import checkpoint_dir, scratch_path
from legislake.sources import docs as D
from legislake.sources.docs import bill_documents, bill_picks, read_table, vote_documents, vote_picks
from legislake.streaming.ingest import StreamingIngest, run_available
from legislake.streaming.progress import DeliveryProgress, count_deliveries


# Ingest plans built in this process, per session and source folder. Building
# the parse plan (analysis of a few hundred expressions) costs about as much as
# running it on small inputs, so jobs of one session share the built plan.
_PLANS: dict[tuple[str, str, str], BillIngest | VoteIngest] = {}


def _plan_key(spark: SparkSession, kind: str, source_dir: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId + ":" + str(id(spark)), kind, source_dir)


def forget_plans() -> None:
    """Drop the shared ingest plans, search indexes and stores, for example after the source tables were rewritten."""
    for plan in _PLANS.values():
        plan.unpersist()
    for index in _POSTINGS.values():
        index.unpersist()
    _PLANS.clear()
    _POSTINGS.clear()
    _STORES.clear()


def bill_ingest_of(spark: SparkSession, source_dir: str) -> BillIngest:
    """The bill ingest plan over `bill_docs`, its parsed documents persisted for reuse."""
    key = _plan_key(spark, "bills", source_dir)
    if key not in _PLANS:
        _PLANS[key] = BillIngest(read_table(spark, source_dir, "bill_docs"))
    return _PLANS[key].persist()


def vote_ingest_of(spark: SparkSession, source_dir: str) -> VoteIngest:
    """The vote ingest plan over `vote_docs`, its parsed files persisted for reuse."""
    key = _plan_key(spark, "votes", source_dir)
    if key not in _PLANS:
        _PLANS[key] = VoteIngest(read_table(spark, source_dir, "vote_docs"))
    return _PLANS[key].persist()


# ---------------------------------------------------------------- scans and parsing


def scan_bill_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bill folder, the current status XML or else the current JSON the ingest parses."""
    return D.scan_bill_files(read_table(spark, source_dir, "bill_docs"))


def scan_vote_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per roll-call folder, the current data.json the ingest parses."""
    return D.scan_vote_files(read_table(spark, source_dir, "vote_docs"))


def read_bill_xml(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current bill status XML parsed with the one schema of both layouts, or its error."""
    docs = BillIngest(read_table(spark, source_dir, "bill_docs")).documents.where(F.col("format") == "xml")
    parsed = B.parse_bill_xml(docs)
    b = F.col("bill")
    has_number = F.coalesce(b["number"], F.lit("")) != ""
    fields = ["number", "type", "billNumber", "billType", "congress", "introducedDate", "updateDate", "originChamber", "title"]
    return parsed.select(
        "path",
        "seq",
        F.when(b.isNotNull(), F.when(has_number, "current").otherwise("legacy")).alias("layout"),
        F.when(b.isNotNull(), F.struct(*[b[f].alias(f) for f in fields])).alias("bill"),
        "error",
    )


def read_vote_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current roll-call file parsed with the explicit vote schema; ballots kept as JSON text."""
    parsed = V.parse_vote_json(VoteIngest(read_table(spark, source_dir, "vote_docs")).documents)
    v = F.col("v")
    ballots = F.transform_values(
        v["votes"],
        lambda k, arr: F.transform(F.coalesce(arr, F.array().cast("array<variant>")), lambda e: F.to_json(e)),
    )
    return parsed.select(
        "path",
        "seq",
        v["vote_id"].alias("vote_id"),
        v["number"].alias("number"),
        v["congress"].alias("congress"),
        v["date"].alias("date"),
        v["chamber"].alias("chamber"),
        v["bill"].alias("bill"),
        F.when(v.isNotNull(), ballots).alias("ballots"),
        "error",
    )


def _parsed_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    return bill_ingest_of(spark, source_dir).normalized


def normalize_bill_xml(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bill row of every picked XML document that parses."""
    n = _parsed_bills(spark, source_dir)
    return n.where((F.col("format") == "xml") & F.col("error").isNull()).select(
        "path",
        "billtype",
        "billnumber",
        "congress",
        "billid",
        "introducedat",
        "summary_date",
        "summary_text",
        "sponsor_bioguide_id",
        "sponsor_name",
        "origin_chamber",
        "policy_area",
        "update_date",
        "latest_action_date",
        "statusat",
        "shorttitle",
        "officialtitle",
        "bill_status",
    )


def normalize_bill_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bill row of every picked JSON document that passes strict parsing and dates."""
    n = _parsed_bills(spark, source_dir)
    passing = (
        (F.col("format") == "json")
        & F.col("error").isNull()
        & ~F.col("bad_date")
        & F.col("billnumber").isNotNull()
        & F.col("congress").isNotNull()
        & F.col("statusat").isNotNull()
    )
    return n.where(passing).select(
        "path",
        "billtype",
        "billnumber",
        "congress",
        "billid",
        "introducedat",
        "summary_date",
        "summary_text",
        "sponsor_name",
        "latest_action_date",
        "statusat",
        "shorttitle",
        "officialtitle",
        "bill_status",
        "sponsor_state",
        "sponsor_party",
    )


def latest_action(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each parsed bill document's latest action by raw date string, before date checks."""
    n = _parsed_bills(spark, source_dir)
    return n.where(F.col("error").isNull() & F.col("derived_raw_date").isNotNull()).select(
        "path", F.col("derived_raw_date").alias("latest_raw_date"), F.col("derived_text").alias("latest_text")
    )


def derive_bill_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The normalized status of every accepted bill document, with the raw status it came from."""
    n = _parsed_bills(spark, source_dir)
    return n.where(F.col("reason").isNull()).select("path", "raw_status", "bill_status")


def official_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """The official title chosen for each parsed XML bill document."""
    n = _parsed_bills(spark, source_dir)
    return n.where((F.col("format") == "xml") & F.col("error").isNull()).select("path", "officialtitle")


def quarantine_invalid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every picked bill document, accepted or with the rule that rejected it."""
    n = _parsed_bills(spark, source_dir)
    return n.select("path", F.col("reason").isNull().alias("accepted"), "reason")


def sidecar_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per folder whose document is the XML, the raw status of the data.json beside it."""
    docs = BillIngest(read_table(spark, source_dir, "bill_docs")).documents
    return B.with_sidecar_status(docs.where(F.col("format") == "xml")).select("folder", "raw_status")


def bill_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill documents the ingest refuses, with the first rule each breaks."""
    return bill_ingest_of(spark, source_dir).rejects


def vote_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll-call files the ingest refuses, with the first rule each breaks."""
    return vote_ingest_of(spark, source_dir).rejects


# ---------------------------------------------------------------- ingested tables


def bill_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bills table of a first full load."""
    return bill_ingest_of(spark, source_dir).bills


def vote_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The votes table of a first full load."""
    return vote_ingest_of(spark, source_dir).votes


def normalize_vote(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vote row of every accepted roll-call file (before matching files by voteid)."""
    n = vote_ingest_of(spark, source_dir).normalized
    return n.where(F.col("reason").isNull()).select("path", *V.VOTE_COLUMNS)


def ingest_bill_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored actions of the accepted bills, in document order, with stable ids."""
    return bill_ingest_of(spark, source_dir).bill_actions


def ingest_bill_cosponsors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cosponsor row per (bill, member); the first listing wins."""
    return bill_ingest_of(spark, source_dir).bill_cosponsors


def ingest_bill_committees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links from accepted XML bills to the committees they were referred to."""
    return bill_ingest_of(spark, source_dir).bill_committees


def ingest_committees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The committee dimension; the last entry per code wins."""
    return bill_ingest_of(spark, source_dir).committees


def ingest_bill_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct legislative subjects of the accepted XML bills."""
    return bill_ingest_of(spark, source_dir).bill_subjects


def ingest_vote_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """One ballot per (vote, member) with a normalized position."""
    return vote_ingest_of(spark, source_dir).vote_members


def vote_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw ballot position key of the accepted roll calls and its stored label."""
    n = vote_ingest_of(spark, source_dir).normalized.where(F.col("reason").isNull())
    keys = n.select(F.explode("ballot_keys").alias("raw_key"))
    return keys.distinct().select("raw_key", position_label(F.col("raw_key")).alias("position"))


def link_latest_action(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accepted bill's pointer to the stored action that is its latest action."""
    w = B.with_latest_action(bill_ingest_of(spark, source_dir).winners)
    return w.select(*B.BILL_KEY, "latest_action_seq")


def dedupe_first_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per child table keeping the first entry per key: entries listed, rows kept, rows dropped."""
    bi = bill_ingest_of(spark, source_dir)
    vi = vote_ingest_of(spark, source_dir)
    w = bi.winners
    listed = [
        ("bill_cosponsors", w.select(F.explode("cosponsors")), bi.bill_cosponsors),
        ("bill_committees", w.select(F.explode("committees")), bi.bill_committees),
        ("bill_subjects", w.select(F.explode("subjects")), bi.bill_subjects),
        ("vote_members", V.member_entries(vi.winners), vi.vote_members),
    ]
    rows = None
    for name, entries, kept in listed:
        part = entries.select(F.lit(name).alias("table_name"), F.lit(1).alias("l"), F.lit(0).alias("k")).unionByName(
            kept.select(F.lit(name).alias("table_name"), F.lit(0).alias("l"), F.lit(1).alias("k"))
        )
        rows = part if rows is None else rows.unionByName(part)
    out = rows.groupBy("table_name").agg(F.sum("l").cast("long").alias("listed"), F.sum("k").cast("long").alias("kept"))
    return out.withColumn("dropped", F.col("listed") - F.col("kept"))


# ---------------------------------------------------------------- analytic queries


def _bills(spark: SparkSession, source_dir: str) -> BillIngest:
    return bill_ingest_of(spark, source_dir)


def recent_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills with the most recent status dates."""
    return A.recent_bills(_bills(spark, source_dir).bills)


def largest_coalitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills with the most stored cosponsors."""
    b = _bills(spark, source_dir)
    return A.largest_coalitions(b.bills, b.bill_cosponsors)


def top_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subjects attached to the most bills."""
    return A.top_subjects(_bills(spark, source_dir).bill_subjects)


def active_committees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Committees linked to the most bills."""
    b = _bills(spark, source_dir)
    return A.active_committees(b.bill_committees, b.committees)


def deepest_histories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills with the longest action histories."""
    b = _bills(spark, source_dir)
    return A.deepest_histories(b.bills, b.bill_actions)


def missing_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills lacking a title, sponsor, summary or policy area."""
    return A.missing_metadata(_bills(spark, source_dir).bills)


def broad_and_busy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills with many cosponsors and actions on many days."""
    b = _bills(spark, source_dir)
    return A.broad_and_busy(b.bills, b.bill_cosponsors, b.bill_actions)


def prolific_sponsors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sponsors with the most bills."""
    return A.prolific_sponsors(_bills(spark, source_dir).bills)


def bipartisan_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills with many Democratic and Republican cosponsors."""
    b = _bills(spark, source_dir)
    return A.bipartisan_bills(b.bills, b.bill_cosponsors)


def policy_area_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill counts per policy area and congress."""
    return A.policy_area_trends(_bills(spark, source_dir).bills)


def vote_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yea and nay counts and margin per vote."""
    return A.vote_tally(vote_ingest_of(spark, source_dir).vote_members)


def widest_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes with the widest yea-nay margin."""
    v = vote_ingest_of(spark, source_dir)
    return A.widest_margins(v.votes, v.vote_members)


def closest_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes with the narrowest yea-nay margin."""
    v = vote_ingest_of(spark, source_dir)
    return A.closest_votes(v.votes, v.vote_members)


def most_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members with the most not-voting ballots."""
    return A.most_absent(vote_ingest_of(spark, source_dir).vote_members)


def bills_with_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest votes on stored bills."""
    return A.bills_with_votes(_bills(spark, source_dir).bills, vote_ingest_of(spark, source_dir).votes)


def party_crossovers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members who most often vote against their party's majority."""
    return A.party_crossovers(vote_ingest_of(spark, source_dir).vote_members)


def recent_committees(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Committees with the most recently active bills."""
    b = _bills(spark, source_dir)
    return A.recent_committees(b.bills, b.bill_committees, b.committees, as_of=as_of)


def recent_close_votes(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The narrowest recent votes."""
    v = vote_ingest_of(spark, source_dir)
    return A.recent_close_votes(v.votes, v.vote_members, as_of=as_of)


# ---------------------------------------------------------------- manifests and change detection

CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _docs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "bill_docs"), read_table(spark, source_dir, "vote_docs")


def corpus_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """SHA-256 of every current fetched file, the manifest the next run compares against."""
    return C.corpus_manifest(*_docs(spark, source_dir))


def manifest_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored manifest's usable rows; unsupported version or algorithm rows act as absent."""
    return C.manifest_store(read_table(spark, source_dir, "file_manifest"))


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each path added, changed, removed or unchanged between the stored manifest and the current files."""
    current = C.corpus_manifest(*_docs(spark, source_dir))
    return C.snapshot_diff(manifest_store(spark, source_dir), current)


def diff_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths per change class between the stored manifest and the current files."""
    return C.diff_summary(snapshot_diff(spark, source_dir))


def changed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Picked bill and vote files that are new or changed against the stored manifest."""
    bill_docs, vote_docs = _docs(spark, source_dir)
    picked = bill_picks(bill_docs).select("path", "seq", "sha256").unionByName(
        vote_picks(vote_docs).select("path", "seq", "sha256")
    )
    return C.changed_files(picked, manifest_store(spark, source_dir)).select("path", "seq", "hash", "status")


def manifest_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The next manifest: stored usable rows updated with the hashes of accepted documents."""
    bi, vi = bill_ingest_of(spark, source_dir), vote_ingest_of(spark, source_dir)
    accepted = bi.outcomes.where("accepted").select("path", "sha256").unionByName(
        vi.outcomes.where("accepted").select("path", "sha256")
    )
    return C.manifest_refresh(manifest_store(spark, source_dir), accepted)


def run_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate, changed, skipped, processed and failed counts per kind and congress, with totals.

    One run of both kinds against all usable manifest rows; only new or
    changed documents are parsed to learn whether they would be accepted.
    """
    bill_docs, vote_docs = _docs(spark, source_dir)
    return P.run_statistics(bill_docs, vote_docs, manifest_store(spark, source_dir)).select(
        "kind", "congress", "candidates", "changed", "skipped", "processed", "failed", "has_writes"
    )


def congress_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled run, votes then bills, stored in the shared folder with its manifests; its run statistics."""
    bill_docs, vote_docs = _docs(spark, source_dir)
    stats, _, _ = P.congress_sync(
        spark, bill_docs, vote_docs, read_table(spark, source_dir, "file_manifest"), store_root=scratch_path(spark, "sync")
    )
    return stats


# Stores that scheduled runs filled in this process, per session and source folder.
_STORES: dict[tuple[str, str, str], Store] = {}


def _synced_store(spark: SparkSession, source_dir: str) -> Store:
    """A store after quarterly runs over the fetched files; runs it has finished are not repeated."""
    key = _plan_key(spark, "store", source_dir)
    if key not in _STORES:
        _STORES[key] = Y.open_store(spark, scratch_path(spark, "store"))
    Y.scheduled_runs(_STORES[key], *_docs(spark, source_dir))
    return _STORES[key]


def stored_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarterly runs over a new store: per run, every bill and vote it inserted, updated or read again unchanged."""
    return Y.recorded(_synced_store(spark, source_dir), "changes")


def search_index_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per quarterly run, every bill and vote whose entries in the stored search indexes it had to write."""
    return Y.indexed(_synced_store(spark, source_dir))


def verify_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record that quarterly runs left different from a fresh load of all files.

    The runs wait for each other, so the fresh load is made beside them.
    """
    checkpoint_dir(spark)

    def load() -> DataFrame:
        fresh = _all_tables(spark, source_dir) | {"vote_members": vote_ingest_of(spark, source_dir).ballots}
        return W.record_sums(fresh).checkpoint()

    with ThreadPoolExecutor(1) as pool:
        fresh = pool.submit(load)
        stored = W.record_sums(Y.stored_tables(_synced_store(spark, source_dir)))
        return W.drift_of_sums(stored, fresh.result())


def incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bills table after monthly incremental runs over the fetched bill files.

    Computed by replaying the monthly runs in one plan (`pipeline.monthly_history`),
    which gives the same tables as running the months one after another.
    """
    history = P.monthly_history(read_table(spark, source_dir, "bill_docs"), read_table(spark, source_dir, "file_manifest"))
    return history.tables()["bills"].select(
        "billtype",
        "billnumber",
        "congress",
        "billid",
        "introducedat",
        "update_date",
        "bill_status",
        "statusat",
        "shorttitle",
        "officialtitle",
        "summary_text",
    )


# ---------------------------------------------------------------- merges and maintenance


def _split_bills(spark: SparkSession, source_dir: str) -> tuple[BillIngest, BillIngest]:
    """Stored state (rows fetched before the cutoff) and batch (documents current since it)."""
    docs = read_table(spark, source_dir, "bill_docs")
    cut = F.lit(CUTOFF)
    stored = BillIngest(docs.where(F.col("fetched_at") < cut)).persist()
    batch = BillIngest(docs, picked=bill_documents(docs).where(F.col("fetched_at") >= cut)).persist()
    return stored, batch


def _split_votes(spark: SparkSession, source_dir: str) -> tuple[VoteIngest, VoteIngest]:
    docs = read_table(spark, source_dir, "vote_docs")
    cut = F.lit(CUTOFF)
    stored = VoteIngest(docs.where(F.col("fetched_at") < cut)).persist()
    batch = VoteIngest(docs, picked=vote_documents(docs).where(F.col("fetched_at") >= cut)).persist()
    return stored, batch


def upsert_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored bills merged with the batch of documents current since the cutoff."""
    stored, batch = _split_bills(spark, source_dir)
    return M.upsert_bills(stored.bills, batch.bills).select(
        "billtype",
        "billnumber",
        "congress",
        "billid",
        "introducedat",
        "summary_text",
        "shorttitle",
        "officialtitle",
        "bill_status",
        "statusat",
        "update_date",
    )


def upsert_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored votes merged with the batch of files current since the cutoff; the batch wins."""
    stored, batch = _split_votes(spark, source_dir)
    return M.upsert_votes(stored.votes, batch.votes).select(
        "voteid", "congress", "votenumber", "votedate", "question", "result", "chamber", "votetype", "bill_type", "bill_number"
    )


def replace_children(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows per parent after replacing the children of every reloaded bill and vote."""
    sb, bb = _split_bills(spark, source_dir)
    sv, bv = _split_votes(spark, source_dir)
    bill_parents = bb.bills.select(*B.BILL_KEY)
    all_bills = sb.bills.select(*B.BILL_KEY).unionByName(bill_parents).distinct()
    bill_key = F.concat_ws("-", F.col("congress").cast("string"), "billtype", F.col("billnumber").cast("string"))
    parts = []
    for name in ["bill_actions", "bill_cosponsors", "bill_committees", "bill_subjects"]:
        merged = M.replace_children(sb.tables()[name], bb.tables()[name], bill_parents, B.BILL_KEY)
        counts = merged.groupBy(*B.BILL_KEY).agg(F.count(F.lit(1)).alias("children"))
        parts.append(
            all_bills.join(counts, B.BILL_KEY, "left").select(
                F.lit(name).alias("table_name"), bill_key.alias("parent_key"), F.coalesce("children", F.lit(0)).alias("children")
            )
        )
    vote_parents = bv.votes.select("voteid")
    merged = M.replace_children(sv.vote_members, bv.vote_members, vote_parents, ["voteid"])
    counts = merged.groupBy("voteid").agg(F.count(F.lit(1)).alias("children"))
    all_votes = sv.votes.select("voteid").unionByName(vote_parents).distinct()
    parts.append(
        all_votes.join(counts, "voteid", "left").select(
            F.lit("vote_members").alias("table_name"),
            F.col("voteid").alias("parent_key"),
            F.coalesce("children", F.lit(0)).alias("children"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("children", F.col("children").cast("long"))


def upsert_committees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored committees merged with the entries of documents current since the cutoff."""
    stored, batch = _split_bills(spark, source_dir)
    return M.upsert_committees(stored.committees, B.committee_entries(batch.winners))


def backfill_committees(spark: SparkSession, source_dir: str) -> DataFrame:
    """The committee dimension filled from the old bridge layout that still stored names."""
    legacy = read_table(spark, source_dir, "committee_links_legacy")
    return M.backfill_committees(bill_ingest_of(spark, source_dir).committees, legacy)


def _all_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {**bill_ingest_of(spark, source_dir).tables(), **vote_ingest_of(spark, source_dir).tables()}


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, required-value and reference breaches over the eight ingested tables."""
    return K.constraint_violations(_all_tables(spark, source_dir))


def cascade_delete(spark: SparkSession, source_dir: str, committees: list[str] = ()) -> DataFrame:
    """Rows purged per table for bills and votes whose files were removed, with their dependents."""
    removed = snapshot_diff(spark, source_dir).where(F.col("change") == "removed").select("path")
    billtype, billnumber, congress = M.bill_key_of_path(F.col("path"))
    deleted_bills = removed.select(
        billtype.alias("billtype"), billnumber.alias("billnumber"), congress.alias("congress")
    ).where(F.col("billtype").isNotNull()).distinct()
    deleted_votes = removed.select(M.vote_id_of_path(F.col("path")).alias("voteid")).where(F.col("voteid").isNotNull()).distinct()
    deleted_committees = spark.createDataFrame([(c,) for c in committees], "committee_code string")
    _, counts = M.cascade_delete(_all_tables(spark, source_dir), deleted_bills, deleted_votes, deleted_committees)
    return counts


def write_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the eight tables partitioned by congress in a new folder; rows stored per table and congress."""
    return P.stored_counts(_stored(spark, source_dir))


def _stored(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eight tables written to a new folder, partitioned by congress, and read from there."""
    root = scratch_path(spark, "tables")
    tables = _all_tables(spark, source_dir) | {"vote_members": vote_ingest_of(spark, source_dir).ballots}
    votes = {name: tables[name] for name in ("votes", "vote_members")}
    with ThreadPoolExecutor(2) as pool:  # the two kinds share no files
        for job in [pool.submit(P.write_tables, part, root) for part in ({n: t for n, t in tables.items() if n not in votes}, votes)]:
            job.result()
    return {name: spark.read.schema(t.schema).parquet(f"{root}/{name}") for name, t in tables.items()}


# ---------------------------------------------------------------- reports and records


def explore_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All exploration queries over the stored tables: one row per query and result row."""
    return R.explore_report(_stored(spark, source_dir), scratch_path(spark, "report"))


def bill_dossiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One complete record per bill, with all its actions, cosponsors, committees, subjects and votes."""
    return N.bill_dossiers(_all_tables(spark, source_dir))


def member_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per member: bills, attendance and ballots against their own party."""
    return N.member_profiles(_all_tables(spark, source_dir))


def bill_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many bills of each congress reached each stage, and how soon after introduction."""
    b = _bills(spark, source_dir)
    return N.bill_progress(b.bills, b.bill_actions)


def bill_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each bill's status, dates and titles changed over all fetched versions."""
    return N.bill_history(read_table(spark, source_dir, "bill_docs"))


def cosponsor_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members ranked by the support their bills draw from well supported members."""
    b = _bills(spark, source_dir)
    return I.cosponsor_influence(b.bills, b.bill_cosponsors)


# ---------------------------------------------------------------- full-text search

# Example searches: a four-word bill search and a two-word vote search.
BILL_EXAMPLE_QUERY = "clean energy tax credit"
VOTE_EXAMPLE_QUERY = "cloture nomination"
# Queries of the general search jobs, using phrases, alternatives and negation.
BILL_SEARCH_QUERY = '"public law" or tariff programs -veto'
VOTE_SEARCH_QUERY = 'motion or "suspend the rules" -quorum'


_POSTINGS: dict[tuple[str, str, str], DataFrame] = {}


def _postings_of(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """The search index of bills or votes, built once per session and folder and kept persisted."""
    key = _plan_key(spark, kind, source_dir)
    if key not in _POSTINGS:
        if kind == "bills":
            _POSTINGS[key] = S.bill_postings(bill_ingest_of(spark, source_dir).bills)
        else:
            _POSTINGS[key] = S.vote_postings(vote_ingest_of(spark, source_dir).votes)
    return _POSTINGS[key].persist()


def bill_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted positional search terms of every ingested bill."""
    return _postings_of(spark, source_dir, "bills")


def vote_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted positional search terms of every ingested vote."""
    return _postings_of(spark, source_dir, "votes")


def _key_text(key: list[str]) -> F.Column:
    return F.concat_ws("-", *[F.col(k).cast("string") for k in key])


def text_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bills and votes matching the general search queries, with the clause each matched."""
    bills = bill_ingest_of(spark, source_dir).bills
    votes = vote_ingest_of(spark, source_dir).votes
    bm = S.text_match(bill_postings(spark, source_dir), S.query_terms(spark, BILL_SEARCH_QUERY), S.BILL_KEY)
    vm = S.text_match(vote_postings(spark, source_dir), S.query_terms(spark, VOTE_SEARCH_QUERY), ["voteid"])
    return bm.select(F.lit("bill").alias("kind"), _key_text(["congress", "billtype", "billnumber"]).alias("doc_key"), "clause").unionByName(
        vm.select(F.lit("vote").alias("kind"), F.col("voteid").alias("doc_key"), "clause")
    )


def text_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cover-density rank of every bill and vote matching the general search queries."""
    out = []
    for kind, p, query, key in [
        ("bill", bill_postings(spark, source_dir), BILL_SEARCH_QUERY, S.BILL_KEY),
        ("vote", vote_postings(spark, source_dir), VOTE_SEARCH_QUERY, ["voteid"]),
    ]:
        terms = S.query_terms(spark, query)
        ranked = S.text_rank(p, terms, S.text_match(p, terms, key), key, S.rank_width(query))
        shown = ["congress", "billtype", "billnumber"] if kind == "bill" else key
        out.append(ranked.select(F.lit(kind).alias("kind"), _key_text(shown).alias("doc_key"), "rank"))
    return out[0].unionByName(out[1])


def search_bills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked bill search for the general bill query, at most 50 rows."""
    bills = bill_ingest_of(spark, source_dir).bills
    return S.search_bills(bills, bill_postings(spark, source_dir), BILL_SEARCH_QUERY)


def search_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked vote search for the general vote query, at most 50 rows."""
    votes = vote_ingest_of(spark, source_dir).votes
    return S.search_votes(votes, vote_postings(spark, source_dir), VOTE_SEARCH_QUERY)


def search_bills_example(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four-word example bill search, no filters, 20 rows."""
    bills = bill_ingest_of(spark, source_dir).bills
    return S.search_bills(bills, bill_postings(spark, source_dir), BILL_EXAMPLE_QUERY, None, None, 20)


def search_votes_example(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two-word example vote search, no filters, 20 rows."""
    votes = vote_ingest_of(spark, source_dir).votes
    return S.search_votes(votes, vote_postings(spark, source_dir), VOTE_EXAMPLE_QUERY, None, None, 20)


# ---------------------------------------------------------------- corpus and image catalog


def sanitize_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rendered note's HTML cleaned against the allow-list."""
    return T.sanitize_corpus(read_table(spark, source_dir, "rendered_notes"))


def sanitize_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection, how many notes cleaning changed and how much it removed."""
    notes = read_table(spark, source_dir, "rendered_notes")
    return T.sanitize_audit(notes, T.sanitize_corpus(notes))


def removed_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per collection and tag, the elements HTML cleaning removed from the rendered notes."""
    return T.removed_tags(read_table(spark, source_dir, "rendered_notes"))


def thumbnail_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog images selected for thumbnails, with output format and path."""
    return T.thumbnail_worklist(read_table(spark, source_dir, "image_catalog"))


def thumbnail_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thumbnail size of every decodable catalog image at 400 pixels wide."""
    return T.thumbnail_sizes(read_table(spark, source_dir, "image_catalog"))


def thumbnail_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The thumbnail batch: selected images with path, format and size."""
    return T.thumbnail_plan(read_table(spark, source_dir, "image_catalog"))


# ---------------------------------------------------------------- streaming


def _stream_table(spark: SparkSession, source_dir: str, table: str, kind: str) -> StreamingIngest:
    """Consume a fetched-file table as a stream into fresh state; returns the ingest holding the state."""
    ingest = StreamingIngest(scratch_path(spark, f"stream-{kind}"), kind=kind)
    location = f"{source_dir.rstrip('/')}/{table}.parquet*"
    run_available(spark, location, ingest, scratch_path(spark, f"stream-{kind}-checkpoint"))
    return ingest


def streaming_bill_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bills table after consuming `bill_docs` as an append-only stream."""
    ingest = _stream_table(spark, source_dir, "bill_docs", "bills")
    return ingest.table(spark, "bills").select(
        "billtype",
        "billnumber",
        "congress",
        "billid",
        "introducedat",
        "bill_status",
        "statusat",
        "shorttitle",
        "officialtitle",
        "latest_action_date",
    )


def streaming_vote_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The votes table after consuming `vote_docs` as an append-only stream."""
    ingest = _stream_table(spark, source_dir, "vote_docs", "votes")
    return ingest.table(spark, "votes").select(
        "voteid", "congress", "votenumber", "votedate", "question", "result", "chamber", "votetype"
    )


def stream_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery of bill or vote files: rows read, versions advanced and documents applied."""
    reports = []
    for kind, docs, deliveries in [("bills", "bill_docs", "bill_deliveries"), ("votes", "vote_docs", "vote_deliveries")]:
        progress = DeliveryProgress(read_table(spark, source_dir, docs), scratch_path(spark, f"progress-{kind}"), kind)
        count_deliveries(spark, f"{source_dir.rstrip('/')}/{deliveries}.parquet*", progress, scratch_path(spark, f"progress-{kind}-checkpoint"))
        reports.append(progress.report(spark))
    return reports[0].unionByName(reports[1])


def thumbnail_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selected catalog images left out of the thumbnail plan: unsupported format or no usable size."""
    return T.thumbnail_problems(read_table(spark, source_dir, "image_catalog"))


def manifest_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored manifest rows ignored for an unsupported version or algorithm; their files count as new."""
    return C.manifest_rejects(read_table(spark, source_dir, "file_manifest"))


def search_postings_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every search term with the number of bills or votes that hold it, per index."""
    def terms(postings: DataFrame, index: str, key: list[str]) -> DataFrame:
        held = postings.select("lexeme", *key).distinct()
        return held.groupBy("lexeme").agg(F.count("*").alias("documents")).select(F.lit(index).alias("index"), "lexeme", "documents")

    return terms(bill_postings(spark, source_dir), "bills", M.BILL_KEY).unionByName(terms(vote_postings(spark, source_dir), "votes", ["voteid"]))


def migrate_committee_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The old committee links in the new layout, as stored.

    The committee dimension is written first. Links without a code or without a stored bill
    are set aside in a table of their own.
    """
    legacy = read_table(spark, source_dir, "committee_links_legacy")
    bills = bill_ingest_of(spark, source_dir).bills.select(*M.BILL_KEY).distinct()
    root = scratch_path(spark, "committee-links")
    backfill_committees(spark, source_dir).write.parquet(f"{root}/committees")
    M.legacy_bridge(legacy).join(bills, M.BILL_KEY, "left_semi").write.parquet(f"{root}/bill_committees")
    uncoded = legacy.where("committee_code IS NULL").select(*M.BILL_KEY, "committee_code")
    M.legacy_bridge(legacy).join(bills, M.BILL_KEY, "left_anti").unionByName(uncoded).write.parquet(f"{root}/refused")
    return spark.read.parquet(f"{root}/bill_committees")
