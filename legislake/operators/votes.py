"""Roll-call files to vote rows and member ballots.

Ballots are kept as `variant` entries so an object, a string marker such as
`VP`, a null and a stray number stay distinguishable. Validation, the vote row
and the ballot list are all column expressions over the parsed row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legislake.functions import decode_utf8, empty_to_null, json_texts_are_strings, parse_date, vote_position
from legislake.sources import schemas as S

VOTE_COLUMNS = [
    "voteid",
    "bill_type",
    "bill_number",
    "congress",
    "votenumber",
    "votedate",
    "question",
    "result",
    "votesession",
    "chamber",
    "source_url",
    "votetype",
]


def parse_vote_json(files: DataFrame) -> DataFrame:
    """Add `v` (the parsed roll call, NULL on failure) and `error`."""
    text, valid = decode_utf8("content")
    j = F.from_json(text, S.JSON_VOTE, S.PARSE_OPTIONS)
    error = (
        F.when(~valid, F.lit("not UTF-8"))
        .when(j.isNull() | j[S.CORRUPT].isNotNull(), F.lit("malformed JSON"))
        .when(~json_texts_are_strings(text, S.JSON_VOTE, S.CORRUPT), F.lit("a text field holds another type"))
    )
    return files.withColumn("error", error).withColumn("v", F.when(F.col("error").isNull(), j))


def _ballot_entries(votes: Column) -> Column:
    """Flatten `votes` into `(raw_key, pos, kind, entry)` structs, `kind` from the variant's schema."""
    per_key = F.transform(
        F.map_entries(F.coalesce(votes, F.create_map().cast("map<string,array<variant>>"))),
        lambda kv: F.transform(
            F.coalesce(kv["value"], F.array().cast("array<variant>")),
            lambda e, i: F.struct(
                kv["key"].alias("raw_key"),
                i.alias("pos"),
                F.coalesce(F.schema_of_variant(e), F.lit("VOID")).alias("kind"),
                e.alias("entry"),
            ),
        ),
    )
    return F.flatten(per_key)


def _is_scalar_number(kind: Column) -> Column:
    return ~(kind.startswith("OBJECT") | (kind == "STRING") | (kind == "VOID") | kind.startswith("ARRAY"))


def normalize_votes(parsed: DataFrame) -> DataFrame:
    """One row per parsed roll-call file: the vote columns, its ballot entries and `reason`."""
    v = F.col("v")
    entries = _ballot_entries(v["votes"])
    bad_ballot = F.exists(entries, lambda b: _is_scalar_number(b["kind"]))
    votedate, bad_date = parse_date(v["date"])
    bill_type = F.when(F.coalesce(v["bill"]["type"], F.lit("")) != "", v["bill"]["type"]).otherwise(v["bill_type"])
    top_congress = F.when(F.coalesce(v["congress"], F.lit(0)) != 0, v["congress"])
    bill_congress = F.when(F.coalesce(v["bill"]["congress"], F.lit(0)) != 0, v["bill"]["congress"])
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("parse"))
        .when(bad_ballot, F.lit("bad_ballot"))
        .when(bad_date, F.lit("bad_date"))
        .when(F.coalesce(v["vote_id"], F.lit("")) == "", F.lit("no_vote_id"))
    )
    return parsed.select(
        "folder",
        F.col("congress").alias("path_congress"),
        "year",
        "path",
        "seq",
        "fetched_at",
        *[c for c in ("sha256",) if c in parsed.columns],
        "error",
        v["vote_id"].alias("voteid"),
        empty_to_null(bill_type).alias("bill_type"),
        F.when(F.coalesce(v["bill"]["number"], F.lit(0)) != 0, v["bill"]["number"]).alias("bill_number"),
        F.coalesce(top_congress, bill_congress).alias("congress"),
        F.when(F.coalesce(v["number"], F.lit(0)) != 0, v["number"]).alias("votenumber"),
        votedate.alias("votedate"),
        empty_to_null(v["question"]).alias("question"),
        empty_to_null(v["result"]).alias("result"),
        empty_to_null(v["session"]).alias("votesession"),
        empty_to_null(v["chamber"]).alias("chamber"),
        empty_to_null(v["source_url"]).alias("source_url"),
        empty_to_null(v["type"]).alias("votetype"),
        entries.alias("ballots"),
        F.map_keys(F.coalesce(v["votes"], F.create_map().cast("map<string,array<variant>>"))).alias("ballot_keys"),
        reason.alias("reason"),
    )


def accepted_votes(normalized: DataFrame) -> DataFrame:
    """The winning accepted file per voteid: greatest (congress, path)."""
    ok = normalized.where(F.col("reason").isNull())
    cols = [c for c in ok.columns if c != "voteid"]
    best = F.max_by(F.struct(*cols), F.struct("congress", "path"))
    return ok.groupBy("voteid").agg(best.alias("w")).select("voteid", "w.*")


def votes_table(winners: DataFrame) -> DataFrame:
    return winners.select(*VOTE_COLUMNS)


def member_entries(winners: DataFrame) -> DataFrame:
    """Ballot entries of the winning files that name a member: objects with a non-empty id."""
    ex = winners.select("voteid", "congress", F.explode("ballots").alias("b")).where(F.col("b.kind").startswith("OBJECT"))
    e = F.col("b.entry")
    return ex.select(
        "voteid",
        "congress",
        F.try_variant_get(e, "$.id", "string").alias("bioguide_id"),
        F.try_variant_get(e, "$.display_name", "string").alias("display_name"),
        F.try_variant_get(e, "$.party", "string").alias("party"),
        F.try_variant_get(e, "$.state", "string").alias("state"),
        F.col("b.raw_key").alias("raw_key"),
        F.col("b.pos").alias("pos"),
    ).where(F.coalesce(F.col("bioguide_id"), F.lit("")) != "")


def ballots_table(winners: DataFrame) -> DataFrame:
    """One ballot per (voteid, member), with its vote's congress; the smallest (raw key, position) wins a repeat."""
    entries = member_entries(winners)
    first = F.min_by(F.struct("display_name", "party", "state", "raw_key"), F.struct("raw_key", "pos"))
    return (
        entries.groupBy("voteid", "bioguide_id")
        .agg(first.alias("m"), F.any_value("congress").alias("congress"))
        .select(
            "voteid",
            "bioguide_id",
            empty_to_null(F.col("m.display_name")).alias("display_name"),
            empty_to_null(F.col("m.party")).alias("party"),
            empty_to_null(F.col("m.state")).alias("state"),
            vote_position(F.col("m.raw_key")).alias("position"),
            "congress",
        )
    )
