"""Bill documents to bill rows and child rows.

`normalize_bill_documents` turns the per-folder documents of
`sources.docs.bill_documents` into one nested row per document: the bill's
columns, its actions, cosponsors, committee entries and subjects as arrays in
document order, and `reason`, NULL for an accepted document. Everything order
dependent (latest action, first sponsor, official title, the latest-action
link) is computed with array functions inside the row, so no shuffle is
needed until documents are matched by bill key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legislake.functions import (
    bill_status,
    decode_utf8,
    display_name,
    empty_to_null,
    original_cosponsor_flag,
    parse_date,
    parse_int,
)
from legislake.functions.scalars import holds_texts, only_variants
from legislake.sources import schemas as S
from legislake.sources.docs import BILL_TYPES

BILL_KEY = ["billtype", "billnumber", "congress"]

BILL_COLUMNS = [
    "billtype",
    "billnumber",
    "congress",
    "billid",
    "introducedat",
    "summary_date",
    "summary_text",
    "sponsor_bioguide_id",
    "sponsor_name",
    "sponsor_state",
    "sponsor_party",
    "origin_chamber",
    "policy_area",
    "update_date",
    "latest_action_id",
    "latest_action_date",
    "bill_status",
    "statusat",
    "shorttitle",
    "officialtitle",
]

def _nz(c: Column) -> Column:
    """NULL as ''; an absent text field of a document counts as empty."""
    return F.coalesce(c, F.lit(""))


def _arr(c: Column) -> Column:
    """A NULL list (absent or empty XML container, JSON null) as an empty one."""
    return F.coalesce(c, F.array())


def latest_raw_action(actions: Column, date_field: str, text_field: str) -> Column:
    """Arg-max over the raw date strings of an action list, before any date check.

    Empty dates are ignored; the greatest string wins, compared as text; among
    equal strings the first in document order stays. Returns a struct
    `(raw_date, text)`, both NULL when no action has a date.
    """
    init = F.struct(F.lit(None).cast("string").alias("raw_date"), F.lit(None).cast("string").alias("text"))

    def step(acc: Column, a: Column) -> Column:
        d = _nz(a[date_field])
        better = (d != "") & (acc["raw_date"].isNull() | (d > acc["raw_date"]))
        return F.when(better, F.struct(d.alias("raw_date"), _nz(a[text_field]).alias("text"))).otherwise(acc)

    return F.aggregate(_arr(actions), init, step)


def official_title(titles: Column, short_title: Column) -> Column:
    """The first title typed `Official Title…` (case-sensitive), else the short title; '' is NULL."""
    first = F.get(F.filter(_arr(titles), lambda t: _nz(t["titleType"]).startswith("Official Title")), 0)
    return empty_to_null(F.coalesce(empty_to_null(first["title"]), short_title))


def parse_bill_xml(docs: DataFrame) -> DataFrame:
    """Parse XML documents with one superset schema for both layouts.

    Adds `bill` (the parsed `<bill>` element) and `error` (NULL when the
    document is well-formed UTF-8 XML, else a message; `bill` is then NULL).
    """
    text, valid = decode_utf8("content")
    parsed = docs.withColumns({"_x": F.from_xml(text, S.XML_BILL_STATUS, S.XML_OPTIONS), "_utf8": valid})
    error = (
        F.when(~F.col("_utf8"), F.lit("not UTF-8"))
        .when(F.col("_x").isNull() | F.col(f"_x.{S.CORRUPT}").isNotNull(), F.lit("malformed XML"))
    )
    cols = [c for c in docs.columns]
    return parsed.select(
        *cols, error.alias("error"), F.when(error.isNull(), F.col("_x.bill")).alias("bill")
    )


def _texts(c: Column, kind: T.DataType) -> Column:
    """Variants read in place of a type's text fields, as that type."""
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda e: _texts(e, kind.elementType))
    if isinstance(kind, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_texts(c[f.name], f.dataType).alias(f.name) for f in kind]))
    return F.try_variant_get(c, "$", "string")


def parse_bill_json(docs: DataFrame, field: str = "content") -> DataFrame:
    """Parse bill JSON documents with the explicit bill schema.

    Adds `doc` and `error` (NULL when the bytes are UTF-8 JSON of the bill
    shape, with strings or nulls in its text fields; a leading byte-order mark is
    allowed). Text fields are read as variants, which keep their types.
    """
    text, valid = decode_utf8(field)
    fields = T.StructType([f for f in S.JSON_BILL if f.name != S.CORRUPT])
    kinds = only_variants(fields)
    schema = T.StructType([*kinds, S.JSON_BILL[S.CORRUPT]])
    parsed = docs.withColumns({"_j": F.from_json(text, schema, S.PARSE_OPTIONS), "_utf8": valid})
    j = F.col("_j")
    error = (
        F.when(~F.col("_utf8"), F.lit("not UTF-8"))
        .when(j.isNull() | j[S.CORRUPT].isNotNull(), F.lit("malformed JSON"))
        .when(~holds_texts(j, kinds), F.lit("a text field holds another type"))
    )
    parsed = parsed.withColumn("error", error)
    return parsed.select(*docs.columns, "error", F.when(F.col("error").isNull(), _texts(j, fields)).alias("doc"))


def with_sidecar_status(docs: DataFrame) -> DataFrame:
    """Adds `raw_status`, the `status` of the bill JSON in `sidecar`; '' when that is absent, null or does not parse."""
    parsed = parse_bill_json(docs, "sidecar")
    return parsed.select(*docs.columns, _nz(F.col("doc.status")).alias("raw_status"))


def action_id(billtype: Column, billnumber: Column, congress: Column, action_seq: Column) -> Column:
    """A 64-bit action id determined by the bill key and the action's position.

    Bills in the covered ranges get a packed id (congress, type, number and
    position in disjoint bit fields), which is unique by construction and never
    negative. Any other key gets a negative 64-bit hash of the same values, so
    the two kinds cannot meet.
    """
    type_index = F.array_position(F.array(*[F.lit(t) for t in BILL_TYPES]), billtype) - 1
    in_range = (
        (congress >= 0) & (congress < 512) & (type_index >= 0) & (billnumber >= 0) & (action_seq >= 0) & (action_seq < (1 << 20))
    )
    packed = (
        F.shiftleft(congress.cast("long"), 54)
        .bitwiseOR(F.shiftleft(type_index.cast("long"), 51))
        .bitwiseOR(F.shiftleft(billnumber.cast("long"), 20))
        .bitwiseOR(action_seq.cast("long"))
    )
    hashed = F.xxhash64(billtype, billnumber, congress, action_seq).bitwiseOR(F.lit(-(1 << 63)))
    return F.when(in_range, packed).otherwise(hashed)


def _xml_rows(parsed: DataFrame) -> DataFrame:
    b = F.col("bill")
    has_number = _nz(b["number"]) != ""
    la = b["latestAction"]
    # Intermediate values used several times are projected once, in stages.
    parsed = parsed.withColumn("_derived", latest_raw_action(b["actions"]["item"], "actionDate", "text"))
    parsed = parsed.withColumns(
        {
            "_type_raw": F.when(_nz(b["type"]) != "", b["type"]).otherwise(_nz(b["billType"])),
            "_billnumber": parse_int(F.when(has_number, b["number"]).otherwise(_nz(b["billNumber"]))),
            "_congress": parse_int(_nz(b["congress"])),
            "_latest_raw": F.when(_nz(la["actionDate"]) != "", la["actionDate"]).otherwise(
                _nz(F.col("_derived.raw_date"))
            ),
            "_latest_text": F.when(_nz(la["text"]) != "", la["text"]).otherwise(_nz(F.col("_derived.text"))),
            "_introduced": parse_date(b["introducedDate"])[0],
        }
    )
    parsed = parsed.withColumn("_latest_date", parse_date("_latest_raw")[0])
    type_raw = F.col("_type_raw")
    billtype = F.lower(type_raw)
    billnumber = F.col("_billnumber")
    congress = F.col("_congress")
    latest_raw = F.col("_latest_raw")
    latest_text = F.col("_latest_text")
    introduced = F.col("_introduced")
    latest_date = F.col("_latest_date")
    summary = F.get(_arr(b["summaries"]["billSummaries"]["item"]), 0)
    sponsor = F.get(_arr(b["sponsors"]["item"]), 0)

    def action(a: Column, i: Column) -> Column:
        return F.struct(
            i.alias("action_seq"),
            parse_date(a["actionDate"])[0].alias("acted_at"),
            empty_to_null(a["text"]).alias("action_text"),
            empty_to_null(a["type"]).alias("action_type"),
            empty_to_null(a["actionCode"]).alias("action_code"),
            empty_to_null(a["sourceSystem"]["code"]).alias("source_system_code"),
        )

    def cosponsor(c: Column, i: Column) -> Column:
        return F.struct(
            i.alias("pos"),
            _nz(c["bioguideId"]).alias("bioguide_id"),
            empty_to_null(c["fullName"]).alias("full_name"),
            empty_to_null(c["state"]).alias("state"),
            empty_to_null(c["party"]).alias("party"),
            parse_date(c["sponsorshipDate"])[0].alias("sponsorship_date"),
            original_cosponsor_flag(c["isOriginalCosponsor"]).alias("is_original_cosponsor"),
        )

    def committee(c: Column, i: Column) -> Column:
        return F.struct(
            i.alias("pos"),
            _nz(c["systemCode"]).alias("committee_code"),
            empty_to_null(c["name"]).alias("committee_name"),
            empty_to_null(c["chamber"]).alias("chamber"),
        )

    return parsed.select(
        "folder",
        F.col("congress").alias("path_congress"),
        "path",
        "seq",
        "format",
        "fetched_at",
        *[c for c in ("sha256",) if c in parsed.columns],
        "error",
        F.when(F.col("error").isNull(), F.when(has_number, "current").otherwise("legacy")).alias("layout"),
        billtype.alias("billtype"),
        billnumber.alias("billnumber"),
        congress.alias("congress"),
        F.concat_ws("-", congress.cast("string"), F.upper(type_raw), billnumber.cast("string")).alias("billid"),
        introduced.alias("introducedat"),
        empty_to_null(summary["lastSummaryUpdateDate"]).alias("summary_date"),
        empty_to_null(summary["text"]).alias("summary_text"),
        empty_to_null(sponsor["bioguideId"]).alias("sponsor_bioguide_id"),
        empty_to_null(sponsor["fullName"]).alias("sponsor_name"),
        empty_to_null(sponsor["state"]).alias("sponsor_state"),
        empty_to_null(sponsor["party"]).alias("sponsor_party"),
        empty_to_null(b["originChamber"]).alias("origin_chamber"),
        empty_to_null(b["subjects"]["policyArea"]["name"]).alias("policy_area"),
        parse_date(b["updateDate"])[0].alias("update_date"),
        F.col("_derived.raw_date").alias("derived_raw_date"),
        _nz(F.col("_derived.text")).alias("derived_text"),
        F.when(latest_raw != "", latest_raw).alias("latest_raw_date"),
        latest_text.alias("latest_text"),
        latest_date.alias("latest_action_date"),
        F.col("raw_status"),
        bill_status(F.col("raw_status"), latest_text).alias("bill_status"),
        F.coalesce(latest_date, introduced).alias("statusat"),
        empty_to_null(b["title"]).alias("shorttitle"),
        official_title(b["titles"]["item"], b["title"]).alias("officialtitle"),
        F.lit(False).alias("bad_date"),
        F.transform(_arr(b["actions"]["item"]), action).alias("actions"),
        F.filter(F.transform(_arr(b["cosponsors"]["item"]), cosponsor), lambda c: c["bioguide_id"] != "").alias(
            "cosponsors"
        ),
        F.filter(F.transform(_arr(b["committees"]["item"]), committee), lambda c: c["committee_code"] != "").alias(
            "committees"
        ),
        F.filter(
            F.transform(_arr(b["subjects"]["legislativeSubjects"]["item"]), lambda s: _nz(s["name"])), lambda s: s != ""
        ).alias("subjects"),
    )


def _json_rows(parsed: DataFrame) -> DataFrame:
    d = F.col("doc")
    actions = _arr(d["actions"])
    parsed = parsed.withColumn("_derived", latest_raw_action(actions, "acted_at", "text"))

    def date_struct(c: Column) -> Column:
        value, bad = parse_date(c)
        return F.struct(value.alias("d"), bad.alias("bad"))

    parsed = parsed.withColumns(
        {
            "_billnumber": parse_int(_nz(d["number"])),
            "_congress": parse_int(_nz(d["congress"])),
            "_introduced": date_struct(d["introduced_at"]),
            "_status_at": date_struct(d["status_at"]),
            "_latest": date_struct(F.col("_derived.raw_date")),
            "_action_bad": F.exists(actions, lambda a: (_nz(a["acted_at"]) == "") | parse_date(a["acted_at"])[1]),
        }
    )
    billnumber = F.col("_billnumber")
    congress = F.col("_congress")
    derived = F.col("_derived")
    introduced, introduced_bad = F.col("_introduced.d"), F.col("_introduced.bad")
    status_at, status_at_bad = F.col("_status_at.d"), F.col("_status_at.bad")
    latest_date, latest_bad = F.col("_latest.d"), F.col("_latest.bad")
    action_bad = F.col("_action_bad")
    sponsor = d["sponsor"]
    no_sponsor_name = display_name(sponsor["title"], sponsor["name"], sponsor["state"])

    def action(a: Column, i: Column) -> Column:
        return F.struct(
            i.alias("action_seq"),
            parse_date(a["acted_at"])[0].alias("acted_at"),
            empty_to_null(a["text"]).alias("action_text"),
            empty_to_null(a["type"]).alias("action_type"),
            F.lit(None).cast("string").alias("action_code"),
            F.lit(None).cast("string").alias("source_system_code"),
        )

    def cosponsor(c: Column, i: Column) -> Column:
        return F.struct(
            i.alias("pos"),
            F.lit("").alias("bioguide_id"),
            display_name(c["title"], c["name"], c["state"]).alias("full_name"),
            empty_to_null(c["state"]).alias("state"),
            empty_to_null(c["party"]).alias("party"),
            F.lit(None).cast("date").alias("sponsorship_date"),
            F.lit(None).cast("boolean").alias("is_original_cosponsor"),
        )

    committee_type = "array<struct<pos:int,committee_code:string,committee_name:string,chamber:string>>"
    return parsed.select(
        "folder",
        F.col("congress").alias("path_congress"),
        "path",
        "seq",
        "format",
        "fetched_at",
        *[c for c in ("sha256",) if c in parsed.columns],
        "error",
        F.lit(None).cast("string").alias("layout"),
        F.lower(_nz(d["bill_type"])).alias("billtype"),
        billnumber.alias("billnumber"),
        congress.alias("congress"),
        F.concat_ws("-", congress.cast("string"), _nz(d["bill_type"]), billnumber.cast("string")).alias("billid"),
        introduced.alias("introducedat"),
        empty_to_null(d["summary"]["date"]).alias("summary_date"),
        empty_to_null(d["summary"]["text"]).alias("summary_text"),
        F.lit(None).cast("string").alias("sponsor_bioguide_id"),
        no_sponsor_name.alias("sponsor_name"),
        empty_to_null(sponsor["state"]).alias("sponsor_state"),
        empty_to_null(sponsor["party"]).alias("sponsor_party"),
        F.lit(None).cast("string").alias("origin_chamber"),
        F.lit(None).cast("string").alias("policy_area"),
        F.lit(None).cast("date").alias("update_date"),
        derived["raw_date"].alias("derived_raw_date"),
        _nz(derived["text"]).alias("derived_text"),
        derived["raw_date"].alias("latest_raw_date"),
        _nz(derived["text"]).alias("latest_text"),
        latest_date.alias("latest_action_date"),
        _nz(d["status"]).alias("raw_status"),
        bill_status(_nz(d["status"]), _nz(derived["text"])).alias("bill_status"),
        F.coalesce(status_at, latest_date, introduced).alias("statusat"),
        empty_to_null(d["short_title"]).alias("shorttitle"),
        empty_to_null(d["official_title"]).alias("officialtitle"),
        (introduced_bad | status_at_bad | latest_bad | action_bad).alias("bad_date"),
        F.transform(actions, action).alias("actions"),
        F.transform(_arr(d["cosponsors"]), cosponsor).alias("cosponsors"),
        F.array().cast(committee_type).alias("committees"),
        F.array().cast("array<string>").alias("subjects"),
    )


def rejection_reason() -> Column:
    """The first rule a normalized bill document breaks, NULL when it is accepted."""
    return (
        F.when(F.col("error").isNotNull() | (F.col("congress").isNull() & F.col("billnumber").isNotNull()), F.lit("parse"))
        .when(F.col("bad_date"), F.lit("bad_date"))
        .when(F.col("billnumber").isNull() | (F.col("billnumber") == 0), F.lit("no_number"))
        .when(F.col("billtype") == "", F.lit("no_type"))
        .when(F.col("bill_status") == "", F.lit("no_status"))
        .when(F.col("statusat").isNull(), F.lit("no_statusat"))
    )


def normalize_bill_documents(documents: DataFrame) -> DataFrame:
    """One nested, normalized row per picked bill document, with `reason` for rejects.

    `documents` has the columns of `sources.docs.bill_documents`. XML and JSON
    documents are parsed by separate branches of one plan and unioned by name.
    The file bytes are not carried past parsing (hash them before, if needed),
    so persisting the result keeps only parsed fields. A failed document keeps
    its path, seq and reason; its bill columns are meaningless and never stored.
    """
    xml = parse_bill_xml(with_sidecar_status(documents.where(F.col("format") == "xml")))
    js = parse_bill_json(documents.where(F.col("format") == "json"))
    rows = _xml_rows(xml).unionByName(_json_rows(js))
    return rows.withColumn("reason", rejection_reason())


def accepted_bills(normalized: DataFrame) -> DataFrame:
    """The winning accepted document per bill key: greatest (path congress, path)."""
    ok = normalized.where(F.col("reason").isNull())
    cols = [c for c in ok.columns if c not in BILL_KEY]
    best = F.max_by(F.struct(*cols), F.struct("path_congress", "path"))
    return ok.groupBy(*BILL_KEY).agg(best.alias("w")).select(*BILL_KEY, "w.*")


def with_latest_action(winners: DataFrame) -> DataFrame:
    """Add `latest_action_seq` and `latest_action_id`.

    Among the stored actions dated on the bill's latest action date, the last
    whose text equals the latest action text, else the first; NULL when no
    stored action has that date.
    """
    on_date = F.filter(
        "actions", lambda a: a["acted_at"].isNotNull() & (a["acted_at"] == F.col("latest_action_date"))
    )
    same_text = F.filter(on_date, lambda a: a["action_text"] == F.col("latest_text"))
    seq = F.coalesce(F.get(same_text, F.size(same_text) - 1)["action_seq"], F.get(on_date, 0)["action_seq"])
    seq = F.when(F.col("latest_action_date").isNotNull(), seq)
    return winners.withColumn("latest_action_seq", seq).withColumn(
        "latest_action_id",
        F.when(
            seq.isNotNull(),
            action_id(F.col("billtype"), F.col("billnumber"), F.col("congress"), F.col("latest_action_seq")),
        ),
    )


def bills_table(winners: DataFrame) -> DataFrame:
    return with_latest_action(winners).select(*BILL_COLUMNS)


def actions_table(winners: DataFrame) -> DataFrame:
    """Stored actions: every dated action of a winning document, duplicates kept."""
    ex = winners.select(*BILL_KEY, F.explode("actions").alias("a")).where(F.col("a.acted_at").isNotNull())
    return ex.select(
        action_id(F.col("billtype"), F.col("billnumber"), F.col("congress"), F.col("a.action_seq")).alias("id"),
        *BILL_KEY,
        "a.action_seq",
        "a.acted_at",
        "a.action_text",
        "a.action_type",
        "a.action_code",
        "a.source_system_code",
    )


def cosponsors_table(winners: DataFrame) -> DataFrame:
    """One row per (bill, bioguide_id); the first listing in document order wins."""
    ex = winners.select(*BILL_KEY, F.explode("cosponsors").alias("c"))
    first = F.min_by(F.col("c"), F.col("c.pos"))
    return (
        ex.groupBy(*BILL_KEY, F.col("c.bioguide_id").alias("bioguide_id"))
        .agg(first.alias("c"))
        .select(*BILL_KEY, "bioguide_id", "c.full_name", "c.state", "c.party", "c.sponsorship_date", "c.is_original_cosponsor")
    )


def bill_committees_table(winners: DataFrame) -> DataFrame:
    """Distinct committee codes each XML bill was referred to (case kept)."""
    codes = F.array_distinct(F.transform("committees", lambda c: c["committee_code"]))
    return winners.select(*BILL_KEY, F.explode(codes).alias("committee_code"))


def committee_entries(winners: DataFrame) -> DataFrame:
    """Every kept committee entry with its load order `(congress, path, pos)`."""
    return winners.select(
        "congress", "path", F.explode("committees").alias("c")
    ).select(
        "c.committee_code",
        "c.committee_name",
        "c.chamber",
        F.struct(F.col("congress"), F.col("path"), F.col("c.pos")).alias("load_order"),
    )


def committees_table(winners: DataFrame) -> DataFrame:
    """The committee dimension: per code, name and chamber of its last entry, NULL included."""
    return latest_committee_entries(committee_entries(winners))


def latest_committee_entries(entries: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("committee_name", "chamber"), "load_order")
    return entries.groupBy("committee_code").agg(last.alias("c")).select("committee_code", "c.committee_name", "c.chamber")


def subjects_table(winners: DataFrame) -> DataFrame:
    """Distinct non-empty subject names per XML bill, kept as written."""
    return winners.select(*BILL_KEY, F.explode(F.array_distinct("subjects")).alias("subject"))
