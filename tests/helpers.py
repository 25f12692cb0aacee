"""Builders of small fetched-file tables for tests.

Every document, name, member id and URL built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

DOC_SCHEMA = "seq long, path string, content binary, fetched_at timestamp"
T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def docs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (seq, path, content str|bytes[, fetched_at]) as a fetched-file table."""
    out = []
    for r in rows:
        seq, path, content = r[0], r[1], r[2]
        fetched = r[3] if len(r) > 3 else T0 + dt.timedelta(days=seq % 400)
        data = content.encode("utf-8") if isinstance(content, str) else content
        out.append((seq, path, bytearray(data), fetched))
    return spark.createDataFrame(out, DOC_SCHEMA)


def bill_xml(
    number="5",
    btype="HR",
    congress="118",
    legacy=False,
    introduced="2023-01-10",
    actions=(("2023-01-10", "Introduced in House"),),
    latest=None,
    cosponsors=(),
    committees=(),
    subjects=(),
    titles=(),
    title="A short title",
    sponsor=("S000001", "Rep. Someone [D-CA]", "CA", "D"),
    policy="Energy",
    summary=None,
    update="2024-05-01T10:00:00Z",
) -> str:
    num_tag = f"<billNumber>{number}</billNumber><billType>{btype}</billType>" if legacy else f"<number>{number}</number><type>{btype}</type>"
    acts = "".join(
        f"<item><actionDate>{d}</actionDate><text>{t}</text><type>Floor</type><actionCode>H1</actionCode>"
        f"<sourceSystem><code>2</code></sourceSystem></item>"
        for d, t in actions
    )
    cos = "".join(
        f"<item><bioguideId>{i}</bioguideId><fullName>{n}</fullName><state>{s}</state><party>{p}</party>"
        f"<sponsorshipDate>{sd}</sponsorshipDate><isOriginalCosponsor>{o}</isOriginalCosponsor></item>"
        for i, n, s, p, sd, o in cosponsors
    )
    com = "".join(
        f"<item><systemCode>{c}</systemCode><name>{n}</name><chamber>{ch}</chamber>"
        f"<subcommittees><item><systemCode>{c}99</systemCode></item></subcommittees></item>"
        for c, n, ch in committees
    )
    subj = "".join(f"<item><name>{s}</name></item>" for s in subjects)
    tit = "".join(f"<item><titleType>{tt}</titleType><title>{t}</title></item>" for tt, t in titles)
    spon = (
        f"<sponsors><item><bioguideId>{sponsor[0]}</bioguideId><fullName>{sponsor[1]}</fullName>"
        f"<state>{sponsor[2]}</state><party>{sponsor[3]}</party></item></sponsors>"
        if sponsor
        else "<sponsors></sponsors>"
    )
    la = f"<latestAction><actionDate>{latest[0]}</actionDate><text>{latest[1]}</text></latestAction>" if latest else ""
    summ = (
        f"<summaries><billSummaries><item><lastSummaryUpdateDate>{summary[0]}</lastSummaryUpdateDate>"
        f"<text><![CDATA[{summary[1]}]]></text></item></billSummaries></summaries>"
        if summary
        else ""
    )
    return (
        '<?xml version="1.0" encoding="utf-8"?>\n<billStatus><version>3</version><bill>'
        f"{num_tag}<updateDate>{update}</updateDate><originChamber>House</originChamber>"
        f"<introducedDate>{introduced}</introducedDate><congress>{congress}</congress>"
        f"<committees>{com}</committees><actions>{acts}</actions>{spon}<cosponsors>{cos}</cosponsors>"
        f"<subjects><legislativeSubjects>{subj}</legislativeSubjects><policyArea><name>{policy}</name></policyArea></subjects>"
        f"{summ}<title>{title}</title><titles>{tit}</titles>{la}</bill></billStatus>"
    )


def bill_json(**fields) -> str:
    base = {
        "bill_type": "hr",
        "number": "7",
        "congress": "101",
        "introduced_at": "1989-02-01",
        "status": "REFERRED",
        "status_at": "1989-02-03",
        "short_title": "Old Act",
        "official_title": "An old act",
        "summary": {"date": "1989-02-05", "text": "Summary text"},
        "actions": [{"acted_at": "1989-02-01", "text": "Introduced in House", "type": "intro"}],
        "sponsor": {"title": "Rep", "name": "Doe, Jane", "state": "OH", "party": "R"},
        "cosponsors": [],
    }
    base.update(fields)
    return json.dumps(base)


def vote_json(**fields) -> str:
    base = {
        "vote_id": "h1-118.2023",
        "number": 1,
        "congress": 118,
        "session": "2023",
        "chamber": "h",
        "date": "2023-03-01T12:00:00-05:00",
        "question": "On Passage",
        "result": "Passed",
        "type": "On Passage",
        "source_url": "https://example.org/1",
        "bill": {"congress": 118, "number": 5, "type": "hr"},
        "votes": {"Yea": [{"id": "A1", "display_name": "Aa", "party": "D", "state": "CA"}]},
    }
    base.update(fields)
    return json.dumps(base)


def bill_path(congress: int, btype: str, number: int, name: str = "fdsys_billstatus.xml") -> str:
    return f"congress/data/{congress}/bills/{btype}/{btype}{number}/{name}"


def vote_path(congress: int, year: int, folder: str) -> str:
    return f"congress/data/{congress}/votes/{year}/{folder}/data.json"
