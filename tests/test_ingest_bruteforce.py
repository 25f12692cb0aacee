"""The Spark bill and vote ingest against a plain-Python reading of the same rules, on the given tables."""

import datetime as dt
import json
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from legislake.plans.ingest import BillIngest, VoteIngest
from legislake.sources.docs import read_table

TYPES = ["hr", "s", "hres", "sres", "hjres", "sjres", "hconres", "sconres"]
BILL_FILE = re.compile(r"^(congress/data/(\d+)/bills/(" + "|".join(TYPES) + r")/([^/]+))/(fdsys_billstatus\.xml|data\.json)$")
VOTE_FILE = re.compile(r"^(congress/data/(\d+)/votes/([^/]+)/([^/]+))/data\.json$")
SHAPES = re.compile(
    r"^\d{4}-\d{1,2}-\d{1,2}$"
    r"|^\d{4}-\d{1,2}-\d{1,2} ([01]?\d|2[0-3]):[0-5]?\d:([0-5]?\d|60)$"
    r"|^\d{4}-\d{2}-\d{2}[Tt ]([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)$"
)
KEYWORDS = [("enact", "enacted"), ("veto", "vetoed"), ("pass", "passed"), ("report", "reported"), ("refer", "referred"), ("introduc", "introduced")]


class Bad(Exception):
    pass


def pdate(s):
    """(date or None, invalid)."""
    t = (s or "").strip(" \t\n\r\x0b\x0c")
    if not t:
        return None, False
    if not SHAPES.match(t):
        return None, True
    y, m, d = re.match(r"^(\d{4})-(\d{1,2})-(\d{1,2})", t).groups()
    try:
        return dt.date(int(y), int(m), int(d)), False
    except ValueError:
        return None, True


def pint(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?\d{1,10}", s) and -(2**31) <= int(s) < 2**31 else None


def nn(s):
    return s if s else None


def status(raw, text):
    s = (raw or "").strip(" \t\n\r\x0b\x0c").lower()
    if s:
        for k, v in KEYWORDS + [("active", "active")]:
            if k in s:
                return v
    t = (text or "").lower()
    if not t:
        return "introduced"
    for k, v in KEYWORDS:
        if k in t:
            return v
    return "active"


def latest(actions):
    best = (None, None)
    for d, t in actions:
        d = d or ""
        if d and (best[0] is None or d > best[0]):
            best = (d, t or "")
    return best


def decode(b):
    if not isinstance(b, (bytes, bytearray)):
        raise Bad("parse")
    try:
        s = bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        raise Bad("parse")
    return s[1:] if s.startswith("﻿") else s


def text(el, tag):
    if el is None:
        return None
    c = el.find(tag)
    if c is None:
        return None
    return c.text or ""


def items(el, *path):
    for p in path:
        if el is None:
            return []
        el = el.find(p)
    return [] if el is None else el.findall("item")


def xml_doc(content, sidecar):
    try:
        root = ET.fromstring(decode(content))
    except (ET.ParseError, Bad):
        raise Bad("parse")
    b = root.find("bill")
    num = text(b, "number") or ""
    number_raw = num if num else (text(b, "billNumber") or "")
    type_raw = text(b, "type") or text(b, "billType") or ""
    number, congress = pint(number_raw), pint(text(b, "congress") or "")
    acts = [(text(a, "actionDate"), text(a, "text")) for a in items(b, "actions")]
    la = b.find("latestAction") if b is not None else None
    d_raw, d_text = latest(acts)
    lraw = text(la, "actionDate") or (d_raw or "")
    ltext = text(la, "text") or (d_text or "")
    intro = pdate(text(b, "introducedDate"))[0]
    ldate = pdate(lraw)[0]
    summ = items(b, "summaries", "billSummaries")
    spon = items(b, "sponsors")
    first_official = next((text(t, "title") for t in items(b, "titles") if (text(t, "titleType") or "").startswith("Official Title")), None)
    side = ""
    if sidecar is not None:
        try:
            j = json.loads(decode(sidecar))
            side = (j.get("status") or "") if isinstance(j, dict) else ""
        except (ValueError, Bad):
            side = ""
    if congress is None and number is not None:
        raise Bad("parse")
    bill = dict(
        billtype=type_raw.lower(), billnumber=number, congress=congress,
        billid=f"{congress}-{type_raw.upper()}-{number}",
        introducedat=intro,
        summary_date=nn(text(summ[0], "lastSummaryUpdateDate")) if summ else None,
        summary_text=nn(text(summ[0], "text")) if summ else None,
        sponsor_bioguide_id=nn(text(spon[0], "bioguideId")) if spon else None,
        sponsor_name=nn(text(spon[0], "fullName")) if spon else None,
        sponsor_state=nn(text(spon[0], "state")) if spon else None,
        sponsor_party=nn(text(spon[0], "party")) if spon else None,
        origin_chamber=nn(text(b, "originChamber")),
        policy_area=nn(text(b.find("subjects"), "policyArea/name")) if b is not None and b.find("subjects") is not None else None,
        update_date=pdate(text(b, "updateDate"))[0],
        latest_action_date=ldate, bill_status=status(side, ltext), statusat=ldate or intro,
        shorttitle=nn(text(b, "title")), officialtitle=nn(nn(first_official) or text(b, "title")),
    )
    actions = [(i, pdate(d)[0], nn(t), nn(text(a, "type")), nn(text(a, "actionCode")), nn(text(a.find("sourceSystem"), "code") if a.find("sourceSystem") is not None else None))
               for i, ((d, t), a) in enumerate(zip(acts, items(b, "actions")))]
    actions = [a for a in actions if a[1] is not None]
    cos = []
    for c in items(b, "cosponsors"):
        bid = text(c, "bioguideId") or ""
        if bid:
            flag = text(c, "isOriginalCosponsor") or ""
            cos.append((bid, nn(text(c, "fullName")), nn(text(c, "state")), nn(text(c, "party")), pdate(text(c, "sponsorshipDate"))[0], None if flag == "" else flag.lower() == "true"))
    coms = [(text(c, "systemCode"), nn(text(c, "name")), nn(text(c, "chamber"))) for c in items(b, "committees") if text(c, "systemCode")]
    subs = [text(s, "name") for s in items(b.find("subjects") if b is not None else None, "legislativeSubjects") if text(s, "name")]
    return bill, actions, cos, coms, subs, False, ltext


def json_doc(content):
    try:
        j = json.loads(decode(content))
    except (ValueError, Bad):
        raise Bad("parse")
    if not isinstance(j, dict):
        raise Bad("parse")

    def g(k):
        return j.get(k) or ""

    acts = j.get("actions") or []
    d_raw, d_text = latest([(a.get("acted_at") or "", a.get("text") or "") for a in acts])
    intro, ib = pdate(g("introduced_at"))
    sat, sb = pdate(g("status_at"))
    ldate, lb = pdate(d_raw)
    bad = ib or sb or lb or any(not (a.get("acted_at") or "") or pdate(a.get("acted_at"))[1] for a in acts)
    sp = j.get("sponsor") or {}

    def name(p):
        title = f"{p.get('title')} " if p.get("title") else ""
        return f"{title}{p.get('name') or ''} [{p.get('state') or ''}]"

    number, congress = pint(g("number")), pint(g("congress"))
    summ = j.get("summary") or {}
    bill = dict(
        billtype=g("bill_type").lower(), billnumber=number, congress=congress,
        billid=f"{congress}-{g('bill_type')}-{number}", introducedat=intro,
        summary_date=nn(summ.get("date")), summary_text=nn(summ.get("text")),
        sponsor_bioguide_id=None, sponsor_name=name(sp), sponsor_state=nn(sp.get("state")), sponsor_party=nn(sp.get("party")),
        origin_chamber=None, policy_area=None, update_date=None, latest_action_date=ldate,
        bill_status=status(g("status"), d_text or ""), statusat=sat or ldate or intro,
        shorttitle=nn(j.get("short_title")), officialtitle=nn(j.get("official_title")),
    )
    actions = [(i, pdate(a.get("acted_at"))[0], nn(a.get("text")), nn(a.get("type")), None, None) for i, a in enumerate(acts)]
    cos = [("", name(c), nn(c.get("state")), nn(c.get("party")), None, None) for c in (j.get("cosponsors") or [])]
    return bill, actions, cos, [], [], bad, d_text or ""


def expected_bills(path):
    rows = pq.read_table(path).to_pylist()
    cur = {}
    for r in rows:
        if r["path"] not in cur or r["seq"] > cur[r["path"]]["seq"]:
            cur[r["path"]] = r
    folders = {}
    for p, r in cur.items():
        m = BILL_FILE.match(p)
        if not m or not re.fullmatch(r"\d{1,9}", m.group(2)) or int(m.group(2)) < 93:
            continue
        folders.setdefault(m.group(1), {})[m.group(5)] = r
    accepted, rejects = {}, {}
    for folder, files in folders.items():
        xml = files.get("fdsys_billstatus.xml")
        doc = xml or files["data.json"]
        pc = int(BILL_FILE.match(doc["path"]).group(2))
        try:
            if xml is not None:
                side = files.get("data.json")
                out = xml_doc(xml["content"], side["content"] if side else None)
            else:
                out = json_doc(doc["content"])
        except Bad:
            rejects[doc["path"]] = "parse"
            continue
        bill, actions, cos, coms, subs, bad, ltext = out
        reason = (
            "bad_date" if bad else
            "no_number" if not bill["billnumber"] else
            "no_type" if bill["billtype"] == "" else
            "no_status" if bill["bill_status"] == "" else
            "no_statusat" if bill["statusat"] is None else None
        )
        if reason:
            rejects[doc["path"]] = reason
            continue
        key = (bill["billtype"], bill["billnumber"], bill["congress"])
        if key not in accepted or (pc, doc["path"]) > accepted[key][0]:
            accepted[key] = ((pc, doc["path"]), bill, actions, cos, coms, subs, ltext)
    return accepted, rejects


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_bill_ingest_matches_python_reading(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    accepted, rejects = expected_bills(os.path.join(source, "bill_docs.parquet"))
    ing = BillIngest(read_table(spark, source, "bill_docs")).persist()
    got_rejects = {r.path: r.reason for r in ing.rejects.collect()}
    assert got_rejects == rejects
    cols = ["billid", "introducedat", "summary_date", "summary_text", "sponsor_bioguide_id", "sponsor_name", "sponsor_state", "sponsor_party", "origin_chamber", "policy_area", "update_date", "latest_action_date", "bill_status", "statusat", "shorttitle", "officialtitle"]
    got = {(r.billtype, r.billnumber, r.congress): r for r in ing.bills.collect()}
    assert set(got) == set(accepted)
    for key, (_, bill, actions, cos, coms, subs, ltext) in accepted.items():
        assert {c: got[key][c] for c in cols} == {c: bill[c] for c in cols}, key
    acts = {}
    for r in ing.bill_actions.collect():
        acts.setdefault((r.billtype, r.billnumber, r.congress), []).append((r.action_seq, r.acted_at, r.action_text, r.action_type, r.action_code, r.source_system_code))
    for key, (_, bill, actions, *_rest) in accepted.items():
        assert sorted(acts.get(key, [])) == sorted(actions), key
        on_date = [a for a in actions if a[1] == bill["latest_action_date"]] if bill["latest_action_date"] else []
        same = [a for a in on_date if a[2] == ltext_of(accepted[key])]
        want_seq = (same[-1] if same else on_date[0])[0] if on_date else None
        link = got[key]["latest_action_id"]
        seq_of = {r.id: r.action_seq for r in ing.bill_actions.where(f"billtype = '{key[0]}' and billnumber = {key[1]} and congress = {key[2]}").collect()}
        assert (seq_of.get(link) if link is not None else None) == want_seq, key
    cos_got = {}
    for r in ing.bill_cosponsors.collect():
        cos_got.setdefault((r.billtype, r.billnumber, r.congress), set()).add((r.bioguide_id, r.full_name, r.state, r.party, r.sponsorship_date, r.is_original_cosponsor))
    for key, (_, _, _, cos, *_rest) in accepted.items():
        first = {}
        for c in cos:
            first.setdefault(c[0], c)
        assert cos_got.get(key, set()) == set(first.values()), key
    subj_got = {}
    for r in ing.bill_subjects.collect():
        subj_got.setdefault((r.billtype, r.billnumber, r.congress), set()).add(r.subject)
    for key, (_, _, _, _, coms, subs, _) in accepted.items():
        assert subj_got.get(key, set()) == set(subs), key
    want_com = {}
    for key, (order, bill, _, _, coms, _, _) in accepted.items():
        for i, (code, name, chamber) in enumerate(coms):
            rank = (bill["congress"], order[1], i)
            if code not in want_com or rank > want_com[code][0]:
                want_com[code] = (rank, name, chamber)
    assert {r.committee_code: (r.committee_name, r.chamber) for r in ing.committees.collect()} == {k: v[1:] for k, v in want_com.items()}
    ing.unpersist()


def ltext_of(entry):
    return entry[6]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_vote_ingest_matches_python_reading(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    rows = pq.read_table(os.path.join(source, "vote_docs.parquet")).to_pylist()
    cur = {}
    for r in rows:
        if r["path"] not in cur or r["seq"] > cur[r["path"]]["seq"]:
            cur[r["path"]] = r
    accepted, rejects = {}, {}
    for p, r in cur.items():
        m = VOTE_FILE.match(p)
        if not m or int(m.group(2)) < 101:
            continue
        try:
            j = json.loads(decode(r["content"]))
            assert isinstance(j, dict)
            for f in ("number", "congress"):
                assert j.get(f) is None or (isinstance(j[f], int) and not isinstance(j[f], bool))
        except (ValueError, Bad, AssertionError):
            rejects[p] = "parse"
            continue
        votes = j.get("votes") or {}
        if any(isinstance(e, (int, float)) for arr in votes.values() for e in (arr or [])):
            rejects[p] = "bad_ballot"
            continue
        vdate, bad = pdate(j.get("date"))
        if bad:
            rejects[p] = "bad_date"
            continue
        if not j.get("vote_id"):
            rejects[p] = "no_vote_id"
            continue
        bill = j.get("bill") or {}
        cong = j.get("congress") or bill.get("congress") or None
        key = j["vote_id"]
        if key not in accepted or (cong or -1, p) > accepted[key][0]:
            accepted[key] = ((cong or -1, p), j, cong, vdate)
    ing = VoteIngest(read_table(spark, source, "vote_docs"))
    assert {r.path: r.reason for r in ing.rejects.collect()} == rejects
    got = {r.voteid: r for r in ing.votes.collect()}
    assert set(got) == set(accepted)
    for vid, (_, j, cong, vdate) in accepted.items():
        bill = j.get("bill") or {}
        bt = (bill.get("type") or "") or (j.get("bill_type") or "")
        assert (got[vid].congress, got[vid].votedate, got[vid].bill_type, got[vid].bill_number, got[vid].votenumber) == (
            cong, vdate, nn(bt), bill.get("number") or None, j.get("number") or None
        ), vid
    members = {}
    for r in ing.vote_members.collect():
        members[(r.voteid, r.bioguide_id)] = (r.display_name, r.party, r.state, r.position)
    labels = {"Yea": "yea", "Aye": "yea", "Nay": "nay", "No": "nay", "Not Voting": "notvoting", "Present": "present", "Guilty": "guilty", "Not Guilty": "notguilty"}
    want = {}
    for vid, (_, j, _, _) in accepted.items():
        for k in sorted((j.get("votes") or {}).keys()):
            for e in j["votes"][k] or []:
                if isinstance(e, dict) and e.get("id") and (vid, e["id"]) not in want:
                    want[(vid, e["id"])] = (nn(e.get("display_name")), nn(e.get("party")), nn(e.get("state")), labels.get(k, k))
    assert members == want
