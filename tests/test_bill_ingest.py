import datetime as dt

from helpers import bill_json, bill_path, bill_xml, docs

from legislake.plans.ingest import BillIngest
from legislake.sources.docs import scan_bill_files


def _by(rows, *cols):
    return {tuple(r[c] for c in cols): r for r in rows}


def test_folder_pick_prefers_current_xml_and_ignores_other_files(spark):
    # Made-up files; "<broken" is deliberately malformed XML.
    d = docs(
        spark,
        [
            (1, bill_path(118, "hr", 5), "<broken"),
            (2, bill_path(118, "hr", 5, "data.json"), bill_json()),
            (3, bill_path(118, "hr", 6, "data.json"), bill_json(number="6")),
            (1, bill_path(118, "hr", 6, "data.json"), bill_json(number="66")),
            (4, bill_path(118, "hr", 6, "document.xml"), "<x/>"),
            (5, bill_path(92, "hr", 1, "data.json"), bill_json()),
            (6, bill_path(118, "xx", 1, "data.json"), bill_json()),
            (7, "congress/data/118/bills/hr/hr7/sub/data.json", bill_json()),
            (8, bill_path(118, "hr", 8, "Data.json"), bill_json()),
        ],
    )
    got = _by(scan_bill_files(d).collect(), "folder")
    assert set(got) == {("congress/data/118/bills/hr/hr5",), ("congress/data/118/bills/hr/hr6",)}
    assert got[("congress/data/118/bills/hr/hr5",)]["format"] == "xml"
    hr6 = got[("congress/data/118/bills/hr/hr6",)]
    assert (hr6["format"], hr6["seq"]) == ("json", 3)


def test_xml_layouts_titles_sidecar_and_children(spark):
    current = bill_xml(
        number="5",
        btype="HR",
        actions=[("2023-01-10", "Introduced"), ("2023-02-01", "Referred to X"), ("bad", "Junk"), ("2023-02-01", "Referred to X"), ("2023-02-01", "Other")],
        cosponsors=[
            ("C1", "Rep. One", "CA", "D", "2023-01-10", "True"),
            ("", "No id", "CA", "D", "", ""),
            ("C1", "Rep. One again", "CA", "R", "junk", "yes"),
            ("C2", "Rep. Two", "TX", "R", "", ""),
        ],
        committees=[("hsag00", "Agriculture", "House"), ("", "Empty", "House"), ("hsag00", "Agriculture Again", "")],
        subjects=["Farms", "Farms", "Farms ", ""],
        titles=[("Display Title", "D"), ("Official Title as Introduced", "The Official"), ("Official Title as Passed", "Later")],
        summary=("2023-03-01T00:00:00Z", "<p>Sum</p>"),
    )
    legacy = bill_xml(number="9", btype="S", congress="100", legacy=True, titles=[("Short", "x")], title="Legacy title", sponsor=None, policy="")
    d = docs(
        spark,
        [
            (1, bill_path(118, "hr", 5), current),
            (1, bill_path(118, "hr", 5, "data.json"), bill_json(status="ENACTED:SIGNED")),
            (2, bill_path(100, "s", 9), legacy),
        ],
    )
    ing = BillIngest(d)
    bills = _by(ing.bills.collect(), "billtype", "billnumber", "congress")
    b = bills[("hr", 5, 118)]
    assert b["billid"] == "118-HR-5"
    assert b["officialtitle"] == "The Official"
    assert b["bill_status"] == "enacted"
    # The raw date 'bad' is the greatest string, so the latest action date is unparseable.
    assert b["latest_action_date"] is None
    assert b["statusat"] == dt.date(2023, 1, 10)
    assert (b["summary_date"], b["summary_text"]) == ("2023-03-01T00:00:00Z", "<p>Sum</p>")
    assert b["sponsor_bioguide_id"] == "S000001" and b["policy_area"] == "Energy"
    assert b["update_date"] == dt.date(2024, 5, 1)
    old = bills[("s", 9, 100)]
    assert old["billid"] == "100-S-9" and old["officialtitle"] == "Legacy title" and old["policy_area"] is None
    assert old["sponsor_name"] is None and old["bill_status"] == "introduced"

    actions = sorted((r.action_seq, r.acted_at, r.action_text) for r in ing.bill_actions.collect() if r.billnumber == 5)
    assert [a[0] for a in actions] == [0, 1, 3, 4]
    assert b["latest_action_id"] is None

    cos = _by(ing.bill_cosponsors.collect(), "bioguide_id")
    assert set(cos) == {("C1",), ("C2",)}
    assert cos[("C1",)]["full_name"] == "Rep. One" and cos[("C1",)]["is_original_cosponsor"] is True
    assert cos[("C1",)]["sponsorship_date"] == dt.date(2023, 1, 10)
    assert cos[("C2",)]["is_original_cosponsor"] is None
    assert [r.committee_code for r in ing.bill_committees.collect()] == ["hsag00"]
    com = ing.committees.collect()
    assert [(r.committee_code, r.committee_name, r.chamber) for r in com] == [("hsag00", "Agriculture Again", None)]
    assert sorted(r.subject for r in ing.bill_subjects.collect()) == ["Farms", "Farms "]


def test_latest_action_link_prefers_last_matching_text(spark):
    x = bill_xml(
        actions=[("2023-01-10", "Intro"), ("2023-02-01", "Vote"), ("2023-02-01", "Passed"), ("2023-02-01", "Vote")],
        latest=("2023-02-01", "Passed"),
    )
    y = bill_xml(number="6", actions=[("2023-01-10", "Intro"), ("2023-02-01", "A"), ("2023-02-01", "B")], latest=("2023-02-01", "Zzz"))
    d = docs(spark, [(1, bill_path(118, "hr", 5), x), (1, bill_path(118, "hr", 6), y)])
    ing = BillIngest(d)
    bills = _by(ing.bills.collect(), "billnumber")
    ids = {(r.billnumber, r.action_seq): r.id for r in ing.bill_actions.collect()}
    assert bills[(5,)]["latest_action_id"] == ids[(5, 2)]
    assert bills[(6,)]["latest_action_id"] == ids[(6, 1)]
    assert len(set(ids.values())) == len(ids)


def test_json_rules_and_rejects(spark):
    # Made-up documents, several deliberately broken: truncated JSON, Latin-1 bytes, bad dates.
    cos = [{"title": "Rep", "name": "A", "state": "CA", "party": "D"}, {"title": "", "name": "B", "state": "TX", "party": "R"}]
    d = docs(
        spark,
        [
            (1, bill_path(101, "hr", 7, "data.json"), "﻿" + bill_json(cosponsors=cos, status="")),
            (1, bill_path(101, "hr", 8, "data.json"), bill_json(number="8", introduced_at="1989-13-01")),
            (1, bill_path(101, "hr", 9, "data.json"), bill_json(number="0")),
            (1, bill_path(101, "hr", 10, "data.json"), bill_json(number="10", bill_type="")),
            (1, bill_path(101, "hr", 11, "data.json"), bill_json(number="11", actions=[{"acted_at": "", "text": "x"}])),
            (1, bill_path(101, "hr", 12, "data.json"), bill_json(number="12")[:40]),
            (1, bill_path(101, "hr", 13, "data.json"), bill_json(number="13", status_at=None, actions=[], introduced_at="")),
            (1, bill_path(101, "hr", 14, "data.json"), bill_json(number="14").encode("utf-8").replace(b"Old", b"\xe9ld")),
            (1, bill_path(101, "hr", 15, "data.json"), bill_json(number="15", sponsor=None, summary=None, short_title=None)),
        ],
    )
    ing = BillIngest(d)
    rejects = {r.path.split("/")[-2]: r.reason for r in ing.rejects.collect()}
    assert rejects == {
        "hr8": "bad_date",
        "hr9": "no_number",
        "hr10": "no_type",
        "hr11": "bad_date",
        "hr12": "parse",
        "hr13": "no_statusat",
        "hr14": "parse",
    }
    bills = _by(ing.bills.collect(), "billnumber")
    b = bills[(7,)]
    assert b["billid"] == "101-hr-7" and b["bill_status"] == "introduced" and b["statusat"] == dt.date(1989, 2, 3)
    assert b["sponsor_name"] == "Rep Doe, Jane [OH]" and b["sponsor_bioguide_id"] is None
    nb = bills[(15,)]
    assert nb["sponsor_name"] == " []" and nb["summary_text"] is None and nb["shorttitle"] is None
    cos_rows = [r for r in ing.bill_cosponsors.collect() if r.billnumber == 7]
    assert [(r.bioguide_id, r.full_name) for r in cos_rows] == [("", "Rep A [CA]")]


def test_same_key_from_two_folders_takes_greatest_congress_then_path(spark):
    a = bill_xml(number="5", congress="118", title="From 99")
    b = bill_xml(number="5", congress="118", title="From 118")
    d = docs(spark, [(1, bill_path(99, "hr", 5), a), (1, bill_path(118, "hr", 5), b)])
    rows = BillIngest(d).bills.collect()
    assert [r.shorttitle for r in rows] == ["From 118"]


def test_json_text_fields_of_other_types_are_rejected(spark):
    # Made-up documents with a number or an object where a text belongs.
    odd = [{"short_title": 5}, {"summary": {"date": None, "text": {"a": 1}}}, {"actions": [{"acted_at": "1989-02-01", "text": 7}]}, {"short_title": None}]
    d = docs(spark, [(1, bill_path(101, "hr", n, "data.json"), bill_json(number=str(n), **fields)) for n, fields in enumerate(odd, 1)])
    ing = BillIngest(d)
    assert {(r.path.split("/")[-2], r.reason) for r in ing.rejects.collect()} == {("hr1", "parse"), ("hr2", "parse"), ("hr3", "parse")}
