import datetime as dt
import hashlib

import pytest

from legislake.functions import (
    bill_status,
    content_hash,
    display_name,
    original_cosponsor_flag,
    parse_date,
    parse_int,
    vote_position,
)

DATES = [
    ("2024-01-05", dt.date(2024, 1, 5), False),
    (" 2024-1-5\t", dt.date(2024, 1, 5), False),
    ("2008-03-13T23:38:00-04:00", dt.date(2008, 3, 13), False),
    ("2024-01-05t10:00:00.123Z", dt.date(2024, 1, 5), False),
    ("2024-01-05 7:08:09", dt.date(2024, 1, 5), False),
    ("2024-02-30", None, True),
    ("2024-01-05 24:00:00", None, True),
    ("2024-1-5T10:00:00Z", None, True),
    ("2024-01-05T10:00:00", None, True),
    ("junk", None, True),
    ("2024", None, True),
    ("2024-01-02 junk", None, True),
    ("", None, False),
    ("   ", None, False),
    (None, None, False),
]


def test_parse_date_shapes(spark):
    df = spark.createDataFrame([(s,) for s, _, _ in DATES], "s string")
    d, bad = parse_date("s")
    got = [(r.d, r.bad) for r in df.select(d.alias("d"), bad.alias("bad")).collect()]
    assert got == [(want, invalid) for _, want, invalid in DATES]


def test_parse_int_is_strict(spark):
    vals = ["42", "+7", "-3", " 42", "4 2", "2147483648", "007", "", "x"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r.v for r in df.select(parse_int("s").alias("v")).collect()]
    assert got == [42, 7, -3, None, None, None, 7, None, None]


@pytest.mark.parametrize(
    "raw,text,want",
    [
        ("", "Failed of passage", "passed"),
        ("", "Became Public Law", "active"),
        ("", "", "introduced"),
        ("", "Referred to committee", "referred"),
        ("  ENACTED:SIGNED ", "x", "enacted"),
        ("PASS_OVER:HOUSE", "", "passed"),
        ("ACTIVE", "Vetoed by President", "active"),
        ("unknown", "Vetoed by President", "vetoed"),
        ("PROV_KILL:VETO", "", "vetoed"),
    ],
)
def test_bill_status(spark, raw, text, want):
    df = spark.createDataFrame([(raw, text)], "r string, t string")
    assert df.select(bill_status("r", "t").alias("s")).first().s == want


def test_vote_position_passes_unknown_keys(spark):
    keys = ["Yea", "Aye", "Nay", "No", "Not Voting", "Present", "Guilty", "Not Guilty", "YEA", "Maybe"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r.p for r in df.select(vote_position("k").alias("p")).collect()]
    assert got == ["yea", "yea", "nay", "nay", "notvoting", "present", "guilty", "notguilty", "YEA", "Maybe"]


def test_display_name_and_flags(spark):
    df = spark.createDataFrame([("Rep", "Doe, J", "OH", "TRUE"), ("", "Roe", "TX", "false"), (None, None, None, "")], "t string, n string, s string, f string")
    rows = df.select(display_name("t", "n", "s").alias("d"), original_cosponsor_flag("f").alias("o")).collect()
    assert [(r.d, r.o) for r in rows] == [("Rep Doe, J [OH]", True), ("Roe [TX]", False), (" []", None)]


def test_content_hash_known_digest(spark):
    df = spark.createDataFrame([(bytearray(b"abc"),)], "c binary")
    assert df.select(content_hash("c").alias("h")).first().h == hashlib.sha256(b"abc").hexdigest()
    assert hashlib.sha256(b"abc").hexdigest().startswith("ba7816bf")
