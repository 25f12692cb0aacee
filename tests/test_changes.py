import hashlib

from helpers import bill_path, bill_xml, docs

from legislake.operators import changes as C
from legislake.plans.ingest import BillIngest

MANIFEST = "path string, sha256 string, version int, algorithm string, manifest string"


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_manifest_store_rejects_bad_rows(spark):
    stored = spark.createDataFrame(
        [("a", "x", 1, "sha256", "bills"), ("b", "y", 2, "sha256", "bills"), ("c", "z", 1, "SHA256", "votes"), ("d", "w", 1, "md5", "votes")],
        MANIFEST,
    )
    assert [r.path for r in C.manifest_store(stored).collect()] == ["a"]
    assert sorted(r.path for r in C.manifest_rejects(stored).collect()) == ["b", "c", "d"]


def test_snapshot_diff_four_classes_and_summary(spark):
    prev = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", "3")], "path string, sha256 string")
    cur = spark.createDataFrame([("b", "2"), ("c", "X"), ("d", "4")], "path string, sha256 string")
    diff = {r.path: r.change for r in C.snapshot_diff(prev, cur).collect()}
    assert diff == {"a": "removed", "b": "unchanged", "c": "changed", "d": "added"}
    s = C.diff_summary(C.snapshot_diff(prev, cur)).first()
    assert (s.added, s.changed, s.removed, s.unchanged, s.has_changes) == (1, 1, 1, 1, True)
    same = C.diff_summary(C.snapshot_diff(prev, prev)).first()
    assert same.has_changes is False and same.unchanged == 3


def test_changed_files_compares_hash_as_text(spark):
    picked = spark.createDataFrame([("a", 1, bytearray(b"A")), ("b", 1, bytearray(b"B")), ("c", 1, bytearray(b"C"))], "path string, seq long, content binary")
    manifest = spark.createDataFrame(
        [("a", hashlib.sha256(b"A").hexdigest(), "bills"), ("b", hashlib.sha256(b"B").hexdigest().upper(), "bills")],
        "path string, sha256 string, manifest string",
    )
    got = {r.path: r.status for r in C.changed_files(picked, manifest).collect()}
    assert got == {"b": "changed", "c": "new"}


def test_manifest_refresh_keeps_failed_and_absent_entries(spark):
    # Made-up files; "<broken" is deliberately malformed XML.
    good, bad = bill_xml(number="5"), "<broken"
    d = docs(spark, [(1, bill_path(118, "hr", 5), good), (1, bill_path(118, "hr", 6), bad)])
    ing = BillIngest(d)
    accepted = ing.outcomes.where("accepted").select("path", "sha256")
    stored = spark.createDataFrame(
        [(bill_path(118, "hr", 6), "old6", "bills"), ("congress/data/1/votes/x/y/data.json", "gone", "votes"), (bill_path(118, "hr", 5), "old5", "bills")],
        "path string, sha256 string, manifest string",
    )
    got = {r.path: (r.sha256, r.manifest, r.version, r.algorithm) for r in C.manifest_refresh(stored, accepted).collect()}
    assert got[bill_path(118, "hr", 5)] == (h(good), "bills", 1, "sha256")
    assert got[bill_path(118, "hr", 6)][0] == "old6"
    assert got["congress/data/1/votes/x/y/data.json"][:2] == ("gone", "votes")


def test_run_stats_rollup(spark):
    rows = [
        ("bills", 118, True, True),
        ("bills", 118, True, False),
        ("bills", 117, False, True),
        ("votes", 118, True, True),
    ]
    classified = spark.createDataFrame(rows, "kind string, congress int, changed boolean, accepted boolean")
    got = {(r.kind, r.congress): (r.candidates, r.changed, r.skipped, r.processed, r.failed, r.has_writes) for r in C.run_stats(classified).collect()}
    assert got[("bills", 118)] == (2, 2, 0, 1, 1, True)
    assert got[("bills", 117)] == (1, 0, 1, 0, 0, False)
    assert got[("bills", None)] == (3, 2, 1, 1, 1, True)
    assert got[(None, None)] == (4, 3, 1, 2, 1, True)
