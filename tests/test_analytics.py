"""Each analytic query against its reference SQL, run by DuckDB over the same ingested tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from legislake.plans import analytics as A
from legislake.plans.ingest import BillIngest, VoteIngest
from legislake.sources.docs import read_table

AS_OF = dt.date(2025, 6, 30)

CASES = {
    "recent_bills": (lambda t: A.recent_bills(t["bills"]), A.RECENT_BILLS_SQL),
    "largest_coalitions": (lambda t: A.largest_coalitions(t["bills"], t["bill_cosponsors"]), A.LARGEST_COALITIONS_SQL),
    "top_subjects": (lambda t: A.top_subjects(t["bill_subjects"]), A.TOP_SUBJECTS_SQL),
    "active_committees": (lambda t: A.active_committees(t["bill_committees"], t["committees"]), A.ACTIVE_COMMITTEES_SQL),
    "deepest_histories": (lambda t: A.deepest_histories(t["bills"], t["bill_actions"]), A.DEEPEST_HISTORIES_SQL),
    "missing_metadata": (lambda t: A.missing_metadata(t["bills"]), A.MISSING_METADATA_SQL),
    "broad_and_busy": (
        lambda t: A.broad_and_busy(t["bills"], t["bill_cosponsors"], t["bill_actions"]),
        A.BROAD_AND_BUSY_SQL,
    ),
    "prolific_sponsors": (lambda t: A.prolific_sponsors(t["bills"]), A.PROLIFIC_SPONSORS_SQL),
    "bipartisan_bills": (lambda t: A.bipartisan_bills(t["bills"], t["bill_cosponsors"]), A.BIPARTISAN_BILLS_SQL),
    "policy_area_trends": (lambda t: A.policy_area_trends(t["bills"]), A.POLICY_AREA_TRENDS_SQL),
    "vote_tally": (lambda t: A.vote_tally(t["vote_members"]), A.VOTE_TALLY_SQL),
    "widest_margins": (lambda t: A.widest_margins(t["votes"], t["vote_members"]), A.WIDEST_MARGINS_SQL),
    "closest_votes": (lambda t: A.closest_votes(t["votes"], t["vote_members"]), A.CLOSEST_VOTES_SQL),
    "most_absent": (lambda t: A.most_absent(t["vote_members"]), A.MOST_ABSENT_SQL),
    "bills_with_votes": (lambda t: A.bills_with_votes(t["bills"], t["votes"]), A.BILLS_WITH_VOTES_SQL),
    "party_crossovers": (lambda t: A.party_crossovers(t["vote_members"], min_votes=2), A.PARTY_CROSSOVERS_SQL.replace(">= 50", ">= 2")),
    "recent_committees": (
        lambda t: A.recent_committees(t["bills"], t["bill_committees"], t["committees"], as_of=AS_OF),
        A.RECENT_COMMITTEES_SQL,
    ),
    "recent_close_votes": (
        lambda t: A.recent_close_votes(t["votes"], t["vote_members"], as_of=AS_OF),
        A.RECENT_CLOSE_VOTES_SQL,
    ),
}
UNORDERED = {"vote_tally"}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    bills = BillIngest(read_table(spark, folder, "bill_docs")).persist()
    votes = VoteIngest(read_table(spark, folder, "vote_docs")).persist()
    out = {k: v.cache() for k, v in {**bills.tables(), **votes.tables()}.items()}
    yield out
    bills.unpersist()
    votes.unpersist()


def _norm(v):
    if isinstance(v, Decimal):
        return round(float(v), 1)
    if isinstance(v, float):
        return round(v, 1)
    return v


@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_reference_sql(tables, name):
    build, sql = CASES[name]
    got = [tuple(_norm(x) for x in r) for r in build(tables).collect()]
    con = duckdb.connect()
    for t, df in tables.items():
        con.register(t, df.toArrow())
    want = [tuple(_norm(x) for x in r) for r in con.execute(sql, {"as_of": AS_OF} if "$as_of" in sql else None).fetchall()]
    if name in UNORDERED:
        got, want = sorted(got), sorted(want)
    assert got == want
