"""Bill pages, member profiles, progress, history and influence on made-up rows, against results worked out by hand."""

import datetime as dt

import numpy as np
from helpers import  docs

from legislake.plans.influence import cosponsor_influence

D = dt.date
BILL = "billtype string, billnumber int, congress int"


def tables(spark):
    make = spark.createDataFrame
    return {
        "bills": make(
            [
                ("hr", 1, 118, None, "Official", "passed", D(2023, 3, 1), "Ann", "D", "CA", "A1", "Sum", D(2023, 1, 1)),
                ("s", 2, 118, "Short", "Official", "referred", D(2023, 1, 5), "Bob", "R", "TX", "B2", None, None),
                ("s", 3, 117, "Third", None, "introduced", D(2021, 1, 5), None, None, None, None, None, D(2021, 1, 5)),
            ],
            f"{BILL}, shorttitle string, officialtitle string, bill_status string, statusat date, sponsor_name string, sponsor_party string, "
            "sponsor_state string, sponsor_bioguide_id string, summary_text string, introducedat date",
        ),
        "bill_actions": make(
            [
                ("hr", 1, 118, 2, D(2023, 2, 1), "Referred to a committee"), ("hr", 1, 118, 0, D(2023, 1, 11), "Referred to a committee"),
                ("hr", 1, 118, 1, D(2023, 1, 11), "Referred to a committee"), ("s", 2, 118, 0, D(2023, 1, 4), None),
            ],
            f"{BILL}, action_seq int, acted_at date, action_text string",
        ),
        "bill_cosponsors": make(
            [("hr", 1, 118, "b", "Low", "R", "TX"), ("hr", 1, 118, "B2", "Bob", "R", "TX"), ("s", 2, 118, "C3", "Cyd", "D", "NY")],
            f"{BILL}, bioguide_id string, full_name string, party string, state string",
        ),
        "bill_committees": make([("hr", 1, 118, "x"), ("hr", 1, 118, "a")], f"{BILL}, committee_code string"),
        "committees": make([("a", "Alpha", None)], "committee_code string, committee_name string, chamber string"),
        "bill_subjects": make([("hr", 1, 118, "tax"), ("hr", 1, 118, "Energy")], f"{BILL}, subject string"),
        "votes": make(
            [("v2", 118, None, "Failed", "hr", 1), ("v1", 118, D(2023, 2, 2), "Passed", "hr", 1), ("v3", 118, D(2023, 2, 2), "x", "HR", 1)],
            "voteid string, congress int, votedate date, result string, bill_type string, bill_number int",
        ),
        "vote_members": make(
            [
                ("v1", "A1", "Ann", "D", "CA", "yea"), ("v1", "E5", "Eve", "D", "CA", "yea"), ("v1", "B2", "Bob", "R", None, "nay"),
                ("v1", "F6", "Fay", "D", "NY", "nay"), ("v3", "A1", "Zed", "D", "CA", "notvoting"), ("v3", "E5", "Eve", "D", "CA", "yea"),
                ("v3", "F6", "Fay", "D", "NY", "nay"),
            ],
            "voteid string, bioguide_id string, display_name string, party string, state string, position string",
        ),
    }


def test_influence_solves_the_equations(spark):
    draw = np.random.default_rng(4)
    sponsor = {i: f"M{draw.integers(0, 12)}" for i in range(60)}
    bills = spark.createDataFrame([("hr", i, 118, m) for i, m in sponsor.items()] + [("s", 1, 118, None), ("s", 2, 118, "")], f"{BILL}, sponsor_bioguide_id string")
    pairs = sorted({(i, f"M{draw.integers(3, 20)}") for i in range(60) for _ in range(4)})
    given = spark.createDataFrame([("hr", i, 118, m) for i, m in pairs] + [("s", 1, 118, "M4"), ("hr", 1, 118, "")], f"{BILL}, bioguide_id string")
    w = {}
    for i, backer in pairs:
        if backer != sponsor[i]:
            w[backer, sponsor[i]] = w.get((backer, sponsor[i]), 0) + 1
    names = sorted({m for pair in w for m in pair})
    n = len(names)
    passed = np.zeros((n, n))
    for (a, b), count in w.items():
        passed[names.index(b), names.index(a)] = count
    totals = passed.sum(0)
    shares = np.where(totals > 0, passed / np.maximum(totals, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))
    got = {r.bioguide_id: r for r in cosponsor_influence(bills, given).collect()}
    assert sorted(got) == names and (totals == 0).any()
    assert np.allclose([got[m].influence for m in names], exact, rtol=1e-4, atol=0)
    assert [got[m].support for m in names] == passed.sum(1).astype(int).tolist()
    assert cosponsor_influence(bills.limit(0), given.limit(0)).count() == 0
