import datetime as dt

from helpers import docs, vote_json, vote_path

from legislake.plans.ingest import VoteIngest


def test_votes_ballots_and_rejects(spark):
    # Made-up roll calls; some are deliberately invalid (number ballots, bad dates, wrong types).
    ballots = {
        "Yea": [{"id": "A1", "display_name": "Aa", "party": "D", "state": "CA"}, "VP", None, {}, {"id": ""}],
        "Nay": [{"id": "B1", "display_name": "", "party": "R", "state": "TX"}, {"id": "A1", "display_name": "Dup"}],
        "Not Voting": [{"id": "C1", "party": "R"}],
        "YEA": [{"id": "D1"}],
    }
    d = docs(
        spark,
        [
            (1, vote_path(118, 2023, "h1"), vote_json(votes=ballots, bill={"congress": 0, "number": 0, "type": ""}, bill_type="HR", congress=0, number=0)),
            (1, vote_path(118, 2023, "h2"), vote_json(vote_id="h2-118.2023", votes={"Yea": [7]})),
            (1, vote_path(118, 2023, "h3"), vote_json(vote_id="h3-118.2023", date="2023-02-30")),
            (1, vote_path(118, 2023, "h4"), vote_json(vote_id="")),
            (1, vote_path(118, 2023, "h5"), vote_json(vote_id="h5", number="5")),
            (1, vote_path(118, 2023, "h6"), vote_json(vote_id="h6", votes={"Yea": [True]})),
            (1, vote_path(118, 2023, "h9"), vote_json(vote_id="h9", question=5)),
            (1, vote_path(118, 2023, "h10"), vote_json(vote_id="h10", bill={"congress": 118, "number": 3, "type": {}})),
            (1, vote_path(100, 1988, "h7"), vote_json(vote_id="h7")),
            (2, vote_path(118, 2023, "h8"), vote_json(vote_id="h8", date="", congress=None, bill={"congress": 117, "number": 3, "type": "s"})),
        ],
    )
    ing = VoteIngest(d)
    rejects = {r.path.split("/")[-2]: r.reason for r in ing.rejects.collect()}
    assert rejects == {"h2": "bad_ballot", "h3": "bad_date", "h4": "no_vote_id", "h5": "parse", "h6": "bad_ballot", "h9": "parse", "h10": "parse"}
    votes = {r.voteid: r for r in ing.votes.collect()}
    assert set(votes) == {"h1-118.2023", "h8"}
    v = votes["h1-118.2023"]
    assert (v.congress, v.votenumber, v.bill_number, v.bill_type) == (None, None, None, "HR")
    assert v.votedate == dt.date(2023, 3, 1)
    w = votes["h8"]
    assert (w.congress, w.votedate, w.bill_type, w.bill_number) == (117, None, "s", 3)
    members = {r.bioguide_id: r for r in ing.vote_members.collect() if r.voteid == "h1-118.2023"}
    assert set(members) == {"A1", "B1", "C1", "D1"}
    # A1 is listed under Nay and Yea; the smaller raw key 'Nay' wins.
    assert (members["A1"].position, members["A1"].display_name) == ("nay", "Dup")
    assert members["B1"].display_name is None
    assert members["C1"].position == "notvoting" and members["D1"].position == "YEA"


def test_same_voteid_takes_greatest_congress_then_path(spark):
    d = docs(
        spark,
        [
            (1, vote_path(117, 2022, "s1"), vote_json(vote_id="dup", congress=117, question="Old")),
            (1, vote_path(118, 2023, "s1"), vote_json(vote_id="dup", congress=118, question="New")),
        ],
    )
    assert [r.question for r in VoteIngest(d).votes.collect()] == ["New"]
