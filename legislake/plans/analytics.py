"""Analytic queries over the normalized tables.

Each function takes the table DataFrames it reads and returns a small,
deterministic top-k DataFrame. Sorts state their null order explicitly and
end in tie-breakers on the key, so the same rows come back at any
partitioning. Child tables are aggregated before they are joined to their
parent, so a join never multiplies one child table by another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BK = ["billtype", "billnumber", "congress"]
BK_OUT = ["congress", "billtype", "billnumber"]


def _title() -> Column:
    return F.coalesce(F.col("shorttitle"), F.col("officialtitle")).alias("title")


def _bk_asc() -> list[Column]:
    return [F.col("congress").asc(), F.col("billtype").asc(), F.col("billnumber").asc()]


def _bk_tail() -> list[Column]:
    return [F.col("billtype").asc(), F.col("billnumber").asc()]


def recent_bills(bills: DataFrame, limit: int = 25) -> DataFrame:
    """The bills with the latest status dates."""
    return bills.orderBy(
        F.col("statusat").desc(), F.col("update_date").desc_nulls_last(), *_bk_asc()
    ).limit(limit).select(
        *BK_OUT,
        "shorttitle",
        "officialtitle",
        "statusat",
        "update_date",
        "origin_chamber",
        "policy_area",
        "sponsor_name",
        "sponsor_party",
        "sponsor_state",
    )


def largest_coalitions(bills: DataFrame, cosponsors: DataFrame, limit: int = 25) -> DataFrame:
    """Bills with the most stored cosponsor rows."""
    counts = cosponsors.groupBy(*BK).agg(F.count(F.lit(1)).alias("cosponsor_count"))
    return (
        bills.join(counts, BK)
        .orderBy(F.col("cosponsor_count").desc(), F.col("congress").desc(), *_bk_tail())
        .limit(limit)
        .select(*BK_OUT, _title(), "cosponsor_count")
    )


def top_subjects(subjects: DataFrame, limit: int = 30) -> DataFrame:
    """Subjects attached to the most bills, with the number of congresses they span."""
    return (
        subjects.groupBy("subject")
        .agg(F.count(F.lit(1)).alias("bill_count"), F.count_distinct("congress").alias("congresses_covered"))
        .orderBy(F.col("bill_count").desc(), F.col("congresses_covered").desc(), F.col("subject").asc())
        .limit(limit)
    )


def active_committees(bill_committees: DataFrame, committees: DataFrame, limit: int = 30) -> DataFrame:
    """Committees linked to the most bills; links to unknown codes are left out."""
    per_code = bill_committees.groupBy("committee_code").agg(
        F.count(F.lit(1)).alias("bill_count"), F.count_distinct("congress").alias("congresses_covered")
    )
    return (
        per_code.join(committees, "committee_code")
        .orderBy(F.col("bill_count").desc(), F.col("congresses_covered").desc(), F.col("committee_code").asc())
        .limit(limit)
        .select("committee_code", "committee_name", "chamber", "bill_count", "congresses_covered")
    )


def deepest_histories(bills: DataFrame, actions: DataFrame, limit: int = 25) -> DataFrame:
    """Bills with the most recorded actions, with their first and latest action dates."""
    per_bill = actions.groupBy(*BK).agg(
        F.count(F.lit(1)).alias("action_count"),
        F.min("acted_at").alias("first_action_at"),
        F.max("acted_at").alias("latest_action_at"),
    )
    return (
        bills.join(per_bill, BK)
        .orderBy(F.col("action_count").desc(), F.col("latest_action_at").desc(), *_bk_asc())
        .limit(limit)
        .select(*BK_OUT, _title(), "action_count", "first_action_at", "latest_action_at")
    )


def missing_metadata(bills: DataFrame, limit: int = 50) -> DataFrame:
    """Bills lacking a title, sponsor name, summary or policy area."""
    missing = (
        F.col("shorttitle").isNull()
        | F.col("officialtitle").isNull()
        | F.col("sponsor_name").isNull()
        | F.col("summary_text").isNull()
        | F.col("policy_area").isNull()
    )
    return (
        bills.where(missing)
        .orderBy(F.col("congress").desc(), *_bk_tail())
        .limit(limit)
        .select(
            *BK_OUT, "shorttitle", "officialtitle", "sponsor_name", "policy_area", "summary_date", "update_date"
        )
    )


def broad_and_busy(
    bills: DataFrame,
    cosponsors: DataFrame,
    actions: DataFrame,
    min_cosponsors: int = 25,
    min_action_days: int = 10,
    limit: int = 25,
) -> DataFrame:
    """Bills with many distinct cosponsors and actions on many distinct days.

    Each child table is reduced to one row per bill before the joins, so the
    plan never forms cosponsors x actions per bill.
    """
    cos = cosponsors.groupBy(*BK).agg(F.count_distinct("bioguide_id").alias("cosponsor_count"))
    act = actions.groupBy(*BK).agg(F.count_distinct("acted_at").alias("action_count"))
    return (
        bills.join(cos, BK, "left")
        .join(act, BK, "left")
        .select(
            *BK_OUT,
            _title(),
            F.coalesce("cosponsor_count", F.lit(0)).alias("cosponsor_count"),
            F.coalesce("action_count", F.lit(0)).alias("action_count"),
        )
        .where((F.col("cosponsor_count") >= min_cosponsors) & (F.col("action_count") >= min_action_days))
        .orderBy(
            F.col("cosponsor_count").desc(), F.col("action_count").desc(), F.col("congress").desc(), *_bk_tail()
        )
        .limit(limit)
    )


def prolific_sponsors(bills: DataFrame, limit: int = 30) -> DataFrame:
    """Sponsors, by name, party and state as stored, with the most bills."""
    return (
        bills.where(F.col("sponsor_name").isNotNull())
        .groupBy("sponsor_name", "sponsor_party", "sponsor_state")
        .agg(
            F.count(F.lit(1)).alias("bill_count"),
            F.count_distinct("congress").alias("congresses_active"),
            F.max("congress").alias("latest_congress"),
        )
        .orderBy(
            F.col("bill_count").desc(),
            F.col("sponsor_name").asc(),
            F.col("sponsor_party").asc_nulls_last(),
            F.col("sponsor_state").asc_nulls_last(),
        )
        .limit(limit)
    )


def bipartisan_bills(bills: DataFrame, cosponsors: DataFrame, min_each: int = 5, limit: int = 25) -> DataFrame:
    """Bills with at least `min_each` Democratic and Republican cosponsors, ranked by their sum."""
    per_bill = cosponsors.groupBy(*BK).agg(
        F.count(F.lit(1)).alias("total_cosponsors"),
        F.count_if(F.col("party") == "D").alias("dem_cosponsors"),
        F.count_if(F.col("party") == "R").alias("rep_cosponsors"),
    )
    return (
        per_bill.where((F.col("dem_cosponsors") >= min_each) & (F.col("rep_cosponsors") >= min_each))
        .join(bills, BK)
        .orderBy(
            (F.col("dem_cosponsors") + F.col("rep_cosponsors")).desc(), F.col("congress").desc(), *_bk_tail()
        )
        .limit(limit)
        .select(
            *BK_OUT,
            _title(),
            "sponsor_name",
            "sponsor_party",
            "total_cosponsors",
            "dem_cosponsors",
            "rep_cosponsors",
        )
    )


def policy_area_trends(bills: DataFrame, limit: int = 100) -> DataFrame:
    """Bill counts per policy area and congress, most recent congresses first."""
    return (
        bills.where(F.col("policy_area").isNotNull())
        .groupBy("policy_area", "congress")
        .agg(F.count(F.lit(1)).alias("bill_count"))
        .orderBy(F.col("congress").desc(), F.col("bill_count").desc(), F.col("policy_area").asc())
        .limit(limit)
    )


def vote_tally(members: DataFrame) -> DataFrame:
    """Yea and nay counts and their absolute difference, per vote with ballots."""
    return (
        members.groupBy("voteid")
        .agg(
            F.count_if(F.col("position") == "yea").alias("yea_count"),
            F.count_if(F.col("position") == "nay").alias("nay_count"),
        )
        .withColumn("margin", F.abs(F.col("yea_count") - F.col("nay_count")))
    )


def widest_margins(votes: DataFrame, members: DataFrame, limit: int = 25) -> DataFrame:
    """Votes with the widest yea-nay margin."""
    return (
        votes.join(vote_tally(members), "voteid")
        .orderBy(F.col("margin").desc(), F.col("congress").desc_nulls_first(), F.col("voteid").desc())
        .limit(limit)
        .select("voteid", "congress", "chamber", "votetype", "question", "result", "yea_count", "nay_count", "margin")
    )


def closest_votes(votes: DataFrame, members: DataFrame, limit: int = 25) -> DataFrame:
    """Votes with the narrowest yea-nay margin, among votes with any yea or nay."""
    tally = vote_tally(members).where(F.col("yea_count") + F.col("nay_count") > 0)
    return (
        votes.join(tally, "voteid")
        .orderBy(F.col("margin").asc(), F.col("congress").desc_nulls_first(), F.col("voteid").desc())
        .limit(limit)
        .select("voteid", "congress", "chamber", "question", "result", "yea_count", "nay_count", "margin")
    )


def most_absent(members: DataFrame, limit: int = 30) -> DataFrame:
    """Members with the most not-voting ballots; name, party and state each their greatest value."""
    return (
        members.where(F.col("position") == "notvoting")
        .groupBy("bioguide_id")
        .agg(
            F.max("display_name").alias("display_name"),
            F.max("party").alias("party"),
            F.max("state").alias("state"),
            F.count(F.lit(1)).alias("not_voting_count"),
        )
        .orderBy(
            F.col("not_voting_count").desc(), F.col("display_name").asc_nulls_last(), F.col("bioguide_id").asc()
        )
        .limit(limit)
        .select("bioguide_id", "display_name", "party", "state", "not_voting_count")
    )


def bills_with_votes(bills: DataFrame, votes: DataFrame, limit: int = 30) -> DataFrame:
    """The most recent votes naming a stored bill, matched case-sensitively on type, number and congress."""
    v = votes.select(
        "voteid",
        F.col("bill_type").alias("billtype"),
        F.col("bill_number").alias("billnumber"),
        "congress",
        "chamber",
        "question",
        "result",
        "votedate",
    )
    return (
        v.join(bills.select(*BK, "shorttitle", "officialtitle"), BK)
        .orderBy(F.col("votedate").desc_nulls_first(), F.col("congress").desc(), F.col("voteid").asc())
        .limit(limit)
        .select(*BK_OUT, _title(), "voteid", "chamber", "question", "result", "votedate")
    )


def party_crossovers(members: DataFrame, min_votes: int = 50, limit: int = 30) -> DataFrame:
    """Members who most often vote against their party's majority on a vote.

    The majority per (vote, party) is a window sum over the eligible ballots,
    so ballots are read once; a tie counts as a nay majority.
    """
    eligible = members.where(F.col("party").isin("D", "R") & F.col("position").isin("yea", "nay"))
    w = Window.partitionBy("voteid", "party")
    yeas = F.sum(F.when(F.col("position") == "yea", 1).otherwise(0)).over(w)
    nays = F.sum(F.when(F.col("position") == "nay", 1).otherwise(0)).over(w)
    majority = F.when(yeas > nays, F.lit("yea")).otherwise(F.lit("nay"))
    marked = eligible.withColumn("crossed", F.col("position") != majority)
    per_member = marked.groupBy("bioguide_id").agg(
        F.max("display_name").alias("display_name"),
        F.max("party").alias("party"),
        F.max("state").alias("state"),
        F.count(F.lit(1)).alias("total_votes"),
        F.count_if("crossed").alias("crossover_votes"),
    )
    pct = F.round(
        F.lit(100).cast("decimal(20,0)") * F.col("crossover_votes").cast("decimal(20,0)") / F.col("total_votes").cast("decimal(20,0)"),
        1,
    ).cast("decimal(5,1)")
    return (
        per_member.where(F.col("total_votes") >= min_votes)
        .withColumn("crossover_pct", pct)
        .orderBy(F.col("crossover_pct").desc(), F.col("crossover_votes").desc(), F.col("bioguide_id").asc())
        .limit(limit)
        .select("bioguide_id", "display_name", "party", "state", "total_votes", "crossover_votes", "crossover_pct")
    )


def _since(as_of: dt.date | None) -> Column:
    """`as_of` minus two calendar months, clamped to month end; `as_of` defaults to today in UTC."""
    day = as_of or dt.datetime.now(dt.timezone.utc).date()
    return F.add_months(F.lit(day), -2)


def recent_committees(
    bills: DataFrame,
    bill_committees: DataFrame,
    committees: DataFrame,
    as_of: dt.date | None = None,
    limit: int = 20,
) -> DataFrame:
    """Committees with the most bills whose latest action is on or after two months before `as_of`."""
    recent = bills.where(F.col("latest_action_date") >= _since(as_of)).select(*BK)
    per_code = (
        bill_committees.join(recent, BK, "left_semi").groupBy("committee_code").agg(F.count(F.lit(1)).alias("bill_count"))
    )
    return (
        per_code.join(committees, "committee_code")
        .orderBy(F.col("bill_count").desc(), F.col("committee_code").asc())
        .limit(limit)
        .select("committee_code", "committee_name", "chamber", "bill_count")
    )


def recent_close_votes(
    votes: DataFrame, members: DataFrame, as_of: dt.date | None = None, limit: int = 20
) -> DataFrame:
    """The narrowest votes dated on or after two months before `as_of`."""
    recent = votes.where(F.col("votedate") >= _since(as_of))
    tally = vote_tally(members).where(F.col("yea_count") + F.col("nay_count") > 0)
    return (
        recent.join(tally, "voteid")
        .orderBy(F.col("margin").asc(), F.col("votedate").desc(), F.col("voteid").asc())
        .limit(limit)
        .select("voteid", "congress", "chamber", "question", "result", "yea_count", "nay_count", "margin")
    )


# ---------------------------------------------------------------- reference SQL
# The same queries stated in SQL over the normalized tables (`bills`,
# `bill_actions`, `bill_cosponsors`, `committees`, `bill_committees`,
# `bill_subjects`, `votes`, `vote_members`), with every null order explicit.
# Tests run them in DuckDB over the tables the ingest builds. The two dated
# queries take the reference date as the parameter `$as_of`.

RECENT_BILLS_SQL = """
SELECT congress, billtype, billnumber, shorttitle, officialtitle, statusat, update_date,
       origin_chamber, policy_area, sponsor_name, sponsor_party, sponsor_state
FROM bills
ORDER BY statusat DESC NULLS LAST, update_date DESC NULLS LAST, congress, billtype, billnumber
LIMIT 25
"""

LARGEST_COALITIONS_SQL = """
SELECT b.congress, b.billtype, b.billnumber, coalesce(b.shorttitle, b.officialtitle) AS title,
       c.cosponsor_count
FROM bills b
JOIN (SELECT billtype, billnumber, congress, count(*) AS cosponsor_count
      FROM bill_cosponsors GROUP BY ALL) c USING (billtype, billnumber, congress)
ORDER BY cosponsor_count DESC, congress DESC, billtype, billnumber
LIMIT 25
"""

TOP_SUBJECTS_SQL = """
SELECT subject, count(*) AS bill_count, count(DISTINCT congress) AS congresses_covered
FROM bill_subjects GROUP BY subject
ORDER BY bill_count DESC, congresses_covered DESC, subject
LIMIT 30
"""

ACTIVE_COMMITTEES_SQL = """
SELECT c.committee_code, c.committee_name, c.chamber, count(*) AS bill_count,
       count(DISTINCT bc.congress) AS congresses_covered
FROM bill_committees bc JOIN committees c USING (committee_code)
GROUP BY c.committee_code, c.committee_name, c.chamber
ORDER BY bill_count DESC, congresses_covered DESC, committee_code
LIMIT 30
"""

DEEPEST_HISTORIES_SQL = """
SELECT b.congress, b.billtype, b.billnumber, coalesce(b.shorttitle, b.officialtitle) AS title,
       a.action_count, a.first_action_at, a.latest_action_at
FROM bills b
JOIN (SELECT billtype, billnumber, congress, count(*) AS action_count,
             min(acted_at) AS first_action_at, max(acted_at) AS latest_action_at
      FROM bill_actions GROUP BY ALL) a USING (billtype, billnumber, congress)
ORDER BY action_count DESC, latest_action_at DESC NULLS LAST, congress, billtype, billnumber
LIMIT 25
"""

MISSING_METADATA_SQL = """
SELECT congress, billtype, billnumber, shorttitle, officialtitle, sponsor_name, policy_area,
       summary_date, update_date
FROM bills
WHERE shorttitle IS NULL OR officialtitle IS NULL OR sponsor_name IS NULL
   OR summary_text IS NULL OR policy_area IS NULL
ORDER BY congress DESC, billtype, billnumber
LIMIT 50
"""

BROAD_AND_BUSY_SQL = """
SELECT * FROM (
  SELECT b.congress, b.billtype, b.billnumber, coalesce(b.shorttitle, b.officialtitle) AS title,
         coalesce(c.n, 0) AS cosponsor_count, coalesce(a.n, 0) AS action_count
  FROM bills b
  LEFT JOIN (SELECT billtype, billnumber, congress, count(DISTINCT bioguide_id) AS n
             FROM bill_cosponsors GROUP BY ALL) c USING (billtype, billnumber, congress)
  LEFT JOIN (SELECT billtype, billnumber, congress, count(DISTINCT acted_at) AS n
             FROM bill_actions GROUP BY ALL) a USING (billtype, billnumber, congress)
) WHERE cosponsor_count >= 25 AND action_count >= 10
ORDER BY cosponsor_count DESC, action_count DESC, congress DESC, billtype, billnumber
LIMIT 25
"""

PROLIFIC_SPONSORS_SQL = """
SELECT sponsor_name, sponsor_party, sponsor_state, count(*) AS bill_count,
       count(DISTINCT congress) AS congresses_active, max(congress) AS latest_congress
FROM bills WHERE sponsor_name IS NOT NULL
GROUP BY sponsor_name, sponsor_party, sponsor_state
ORDER BY bill_count DESC, sponsor_name, sponsor_party NULLS LAST, sponsor_state NULLS LAST
LIMIT 30
"""

BIPARTISAN_BILLS_SQL = """
SELECT b.congress, b.billtype, b.billnumber, coalesce(b.shorttitle, b.officialtitle) AS title,
       b.sponsor_name, b.sponsor_party, c.total_cosponsors, c.dem_cosponsors, c.rep_cosponsors
FROM bills b
JOIN (SELECT billtype, billnumber, congress, count(*) AS total_cosponsors,
             count(*) FILTER (WHERE party = 'D') AS dem_cosponsors,
             count(*) FILTER (WHERE party = 'R') AS rep_cosponsors
      FROM bill_cosponsors GROUP BY ALL) c USING (billtype, billnumber, congress)
WHERE dem_cosponsors >= 5 AND rep_cosponsors >= 5
ORDER BY dem_cosponsors + rep_cosponsors DESC, congress DESC, billtype, billnumber
LIMIT 25
"""

POLICY_AREA_TRENDS_SQL = """
SELECT policy_area, congress, count(*) AS bill_count
FROM bills WHERE policy_area IS NOT NULL
GROUP BY policy_area, congress
ORDER BY congress DESC, bill_count DESC, policy_area
LIMIT 100
"""

VOTE_TALLY_SQL = """
SELECT voteid, count(*) FILTER (WHERE position = 'yea') AS yea_count,
       count(*) FILTER (WHERE position = 'nay') AS nay_count,
       abs(count(*) FILTER (WHERE position = 'yea') - count(*) FILTER (WHERE position = 'nay')) AS margin
FROM vote_members GROUP BY voteid
"""

WIDEST_MARGINS_SQL = f"""
SELECT v.voteid, v.congress, v.chamber, v.votetype, v.question, v.result, t.yea_count, t.nay_count, t.margin
FROM votes v JOIN ({VOTE_TALLY_SQL}) t USING (voteid)
ORDER BY margin DESC, congress DESC NULLS FIRST, voteid DESC
LIMIT 25
"""

CLOSEST_VOTES_SQL = f"""
SELECT v.voteid, v.congress, v.chamber, v.question, v.result, t.yea_count, t.nay_count, t.margin
FROM votes v JOIN ({VOTE_TALLY_SQL}) t USING (voteid)
WHERE t.yea_count + t.nay_count > 0
ORDER BY margin, congress DESC NULLS FIRST, voteid DESC
LIMIT 25
"""

MOST_ABSENT_SQL = """
SELECT bioguide_id, max(display_name) AS display_name, max(party) AS party, max(state) AS state,
       count(*) AS not_voting_count
FROM vote_members WHERE position = 'notvoting'
GROUP BY bioguide_id
ORDER BY not_voting_count DESC, display_name NULLS LAST, bioguide_id
LIMIT 30
"""

BILLS_WITH_VOTES_SQL = """
SELECT b.congress, b.billtype, b.billnumber, coalesce(b.shorttitle, b.officialtitle) AS title,
       v.voteid, v.chamber, v.question, v.result, v.votedate
FROM votes v
JOIN bills b ON v.bill_type = b.billtype AND v.bill_number = b.billnumber AND v.congress = b.congress
ORDER BY votedate DESC NULLS FIRST, congress DESC, voteid
LIMIT 30
"""

PARTY_CROSSOVERS_SQL = """
WITH eligible AS (
  SELECT * FROM vote_members WHERE party IN ('D', 'R') AND position IN ('yea', 'nay')
), majority AS (
  SELECT voteid, party,
         CASE WHEN count(*) FILTER (WHERE position = 'yea') > count(*) FILTER (WHERE position = 'nay')
              THEN 'yea' ELSE 'nay' END AS side
  FROM eligible GROUP BY voteid, party
), per_member AS (
  SELECT e.bioguide_id, max(e.display_name) AS display_name, max(e.party) AS party, max(e.state) AS state,
         count(*) AS total_votes, count(*) FILTER (WHERE e.position <> m.side) AS crossover_votes
  FROM eligible e JOIN majority m USING (voteid, party)
  GROUP BY e.bioguide_id
)
SELECT bioguide_id, display_name, party, state, total_votes, crossover_votes,
       ((2000 * crossover_votes + total_votes) // (2 * total_votes)) / 10.0 AS crossover_pct
FROM per_member WHERE total_votes >= 50
ORDER BY crossover_pct DESC, crossover_votes DESC, bioguide_id
LIMIT 30
"""

RECENT_COMMITTEES_SQL = """
SELECT c.committee_code, c.committee_name, c.chamber, count(*) AS bill_count
FROM bill_committees bc
JOIN committees c USING (committee_code)
WHERE (bc.billtype, bc.billnumber, bc.congress) IN (
  SELECT (billtype, billnumber, congress) FROM bills
  WHERE latest_action_date >= CAST($as_of AS DATE) - INTERVAL 2 MONTH)
GROUP BY c.committee_code, c.committee_name, c.chamber
ORDER BY bill_count DESC, committee_code
LIMIT 20
"""

RECENT_CLOSE_VOTES_SQL = f"""
SELECT v.voteid, v.congress, v.chamber, v.question, v.result, t.yea_count, t.nay_count, t.margin
FROM votes v JOIN ({VOTE_TALLY_SQL}) t USING (voteid)
WHERE v.votedate >= CAST($as_of AS DATE) - INTERVAL 2 MONTH AND t.yea_count + t.nay_count > 0
ORDER BY margin, votedate DESC, voteid
LIMIT 20
"""
