"""All exploration queries in one go over stored tables."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legislake.plans import analytics as A

BILL = ["congress", "billtype", "billnumber"]


def exploration(t: dict[str, DataFrame], as_of: dt.date) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every exploration query's result, in its order, with the columns that identify a row."""
    bills, votes, ballots = t["bills"], t["votes"], t["vote_members"]
    return {
        "recent_bills": (A.recent_bills(bills), BILL),
        "largest_coalitions": (A.largest_coalitions(bills, t["bill_cosponsors"]), BILL),
        "top_subjects": (A.top_subjects(t["bill_subjects"]), ["subject"]),
        "active_committees": (A.active_committees(t["bill_committees"], t["committees"]), ["committee_code"]),
        "deepest_histories": (A.deepest_histories(bills, t["bill_actions"]), BILL),
        "missing_metadata": (A.missing_metadata(bills), BILL),
        "widest_margins": (A.widest_margins(votes, ballots), ["voteid"]),
        "closest_votes": (A.closest_votes(votes, ballots), ["voteid"]),
        "most_absent": (A.most_absent(ballots), ["bioguide_id"]),
        "broad_and_busy": (A.broad_and_busy(bills, t["bill_cosponsors"], t["bill_actions"]), BILL),
        "prolific_sponsors": (A.prolific_sponsors(bills), ["sponsor_name", "sponsor_party", "sponsor_state"]),
        "bipartisan_bills": (A.bipartisan_bills(bills, t["bill_cosponsors"]), BILL),
        "policy_area_trends": (A.policy_area_trends(bills), ["policy_area", "congress"]),
        "bills_with_votes": (A.bills_with_votes(bills, votes), ["voteid"]),
        "party_crossovers": (A.party_crossovers(ballots), ["bioguide_id"]),
        "recent_committees": (A.recent_committees(bills, t["bill_committees"], t["committees"], as_of=as_of), ["committee_code"]),
        "recent_close_votes": (A.recent_close_votes(votes, ballots, as_of=as_of), ["voteid"]),
    }


def explore_report(tables: dict[str, DataFrame], root: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Run all exploration queries over stored `tables`, store each full result as `{root}/{query}` and list their rows.

    One row per result row: `query`, `position` in that query's order from 1, and `item`, its identifying columns
    joined by `|`. Queries run side by side.
    """
    spark = tables["bills"].sparkSession

    def store(name: str, result: DataFrame, key: list[str]) -> DataFrame:
        # A limited sort ends in one partition, so these ids count its rows in order.
        result.withColumn("position", (F.monotonically_increasing_id() + 1).cast("int")).write.parquet(f"{root}/{name}")
        item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key])
        return spark.read.parquet(f"{root}/{name}").select(F.lit(name).alias("query"), "position", item.alias("item"))

    with ThreadPoolExecutor(4) as pool:
        jobs = [pool.submit(store, name, result, key) for name, (result, key) in exploration(tables, as_of).items()]
        return reduce(DataFrame.unionByName, [job.result() for job in jobs])
