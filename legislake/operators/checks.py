"""Integrity checks over the eight normalized tables.

Primary keys, required values and references are checked with aggregations
and anti-joins; every rule yields one count, zero included, so a clean run is
visible as such.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BILL_KEY = ["billtype", "billnumber", "congress"]

PRIMARY_KEYS = {
    "bills": BILL_KEY,
    "bill_actions": ["id"],
    "bill_cosponsors": BILL_KEY + ["bioguide_id"],
    "committees": ["committee_code"],
    "bill_committees": BILL_KEY + ["committee_code"],
    "bill_subjects": BILL_KEY + ["subject"],
    "votes": ["voteid"],
    "vote_members": ["voteid", "bioguide_id"],
}

REQUIRED = {
    "bills": BILL_KEY + ["bill_status", "statusat"],
    "bill_actions": BILL_KEY + ["acted_at"],
    "bill_cosponsors": BILL_KEY,
    "bill_committees": BILL_KEY,
    "bill_subjects": BILL_KEY,
    "vote_members": ["position"],
}


def _row(table: str, rule: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("n").cast("long").alias("violations"))


def _count(frame: DataFrame) -> DataFrame:
    return frame.agg(F.count(F.lit(1)).alias("n"))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, rule): `pk`, `not_null` and `fk` breaches, counted."""
    rows = []
    for name, key in PRIMARY_KEYS.items():
        # One aggregation per table counts both key repeats and rows missing a required value.
        required = REQUIRED.get(name, [])
        any_null: Column = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required], F.lit(False))
        per_key = tables[name].groupBy(*key).agg(F.count(F.lit(1)).alias("c"), F.count_if(any_null).alias("nn"))
        totals = per_key.agg(
            F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("pk"), F.coalesce(F.sum("nn"), F.lit(0)).alias("not_null")
        )
        rules = ["pk"] + (["not_null"] if required else [])
        both = totals.select(F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n")) for r in rules])).alias("x"))
        rows.append(
            both.select(F.lit(name).alias("table_name"), F.col("x.rule").alias("rule"), F.col("x.n").cast("long").alias("violations"))
        )
    known_bills = tables["bills"].select(*BILL_KEY).distinct().withColumn("_bill", F.lit(True))
    for name in ["bill_actions", "bill_cosponsors", "bill_subjects"]:
        rows.append(_row(name, "fk", _count(tables[name].join(known_bills, BILL_KEY, "left_anti"))))
    # A committee link is one breach whether its bill, its committee or both are missing.
    known_codes = tables["committees"].select("committee_code").distinct().withColumn("_code", F.lit(True))
    links = tables["bill_committees"].join(known_bills, BILL_KEY, "left").join(known_codes, "committee_code", "left")
    rows.append(_row("bill_committees", "fk", _count(links.where("_bill IS NULL OR _code IS NULL"))))
    rows.append(
        _row("vote_members", "fk", _count(tables["vote_members"].join(tables["votes"].select("voteid"), "voteid", "left_anti")))
    )
    pointers = tables["bills"].where(F.col("latest_action_id").isNotNull()).select(
        *BILL_KEY, F.col("latest_action_id").alias("id")
    )
    dangling = pointers.join(tables["bill_actions"].select(*BILL_KEY, "id"), BILL_KEY + ["id"], "left_anti")
    rows.append(_row("bills", "fk", _count(dangling)))
    return reduce(DataFrame.unionByName, rows)
