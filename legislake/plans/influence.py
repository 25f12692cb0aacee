"""Members ranked by the support their bills draw from members who are themselves well supported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legislake.operators.bills import BILL_KEY
from legislake.session import checkpoint_dir

DAMPING = 0.85


def cosponsor_influence(bills: DataFrame, cosponsors: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """`bioguide_id`, `support` (cosponsorships drawn) and `influence` of every member who gives or draws support.

    Each member passes 85 % of their influence on to the sponsors they back, by how often they do; what members
    who back nobody hold, and the other 15 %, is spread evenly. Rounds are repeated until every value lies
    within `tolerance` of the solution, relative to the smallest possible value. Links between members are summed
    once and kept; only a few numbers a round reach the driver.
    """
    checkpoint_dir(bills.sparkSession)
    sponsors = bills.select(*BILL_KEY, F.col("sponsor_bioguide_id").alias("sponsor")).where("sponsor <> ''")
    backed = cosponsors.select(*BILL_KEY, F.col("bioguide_id").alias("backer")).where("backer <> ''").join(sponsors, BILL_KEY)
    links = backed.where("backer <> sponsor").groupBy("backer", "sponsor").agg(F.count("*").alias("n")).checkpoint()
    given = links.groupBy("backer").agg(F.sum("n").alias("given"))
    shares = links.join(given, "backer").select("backer", "sponsor", (F.col("n") / F.col("given")).alias("share")).persist()
    members = (
        links.select(F.col("sponsor").alias("member"), F.col("n").alias("support"), F.lit(False).alias("backs"))
        .unionByName(links.select(F.col("backer").alias("member"), F.lit(0).cast("long").alias("support"), F.lit(True).alias("backs")))
        .groupBy("member").agg(F.sum("support").alias("support"), F.max("backs").alias("backs")).checkpoint()
    )
    count, idle = members.agg(F.count("*"), F.count_if(~F.col("backs"))).first()
    idle = idle / max(count, 1)  # influence held by members who back nobody
    scores = members.withColumn("influence", F.lit(1.0 / max(count, 1)))
    change = 1.0
    while count and change * DAMPING / (1 - DAMPING) > tolerance * (1 - DAMPING) / count:
        passed = shares.join(scores.select(F.col("member").alias("backer"), "influence"), "backer").groupBy(F.col("sponsor").alias("member")).agg(
            F.sum(F.col("share") * F.col("influence")).alias("passed")
        )
        even = (1 - DAMPING + DAMPING * idle) / count
        scores = scores.withColumnRenamed("influence", "last").join(passed, "member", "left").select(
            "member", "support", "backs", "last", (F.lit(even) + DAMPING * F.coalesce("passed", F.lit(0.0))).alias("influence")
        ).checkpoint()
        change, idle = scores.agg(F.sum(F.abs(F.col("influence") - F.col("last"))), F.coalesce(F.sum(F.when(~F.col("backs"), F.col("influence"))), F.lit(0.0))).first()
        scores = scores.drop("last")
    shares.unpersist()
    return scores.select(F.col("member").alias("bioguide_id"), "support", "influence")
