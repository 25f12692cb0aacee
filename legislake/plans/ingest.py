"""Full loads: fetched files to the eight normalized tables, with quarantine.

`BillIngest` and `VoteIngest` hold lazily built DataFrames over one plan:
the picked documents, their normalized nested rows, the rejects, the winning
document per key and every output table. Nothing is computed until an output
is used; `persist()` keeps the normalized documents for a run that writes
several tables from them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legislake.functions import content_hash
from legislake.operators import bills as B
from legislake.operators import votes as V
from legislake.sources.docs import bill_documents, vote_documents


@dataclass
class BillIngest:
    """Bill ingest over a fetched-file table `(seq, path, content, fetched_at)`.

    `picked` optionally replaces the per-folder pick, for a run that parses
    only the documents that changed.
    """

    docs: DataFrame
    picked: DataFrame | None = None

    @cached_property
    def documents(self) -> DataFrame:
        """The picked document of each bill folder (see `bill_documents`)."""
        return self.picked if self.picked is not None else bill_documents(self.docs)

    @cached_property
    def normalized(self) -> DataFrame:
        return B.normalize_bill_documents(self.documents.withColumn("sha256", content_hash("content")))

    def persist(self) -> "BillIngest":
        """Keep the parsed documents and the winning document per key; every table reads them."""
        self.normalized.persist(StorageLevel.MEMORY_AND_DISK)
        self.winners.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.winners.unpersist()
        self.normalized.unpersist()

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per picked document: path, seq, congress from the path, hash, accepted, reason."""
        return self.normalized.select(
            "path",
            "seq",
            F.col("path_congress").alias("congress"),
            "sha256",
            F.col("reason").isNull().alias("accepted"),
            "reason",
        )

    @cached_property
    def rejects(self) -> DataFrame:
        return self.normalized.where(F.col("reason").isNotNull()).select("path", "seq", "reason")

    @cached_property
    def winners(self) -> DataFrame:
        return B.accepted_bills(self.normalized)

    @cached_property
    def bills(self) -> DataFrame:
        return B.bills_table(self.winners)

    @cached_property
    def bill_actions(self) -> DataFrame:
        return B.actions_table(self.winners)

    @cached_property
    def bill_cosponsors(self) -> DataFrame:
        return B.cosponsors_table(self.winners)

    @cached_property
    def committees(self) -> DataFrame:
        return B.committees_table(self.winners)

    @cached_property
    def bill_committees(self) -> DataFrame:
        return B.bill_committees_table(self.winners)

    @cached_property
    def bill_subjects(self) -> DataFrame:
        return B.subjects_table(self.winners)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "bills": self.bills,
            "bill_actions": self.bill_actions,
            "bill_cosponsors": self.bill_cosponsors,
            "committees": self.committees,
            "bill_committees": self.bill_committees,
            "bill_subjects": self.bill_subjects,
        }


@dataclass
class VoteIngest:
    """Vote ingest over a fetched-file table `(seq, path, content, fetched_at)`."""

    docs: DataFrame
    picked: DataFrame | None = None

    @cached_property
    def documents(self) -> DataFrame:
        return self.picked if self.picked is not None else vote_documents(self.docs)

    @cached_property
    def normalized(self) -> DataFrame:
        return V.normalize_votes(V.parse_vote_json(self.documents.withColumn("sha256", content_hash("content"))))

    def persist(self) -> "VoteIngest":
        """Keep the parsed files and the winning file per vote; both tables read them."""
        self.normalized.persist(StorageLevel.MEMORY_AND_DISK)
        self.winners.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.winners.unpersist()
        self.normalized.unpersist()

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.normalized.select(
            "path",
            "seq",
            F.col("path_congress").alias("congress"),
            "sha256",
            F.col("reason").isNull().alias("accepted"),
            "reason",
        )

    @cached_property
    def rejects(self) -> DataFrame:
        return self.normalized.where(F.col("reason").isNotNull()).select("path", "seq", "reason")

    @cached_property
    def winners(self) -> DataFrame:
        return V.accepted_votes(self.normalized)

    @cached_property
    def votes(self) -> DataFrame:
        return V.votes_table(self.winners)

    @cached_property
    def ballots(self) -> DataFrame:
        """`vote_members` with the congress of each ballot's vote, by which the stored table is partitioned."""
        return V.ballots_table(self.winners)

    @cached_property
    def vote_members(self) -> DataFrame:
        return self.ballots.drop("congress")

    def tables(self) -> dict[str, DataFrame]:
        return {"votes": self.votes, "vote_members": self.vote_members}
