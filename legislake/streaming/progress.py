"""What every delivery of fetched files brought, counted from a stream of deliveries.

The stream holds rows `(seq, delivered_on)`: on that day a copy of the file version with that `seq` arrived. A micro-batch
adds two narrow tables to the state and never changes what other batches wrote:

- `arrivals/batch=N`: copies delivered per version and day;
- `verdicts/batch=N`: whether documents that a delivery changed are accepted, each parsed once.

The report is computed per delivery day from all arrivals so far. So it is the same however the stream was split into
micro-batches, stopped or restarted, even when one day spans several of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legislake.plans.ingest import BillIngest, VoteIngest
from legislake.sources.docs import bill_picks_over, vote_picks_over, with_bill_content, with_vote_content

DELIVERIES = "seq long, delivered_on date"
ARRIVALS = "path string, seq long, delivered_on date, copies long, batch long"
VERDICTS = "path string, seq long, sidecar_seq long, accepted boolean, batch long"
DOCUMENT = ["path", "seq", "sidecar_seq"]


def _same(a: str, b: str) -> Column:
    """Whether two aliased frames name the same document in the same state; a missing sidecar equals a missing one."""
    return (
        (F.col(f"{a}.path") == F.col(f"{b}.path"))
        & (F.col(f"{a}.seq") == F.col(f"{b}.seq"))
        & F.col(f"{a}.sidecar_seq").eqNullSafe(F.col(f"{b}.sidecar_seq"))
    )


@dataclass
class DeliveryProgress:
    """Counts deliveries of one kind (`bills` or `votes`); `docs` is the table that holds the delivered versions."""

    docs: DataFrame
    state_root: str
    kind: str = "bills"

    def _state(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.state_root}/{name}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch; safe to call again with the same batch and id."""
        spark = batch.sparkSession
        copies = batch.groupBy("seq", "delivered_on").agg(F.count("*").alias("copies"))
        versions = self.docs.groupBy("seq").agg(F.any_value("path").alias("path"))
        arrived = copies.join(versions, "seq").select("path", "seq", "delivered_on", "copies")
        arrived.write.mode("overwrite").parquet(f"{self.state_root}/arrivals/batch={batch_id}")

        changed = self._changed(self._arrivals(spark, batch_id)).select("folder", "congress", *self._pick_columns()).distinct()
        if batch_id:
            known = self._state(spark, "verdicts", VERDICTS).where(F.col("batch") < batch_id)
            changed = changed.alias("c").join(known.alias("k"), _same("c", "k"), "left_anti")
        verdicts = self._parsed(changed.persist())
        verdicts.write.mode("overwrite").parquet(f"{self.state_root}/verdicts/batch={batch_id}")
        changed.unpersist()

    def _arrivals(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        arrivals = self._state(spark, "arrivals", ARRIVALS)
        return arrivals if upto is None else arrivals.where(F.col("batch") <= upto)

    def _pick_columns(self) -> list[str]:
        return ["billtype", "format", "sidecar_path", *DOCUMENT] if self.kind == "bills" else ["year", *DOCUMENT]

    def _changed(self, arrivals: DataFrame) -> DataFrame:
        """The document of every folder after each day that changed it, or changed the status file beside it."""
        versions = arrivals.withColumns({"content": F.lit(None).cast("binary"), "fetched_at": F.lit(None).cast("timestamp")})
        if self.kind == "bills":
            picks = bill_picks_over(versions, "delivered_on")
        else:
            picks = vote_picks_over(versions, "delivered_on").withColumn("sidecar_seq", F.lit(None).cast("long"))
        now = F.struct(*DOCUMENT)
        before = F.lag(now).over(Window.partitionBy("folder").orderBy("delivered_on"))
        return picks.withColumn("_before", before).where(~F.col("_before").eqNullSafe(now)).drop("_before", "sha256", "fetched_at")

    def _parsed(self, picks: DataFrame) -> DataFrame:
        """Whether each document is accepted. Only versions in the range of `seq` that is needed are read from the files."""
        wanted = [c for c in ("seq", "sidecar_seq") if c in picks.columns]
        low, high = picks.agg(F.min(F.least(*wanted)), F.max(F.greatest(*wanted))).first()
        docs = self.docs.where(F.col("seq").between(low, high)) if low is not None else self.docs.limit(0)
        # The status file's version rides along in the place of `fetched_at`.
        if self.kind == "bills":
            picked = with_bill_content(picks.withColumn("fetched_at", F.col("sidecar_seq")), docs)
            ingest = BillIngest(docs, picked=picked)
        else:
            ingest = VoteIngest(docs, picked=with_vote_content(picks.withColumnRenamed("sidecar_seq", "fetched_at"), docs))
        return ingest.normalized.select("path", "seq", F.col("fetched_at").cast("long").alias("sidecar_seq"), F.col("reason").isNull().alias("accepted"))

    def report(self, spark: SparkSession) -> DataFrame:
        """Per delivery day: copies read, paths whose newest version changed, and accepted documents that changed."""
        arrivals = self._arrivals(spark)
        daily = arrivals.groupBy("path", "delivered_on").agg(F.max("seq").alias("seq"), F.sum("copies").alias("copies"))
        earlier = Window.partitionBy("path").orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
        newest = F.max("seq").over(earlier)
        moved = daily.withColumn("advanced", newest.isNull() | (F.col("seq") > newest))
        counts = moved.groupBy("delivered_on").agg(F.sum("copies").alias("rows_read"), F.count_if("advanced").alias("versions_advanced"))
        accepted = self._state(spark, "verdicts", VERDICTS).where("accepted").select(*DOCUMENT).distinct()
        applied = self._changed(arrivals).alias("c").join(accepted.alias("a"), _same("c", "a"), "left_semi")
        applied = applied.groupBy("delivered_on").agg(F.count("*").alias("documents_applied"))
        return counts.join(applied, "delivered_on", "left").select(
            F.lit(self.kind).alias("kind"), "delivered_on", "rows_read", "versions_advanced", F.coalesce("documents_applied", F.lit(0)).cast("long").alias("documents_applied")
        )


def count_deliveries(
    spark: SparkSession, location: str, progress: DeliveryProgress, checkpoint_location: str, max_files_per_trigger: int | None = None
) -> None:
    """Consume all deliveries available at `location`, then stop; the same checkpoint location resumes after the last batch."""
    reader = spark.readStream.schema(DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(location).writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint_location)
    stream.foreachBatch(progress.process).start().awaitTermination()
