"""Linking rows without listing all pairs: bounded meeting cells and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legislake.session import checkpoint_dir

CELL_ROWS = 1024


def meeting_cells(rows: DataFrame, keys: list[str], identity: str, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Route rows so that any two with equal `keys` meet in one cell of bounded size.

    A key with more than `cell_rows` rows is cut into stripes by the hash of
    `identity`, and each pair of stripes gets a cell of its own. Adds `stripe`,
    `mixed` (only rows of different stripes are to be compared here) and `cell`;
    each partition holds whole cells, in order. Keys with one row are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    stripes = F.ceil(F.col("_n") / cell_rows)
    striped = (
        rows.join(sizes, keys)
        .withColumn("stripe", F.pmod(F.xxhash64(identity), stripes).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (stripes - 1).cast("int"))))
    )
    low, high = F.least("stripe", "_other"), F.greatest("stripe", "_other")
    return (
        striped.withColumn("mixed", F.col("stripe") != F.col("_other"))
        .withColumn("cell", F.xxhash64(*keys, low, high))
        .drop("_n", "_other")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def whole_cells(batches: Iterator[pa.RecordBatch], rows: int = 16_384) -> Iterator[pa.Table]:
    """Tables of about `rows` rows from batches sorted by `cell`, never cutting a cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            cells = table["cell"].to_numpy()
            cut = int(np.flatnonzero(cells == cells[-1])[0])
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to n-1 linked by pairs (a, b), the smallest row reachable from each."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest reachable node, for links (`a`, `b`) of longs.

    Alternates large-star and small-star steps until only stars remain. Each step
    aggregates a node's neighbours to their minimum before joining, so a node with
    very many links costs one row per task. Progress is cut with `checkpoint()`.
    Nulls and self-links are ignored; no links give no rows.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.distinct().checkpoint()
    mark = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        small = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        mark = seen
