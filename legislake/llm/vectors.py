"""Near-duplicate embeddings by collision-counting projections.

Vectors are projected onto many random lines. Rows that fall into one stretch on each of a
few lines meet; there, a window centred on each vector counts on how many of all lines the
other collides with it. Pairs that pass a count calibrated for recall are verified by their
cosine in double precision. Several groups of lines give each pair several chances to meet, and
a pair counts where it meets first.

Equal vectors are handled once and counted as often as they occur. Vectors that are null, zero
or hold null or non-finite components link with nothing, and neither do vectors of different length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legislake.llm.graph import connected_components, meeting_cells, smallest_linked, whole_cells
from legislake.llm.topk import finite
from legislake.session import checkpoint_dir

LINES, GROUPS, GROUP_LINES = 40, 16, 8
STRETCH = 2.0  # length of a stretch, for unit vectors on lines drawn from the normal distribution
STEP = 1 / 16  # projections are kept in steps of this length


def _window_and_count(cosine: float) -> tuple[int, int]:
    """The window's half-width in steps and the least collisions: four deviations wide and five below the mean
    of what pairs at the threshold reach, so that nearly none is lost."""
    spread = np.sqrt(2 - 2 * cosine)
    width = 2 * spread
    chance = 0.954  # within two deviations
    return int(np.ceil(width / STEP)) + 1, int(LINES * chance - 5 * np.sqrt(LINES * chance * (1 - chance)))


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's position on every line and the stretch it falls into in each group of lines."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            lengths = part["embedding"].value_lengths().to_numpy()
            for size in np.unique(lengths):
                rows = part.filter(pa.array(lengths == size))
                unit = rows["embedding"].flatten().to_numpy().astype(np.float64).reshape(-1, size)
                norm = np.abs(unit).max(1, keepdims=True)
                unit = unit / norm
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                draw = np.random.default_rng(11)
                on_lines = unit @ draw.normal(size=(size, LINES))
                chosen = np.stack([draw.permutation(LINES)[:GROUP_LINES] for _ in range(GROUPS)])
                shift = draw.random((GROUPS, GROUP_LINES)) * STRETCH
                stretch = np.floor((on_lines[:, chosen] + shift) / STRETCH).astype(np.int64)
                factors = draw.integers(1, 1 << 62, (GROUPS, GROUP_LINES)) | 1
                keys = (stretch * factors).sum(2) ^ size
                near = np.clip(np.round(on_lines / STEP), -127, 127).astype(np.int8)
                binary = lambda x: pa.array([r.tobytes() for r in x], pa.binary())
                yield pa.record_batch(
                    {"rep": rows["rep"], "n": rows["n"], "unit": binary(unit), "lines": binary(near), "keys": pa.array(keys.tolist(), pa.list_(pa.int64()))}
                )


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` (whether the row is its component's first) for every row.

    `n_links` counts the other rows with at least this cosine, and `component_id` is the smallest vec_id reachable by links.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable = finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("n"))
    projected = distinct.where("rep IS NOT NULL").mapInArrow(
        _project, "rep long, n long, unit binary, lines binary, keys array<long>"
    )
    routed = meeting_cells(projected.select("*", F.posexplode("keys").alias("group", "key")), ["group", "key"], "rep")
    window, least = _window_and_count(cosine)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_cells(batches, 8192):
            cell, group = table["cell"].to_numpy(), table["group"].to_numpy()
            stripe, mixed = table["stripe"].to_numpy(), table["mixed"].to_numpy()
            lines, unit_of = _matrix(table["lines"], np.int8).astype(np.int16), table["unit"]
            keys = np.array(table["keys"].to_pylist())
            edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1 if cell[-1] < 2**62 else 0))
            rep, n = table["rep"].to_numpy(), table["n"].to_numpy()
            links, label = np.zeros(len(cell), np.int64), np.arange(len(cell))
            for start, end in zip(edges, edges[1:]):
                unit = _matrix(unit_of.slice(start, end - start), np.float64)
                own, at = lines[start:end], keys[start:end]
                found = []
                for i in range(end - start - 1):
                    hits = (np.abs(own[i + 1 :] - own[i]) <= window).sum(1) >= least
                    if mixed[start]:
                        hits &= stripe[start + i + 1 : end] != stripe[start + i]
                    j = np.flatnonzero(hits) + i + 1
                    j = j[unit[j] @ unit[i] >= cosine]
                    if len(j):
                        found.append((np.full(len(j), i), j))
                if found:
                    a, b = np.concatenate(found, axis=1)
                    first = (at[a] == at[b]).argmax(1) == group[start]
                    np.add.at(links[start:end], a[first], n[start:end][b[first]])
                    np.add.at(links[start:end], b[first], n[start:end][a[first]])
                    label[start:end] = smallest_linked(end - start, a, b) + start
            some = np.flatnonzero((links > 0) | (label != np.arange(len(cell))))
            yield pa.record_batch({"a": rep[some], "b": rep[label[some]], "links": links[some]})

    found = (
        routed.select("rep", "n", "unit", "lines", "keys", "group", "stripe", "mixed", "cell")
        .mapInArrow(link, "a long, b long, links long").checkpoint()
    )
    others = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("others"))
    components = connected_components(found.select("a", "b")).withColumnRenamed("node", "rep")
    known = distinct.join(others, "rep", "left").join(components, "rep", "left")
    return rows.join(known, "embedding", "left").select(
        "vec_id",
        F.coalesce(F.col("n") - 1 + F.coalesce("others", F.lit(0)), F.lit(0)).alias("n_links"),
        F.coalesce("component", "rep", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
