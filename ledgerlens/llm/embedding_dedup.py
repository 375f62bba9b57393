"""Near-duplicate vectors by int8 tile products with exact decisions.

Vectors are scaled to length 1 and rounded to int8 steps of their own. For every pair in a
tile one matrix product of the rounded vectors gives the cosine up to a bound that follows
from each vector's rounding error; only pairs that may reach the threshold are computed
again in double precision. A tile pair is one task's unit of work: it sends on each
vector's number of links and a spanning forest of them, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.text import numbered

TILE = 2048  # vectors


def _quantised(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rounded vectors (whole numbers up to 127), the step of each, and the length of its rounding error."""
    step = np.abs(rows).max(1, initial=0) / 127
    whole = np.rint(rows / step[:, None])
    return whole.astype(np.int8), step, np.linalg.norm(rows - whole * step[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs with cosine >= threshold; of a tile with itself each pair once."""
    unit = [x / np.linalg.norm(x, axis=1)[:, None] for x in (left, right)]
    (a, step_a, lost_a), (b, step_b, lost_b) = map(_quantised, unit)
    # a.b differs from the rounded product by at most |a||eb| + |b||ea| + |ea||eb|; sums of int8
    # products are exact in single precision up to 1,040 dimensions, in double beyond.
    kind = np.float32 if left.shape[1] <= 1040 else np.float64
    about = (a.astype(kind) @ b.astype(kind).T) * step_a[:, None] * step_b
    i, j = np.nonzero(about + lost_a[:, None] + lost_b + lost_a[:, None] * lost_b + 1e-9 >= threshold)
    if same:
        i, j = i[i < j], j[i < j]
    keep = np.zeros(len(i), bool)
    for k in range(0, len(i), 1 << 16):
        p, q = left[i[k : k + (1 << 16)]], right[j[k : k + (1 << 16)]]
        keep[k : k + (1 << 16)] = np.einsum("ij,ij->i", p, q) / (np.linalg.norm(p, axis=1) * np.linalg.norm(q, axis=1)) >= threshold
    return i[keep], j[keep]


def _forest(i: np.ndarray, j: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links (i, j) to connect whatever they connect."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.get(x, x) != x:
            root[x] = root.get(root[x], root[x])
            x = root[x]
        return x

    out = []
    for a, b in zip(i.tolist(), j.tolist()):
        p, q = top(a), top(b)
        if p != q:
            root[max(p, q)] = min(p, q)
            out.append((a, b))
    return out


def _compare(threshold: float, kind: str):
    """Rows (a, null, n): a has n more links; rows (a, b, null): a and b are connected."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, copies = ([np.frombuffer(row[f"{c}_{s}"], np.int64) for s in "lr"] for c in ("ids", "copies"))
                left, right = (np.frombuffer(row[f"rows_{s}"], kind).reshape(len(i), -1).astype(np.float64)
                               for s, i in zip("lr", ids))
                i, j = close_pairs(left, right, threshold, row["p"] == row["q"])
                node, at = np.unique(np.concatenate([ids[0][i], ids[1][j]]), return_inverse=True)
                n = np.bincount(at, np.concatenate([copies[1][j], copies[0][i]]), len(node)).astype(np.int64)
                some = _forest(ids[0][i], ids[1][j])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*node.tolist(), *(a for a, _ in some)], pa.int64()),
                     pa.array([None] * len(node) + [b for _, b in some], pa.int64()),
                     pa.array([*n.tolist()] + [None] * len(some), pa.int64())], names=["a", "b", "n"])
    return run


def _tile(kind: str):
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        whole = lambda c: [rows[c].to_numpy(np.int64).tobytes()]
        return pd.DataFrame({"label": [key[0]], "size": [key[1]], "tile": [key[2]], "ids": whole("_row"), "copies": whole("copies"),
                             "rows": [np.stack(rows["vector"].to_list()).astype(kind).tobytes()]})
    return pack


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, vector: str = "embedding",
                           key: str = "vec_id", label: str = "label") -> DataFrame:
    """Vectors of the same label connected by cosine similarity of at least ``threshold``.

    Returns one row per input row: the key, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest key of its group) and ``kept`` (it is that smallest key).
    Rows without a label, and vectors that are null, empty, all zero or hold a null, NaN or
    infinite component, are linked with nothing, and neither are vectors of different
    lengths. Repeated rows are linked like any equal vectors. An empty table gives no rows.
    """
    rows = numbered(vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))).checkpoint()
    kind = "<f4" if rows.schema["vector"].dataType.elementType.simpleString() == "float" else "<f8"
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.where(F.col("label").isNotNull() & sound & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))
    # Equal vectors are compared once and counted as often as they occur.
    same = sound.select("_row", "label", "size", F.sha2(F.to_json("vector").cast("binary"), 256).alias("same"), "vector")
    first = same.groupBy("label", "same").agg(F.min("_row").alias("first"), F.count("*").alias("copies"))
    same = same.join(first, ["label", "same"]).select("_row", "label", "size", "first", "copies", "vector").checkpoint()
    distinct = same.where("_row = first")
    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = distinct.join(F.broadcast(tiles), ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("_row"), F.col("tiles")))
    packed = (dealt.groupBy("label", "size", "tile").applyInPandas(_tile(kind), (
        f"label {rows.schema['label'].dataType.simpleString()}, size int, tile long, ids binary, copies binary, rows binary")).checkpoint())
    side = lambda s, t: packed.select("label", "size", F.col("tile").alias(t), *[F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "rows")])
    pairs = side("l", "p").join(side("r", "q"), ["label", "size"]).where("p <= q").repartition("label", "size", "p", "q")
    found = pairs.drop("label", "size").mapInArrow(_compare(threshold, kind), "a long, b long, n long").checkpoint()

    more = found.where("n is not null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    same = (same.select("_row", "first", "copies").join(more, "first", "left").join(groups, "first", "left")
            .select("_row", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                    F.coalesce("component", "first").alias("component")))
    every = (rows.select("_row", "id").join(same, "_row", "left")
             .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "_row").alias("component")).checkpoint())
    least = every.groupBy("component").agg(F.min("id").alias("component_id"))
    return (every.join(least, "component")
            .select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
