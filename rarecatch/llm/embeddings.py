"""Near-duplicate embeddings by a pigeonhole join over rotated subspaces."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecatch.llm.common import stored
from rarecatch.llm.components import connected_components
from rarecatch.session import read_table

MIN_COSINE = 0.93
BLOCK_SIZE = 8
#: Vectors of one tile; a task compares two tiles at a time.
TILE = 2_048
#: Room for rounding in the rotated distances; exact cosines decide afterwards.
SLACK = 1e-9


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def candidate_pairs(left: np.ndarray, right: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors that may reach ``min_cosine``; every pair that does is among them.

    Two unit vectors with that cosine are at most ``2 - 2 * min_cosine`` apart, squared. The
    rotated coordinates are split into blocks, and each gets the share of this budget that its
    size has of all coordinates. A pair over budget in every block is over it as a whole, so the
    union of the blocks' range joins misses nothing.
    """
    turned = [v @ rotation(v.shape[1]) for v in (left, right)]
    size = left.shape[1]
    near = np.zeros((len(left), len(right)), dtype=bool)
    for start in range(0, size, BLOCK_SIZE):
        a, b = (t[:, start : start + BLOCK_SIZE] for t in turned)
        budget = (2 - 2 * min_cosine) * a.shape[1] / size + SLACK
        near |= (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T) <= budget
    return np.nonzero(near)


def least_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node it reaches over the undirected links ``a``-``b``."""
    head = np.arange(n)
    while True:
        least = head.copy()
        np.minimum.at(least, a, head[b])
        np.minimum.at(least, b, head[a])
        least = least[least]
        if (least == head).all():
            return head
        head = least


def _compare(min_cosine: float):
    """Compare two tiles: per vector the vectors linked to it, and one link towards its group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("node")
        nodes, tiles, copies = (table[c].to_numpy() for c in ("node", "tile", "copies"))
        raw = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(nodes), -1)
        unit = raw / np.linalg.norm(raw / np.abs(raw).max(axis=1, keepdims=True), axis=1, keepdims=True)
        unit /= np.abs(raw).max(axis=1, keepdims=True)
        low = tiles == tiles.min()
        same = bool(low.all()) and bool((table["i"].to_numpy() == table["j"].to_numpy()).all())
        left, right = (np.arange(len(nodes)),) * 2 if same else (np.flatnonzero(low), np.flatnonzero(~low))
        a, b = candidate_pairs(unit[left], unit[right], min_cosine)
        a, b = left[a], right[b]
        if same:
            a, b = a[a < b], b[a < b]
        linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
        a, b = a[linked], b[linked]
        count = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        some = count > 0
        head = least_reachable(len(nodes), a, b)
        return pa.table({"node": nodes[some], "links": count[some].astype(np.int64), "head": nodes[head][some]})

    return run


def near_duplicate_vectors(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row of ``df``.

    Vectors link if their labels are equal and not null, they have as many components, and their
    cosine, in double precision, is ``min_cosine`` or more. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest key reachable, and the row with that key is kept. Vectors
    that are null, empty, zero or hold null or non-finite components link with nothing. Rows with
    equal label and vector are collapsed before the search, whatever their number. Each label's
    distinct vectors are dealt to tiles of bounded size, and each pair of tiles is one group of work.
    Rows that share a key but not the vector are vectors of their own, each with its own links; an
    empty table gives an empty result.
    """
    rows = df.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.col(label).alias("label")
    )
    sound = F.coalesce(
        F.col("label").isNotNull()
        & F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    rows = stored(rows.select("id", "label", F.when(sound, F.col("vector")).alias("vector")), "vectors")
    groups = rows.where("vector IS NOT NULL").groupBy("label", "vector")
    groups = groups.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    # Keys may repeat, so each distinct vector gets a number of its own, which is fixed once it is stored.
    distinct = stored(groups.withColumn("node", F.monotonically_increasing_id()), "vector_groups")
    kinds = ["label", F.size("vector").alias("width")]
    tiles = distinct.groupBy(*kinds).count().select("label", "width", F.ceil(F.col("count") / TILE).alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), "tiles")
    tiled = distinct.select("*", kinds[1]).join(tiles, ["label", "width"]).withColumn("tile", tile)
    paired = tiled.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")).select(
        "label", "width", "node", "copies", "vector", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")
    )
    found = stored(
        paired.groupBy("label", "width", "i", "j").applyInArrow(_compare(min_cosine), "node long, links long, head long"),
        "vector_links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = connected_components(found, "node", "head").join(distinct.select("node", "id"), "node")
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    components = linked.join(least, "component").select("node", "component_id")
    resolved = distinct.join(links, "node", "left").join(components, "node", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "id")
    return rows.join(resolved, ["label", "vector"], "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )


def near_duplicate_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, among those of its label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
