"""All pairs of embeddings above a cosine, found exactly with a cover tree.

The tree is built on a bounded sample: each level halves the radius within which a
centre covers its surroundings, and keeps the centres of the level above. Every vector
belongs to the leaf with the nearest centre. Two nodes farther apart than their true
radii and the threshold allow hold no pair, nor do the nodes below them. What is left is
compared in blocks of bounded size. Distances are angles, for which triangles hold.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.tables import written
from contrail.operators.graph import component_labels

BLOCK, VISITORS = 2_000, 16_000
_SLACK = 1e-6  # angles are computed with rounding; bounds give that much way


class CoverTree(NamedTuple):
    """Centres in the order of their levels: level i has the first sizes[i] of them, and
    parent[i][c] is the centre on the level above that covers centre c."""

    centres: np.ndarray
    sizes: list[int]
    parents: list[np.ndarray]


def angles(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(a @ b.T, -1, 1))


def build_tree(sample: np.ndarray, leaves: int) -> CoverTree:
    """Nested levels over the sample until they have `leaves` centres or cover everything."""
    order, sizes, parents, radius = [0], [1], [], np.pi / 2
    nearest = angles(sample, sample[:1])[:, 0]
    while len(order) < min(leaves, len(sample)) and radius > 1e-3:
        while len(order) < leaves and nearest.max() > radius:
            order.append(int(np.argmax(nearest)))
            nearest = np.minimum(nearest, angles(sample, sample[order[-1:]])[:, 0])
        if len(order) > sizes[-1]:
            parents.append(angles(sample[order], sample[order[:sizes[-1]]]).argmin(axis=1))
            sizes.append(len(order))
        radius /= 2
    return CoverTree(sample[order], sizes, parents)


def near_leaves(tree: CoverTree, radii: np.ndarray, reach: float) -> np.ndarray:
    """Which leaves can hold a pair within `reach`, by walking pairs of nodes down the levels."""
    between = angles(tree.centres, tree.centres)
    covers = [radii]
    for size, parent in zip(tree.sizes[-2::-1], tree.parents[::-1], strict=True):
        cover = np.full(size, -np.inf)
        np.maximum.at(cover, parent, between[np.arange(len(parent)), parent] + covers[0])
        covers.insert(0, cover)
    alive = np.ones((1, 1), dtype=bool)
    for level, (size, cover) in enumerate(zip(tree.sizes, covers, strict=True)):
        if level:
            parent = tree.parents[level - 1]
            alive = alive[parent][:, parent]
        alive = alive & (between[:size, :size] <= cover[:, None] + cover + reach + _SLACK)
    return alive


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in vectors), dtype="<f8").reshape(len(vectors), -1)


def unit_vectors(embeddings: DataFrame, size: int) -> DataFrame:
    """(vec_id, unit) in double precision for vectors of `size` parts that have a direction.

    Vectors that are zero or hold null or non-finite parts are left out.
    """
    vectors = embeddings.where(F.size("embedding") == size).select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            largest = np.abs(rows).max(axis=1, initial=0)
            good = np.isfinite(largest) & (largest > 0)
            rows = rows[good] / largest[good, None]
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            yield pa.record_batch({"vec_id": batch["vec_id"].filter(pa.array(good)),
                                   "unit": pa.array([r.astype("<f8").tobytes() for r in rows], pa.binary())})

    return vectors.where("vec_id IS NOT NULL").mapInArrow(run, "vec_id bigint, unit binary")


def _linked(table: pa.Table, cosine: float) -> pa.Table:
    """(vec_id, links, root) of one block: its members against themselves, if it has its
    own visitors, and against visitors. `root` is one vector of the same connected part."""
    member = table["member"].to_numpy()
    ids, rows = table["vec_id"].to_numpy(), _matrix(table["unit"].combine_chunks())
    members, visitors = np.flatnonzero(member), np.flatnonzero(~member)
    links, root = np.zeros(len(ids), dtype=np.int64), ids.copy()
    found = []
    for part in np.array_split(visitors, len(visitors) // 2_000 + 1):
        near = rows[part] @ rows[members].T >= cosine
        near &= ids[part][:, None] != ids[members]
        own = table["own"].to_numpy()[part]
        links[part] += near.sum(axis=1)
        links[members] += near[~own].sum(axis=0)  # own visitors are members too and count once
        a, b = np.nonzero(near)
        found.append((part[a], members[b]))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    place = {int(i): n for n, i in enumerate(ids)}
    same = np.array([place[int(i)] for i in ids])  # an own visitor and its member are one vector
    label = same.copy()
    while len(a):
        least = np.minimum(label[same[a]], label[same[b]])
        new = label.copy()
        np.minimum.at(new, same[a], least)
        np.minimum.at(new, same[b], least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    root = ids[label[same]]
    used = links > 0
    return pa.table({"vec_id": ids[used], "links": links[used], "root": root[used]})


def _links_of_size(embeddings: DataFrame, size: int, cosine: float, max_leaves: int) -> DataFrame | None:
    """(vec_id, links, root) rows of the blocks of all vectors of `size` parts, if there are any."""
    spark = embeddings.sparkSession
    units = written(unit_vectors(embeddings, size).dropDuplicates(["vec_id"]), "vector-units")
    count = units.count()
    leaves = min(max_leaves, -(-count // BLOCK))
    if not count:
        return None
    sample = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * leaves).toArrow()
    tree = build_tree(_matrix(sample["unit"].combine_chunks()), leaves)
    centres, reach = spark.sparkContext.broadcast(tree.centres), float(np.arccos(cosine))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                far = angles(_matrix(batch["unit"]), centres.value)
                yield pa.record_batch({**{c: batch[c] for c in ("vec_id", "unit")},
                                       "leaf": pa.array(far.argmin(axis=1), pa.int32()), "angle": far.min(axis=1)})

    placed = written(units.mapInArrow(settle, "vec_id bigint, unit binary, leaf int, angle double"), "vector-leaves")
    radii, blocks = np.full(len(tree.centres), -np.inf), np.zeros(len(tree.centres), dtype=np.int64)
    for leaf, radius, size in placed.groupBy("leaf").agg(F.max("angle"), F.count(F.lit(1))).collect():
        radii[leaf], blocks[leaf] = radius, -(-size // BLOCK)
    plan = spark.sparkContext.broadcast((radii, blocks, near_leaves(tree, radii, reach)))

    def visits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that can hold a partner of a row, each pair of leaves once."""
        radii, _, near = plan.value
        leaf = batch["leaf"].to_numpy()
        bound = angles(_matrix(batch["unit"]), centres.value) <= radii + reach + _SLACK
        return np.nonzero(bound & near[leaf] & (np.arange(len(radii)) >= leaf[:, None]))

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(plan.value[0]), dtype=np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(visits(batch)[1], minlength=len(total))
        yield pa.record_batch({"leaf": pa.array(np.arange(len(total)), pa.int32()), "n": pa.array(total)})

    # Each leaf gets as many parts as its own visitors fill.
    parts = np.ones(len(tree.centres), dtype=np.int64)
    for leaf, visitors in placed.mapInArrow(count_visits, "leaf int, n bigint").groupBy("leaf").agg(F.sum("n")).collect():
        parts[leaf] = max(1, -(-visitors // VISITORS))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send every vector to all blocks of the leaves it visits."""
        blocks = plan.value[1]
        for batch in batches:
            if not len(batch):
                continue
            leaf = batch["leaf"].to_numpy()
            who, to = visits(batch)
            times = blocks[to]
            who, to = np.repeat(who, times), np.repeat(to, times)
            block = np.arange(len(to)) - np.repeat(np.cumsum(times) - times, times)
            for rows in np.array_split(np.arange(len(who)), len(who) // 50_000 + 1):
                take = pa.array(who[rows])
                yield pa.record_batch({"leaf": pa.array(to[rows], pa.int32()), "block": pa.array(block[rows], pa.int64()),
                                       "vec_id": batch["vec_id"].take(take), "unit": batch["unit"].take(take),
                                       "own": pa.array(leaf[who[rows]] == to[rows])})

    def per_leaf(values: np.ndarray) -> Column:
        return F.get(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("leaf"))

    hashed = F.xxhash64("vec_id")
    visitors = placed.mapInArrow(visit, "leaf int, block bigint, vec_id bigint, unit binary, own boolean").withColumn(
        "part", F.pmod(hashed, per_leaf(parts))).withColumn("member", F.lit(False))
    members = placed.select("leaf", F.pmod(hashed, per_leaf(np.maximum(blocks, 1))).alias("block"), "vec_id", "unit",
                            F.lit(True).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), per_leaf(parts) - 1)).alias("part"),
                            F.lit(True).alias("member"))
    return written(members.unionByName(visitors).groupBy("leaf", "block", "part")
                    .applyInArrow(lambda table: _linked(table, cosine), "vec_id bigint, links bigint, root bigint"), "vector-links")


def vector_groups(embeddings: DataFrame, cosine: float = 0.95, max_leaves: int = 2_048) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `embeddings`.

    `n_links` counts the other vectors of the same length at `cosine` or more,
    `component_id` is the smallest vec_id reachable over such links, and only the vector of
    that id is `kept`. Vectors without a direction are linked with nothing. Rows with one id
    are one vector.
    """
    everyone = embeddings.select(F.col("vec_id").cast("bigint"))
    sizes = (embeddings.where("vec_id IS NOT NULL AND size(embedding) > 0").groupBy(F.size("embedding").alias("size"))
             .count().where("count > 1").orderBy("size").collect())
    links = [_links_of_size(embeddings, r["size"], cosine, max_leaves) for r in sizes]
    links = [x for x in links if x is not None]
    if not links:
        return everyone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                               F.lit(True).alias("kept"))
    found = functools.reduce(DataFrame.unionByName, links)
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = component_labels(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return everyone.join(counts, "vec_id", "left").join(components, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_groups(spark, extract_dir: str) -> DataFrame:
    """Links among all embeddings of a folder."""
    return vector_groups(spark.read.parquet(f"{extract_dir}/embeddings.parquet"))
