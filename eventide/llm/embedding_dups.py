"""Link embeddings of high cosine similarity, through a graph searched from many places.

1. Vectors that lie close together become one ball. Its vectors are all linked with
   each other, so a group of near copies is never paired with itself.
2. Every ball's centre goes to the shards of its nearest cluster centres. A pruned
   graph is built on each of these overlapping shards, and a ball's edges from all
   its shards are put together.
3. Every centre searches its nearest shard, from the medoid and from its own place,
   for all centres in whose balls a linked vector may be.
4. An audit compares some centres with all others. If the searches missed too much,
   shards overlap more and the search is repeated.
5. Balls near enough are linked as a whole; of others the vectors are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.storage import written
from eventide.llm.vector_graph import build, search, unit
from eventide.session import ensure_shipped

SAMPLE = 20_000  # vectors that cluster centres are fitted on
SHARD = 1_000  # vectors for each cluster centre
MOST_CENTRES = 4_096
LARGEST_PART = 4_096  # vectors of a shard in one task; larger shards are dealt out
AUDITED = 1_000
WIDTH = 16
ROUNDING = 1e-6  # angles this close to a bound are left to the comparison of vectors


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors stored as bytes, one in each row."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "float64").reshape(len(rows), -1)


def angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def unit_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` with the vector at length one as bytes, NULL if it has no direction."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    usual = rows.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = (F.size("v") == F.lit(usual["n"] if usual else 0)) & F.forall(
        "v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("v", lambda x: x != 0)

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column(1)
            some = v.drop_null()
            rows = iter(unit(some.flatten().to_numpy().reshape(len(some), -1)) if len(some) else ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(
                [next(rows).tobytes() if ok else None for ok in v.is_valid().to_pylist()], pa.binary())], ["id", "vector"])

    return rows.select("id", F.when(whole, F.col("v"))).mapInArrow(scaled, "id long, vector binary")


def cluster_centres(vectors: DataFrame, rows: int, rounds: int = 6) -> np.ndarray:
    """Centres of about ``SHARD`` vectors each, fitted on the ``SAMPLE`` vectors of the least hashes."""
    sample = matrix(vectors.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow().column(0))
    centres = sample[:min(MOST_CENTRES, max(1, rows // SHARD))]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        used = np.abs(total).max(axis=1) > 0
        centres = unit(total[used])
    return centres


def in_shards(vectors: DataFrame, centres: np.ndarray, copies: int) -> DataFrame:
    """Every row once for each of its ``copies`` nearest centres, as ``shard`` and ``nth`` (0 for the nearest)."""
    copies = min(copies, len(centres))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest = np.argsort(-(matrix(batch.column("vector")) @ centres.T), axis=1, kind="stable")[:, :copies]
                for nth in range(copies):
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(nearest[:, nth].astype("int32")), pa.array([nth] * len(batch), pa.int32())],
                        [*batch.schema.names, "shard", "nth"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(place, f"{fields}, shard int, nth int")


def with_parts(placed: DataFrame) -> DataFrame:
    """Adds ``parts``, the number of tasks that a shard needs, and the ``part`` that holds the row."""
    sizes = placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / LARGEST_PART).cast("int").alias("parts"))
    # One row for each cluster centre.
    return placed.join(F.broadcast(sizes), "shard").withColumn("part", F.pmod(F.xxhash64("vector"), "parts").cast("int"))


def balls_of(vectors: DataFrame, radius: float) -> DataFrame:
    """``ball, vector, reach, size, ids, vectors``: the centre, the greatest angle to it, and the vectors held.

    The centre is the mean of all vectors near the first one left, for copies
    scatter around a middle that none of them need be at.
    """
    def gather(table: pa.Table) -> pa.Table:
        ids, rows = table.column("id").to_pylist(), matrix(table.column("vector"))
        free, found = np.arange(len(rows)), []
        while len(free):
            centre = rows[free[0]]
            apart = angle(rows[free] @ centre)
            around = apart <= min(2 * radius, 1.5)
            if around.sum() > 1:
                middle = unit(rows[free[around]].mean(axis=0, keepdims=True))[0]
                if angle(rows[free[0]] @ middle) <= radius:
                    centre, apart = middle, angle(rows[free] @ middle)
            inside = apart <= radius
            inside[0] = True
            own = free[inside]
            found.append((centre.tobytes(), float(apart[inside].max()), len(own), [ids[k] for k in own], rows[own].tobytes()))
            free = free[~inside]
        return pa.table(dict(zip(("vector", "reach", "size", "ids", "vectors"), map(list, zip(*found)))), pa.schema(
            {"vector": pa.binary(), "reach": pa.float64(), "size": pa.int64(), "ids": pa.list_(pa.int64()),
             "vectors": pa.binary()}))

    found = vectors.groupBy("shard", "part").applyInArrow(
        gather, "vector binary, reach double, size long, ids array<long>, vectors binary")
    return found.select(F.monotonically_increasing_id().alias("ball"), "*")


def near_balls(balls: DataFrame, centres: np.ndarray, copies: int, cosine: float) -> DataFrame:
    """``a, b, apart``: pairs of balls whose centres have ``cosine`` at least, as the graph search finds them."""
    placed = with_parts(written(in_shards(balls.select("ball", "vector"), centres, copies), "ball-shards"))
    # A centre asks every part of its nearest shard, and is itself in one part of each of its shards.
    asked = F.when(F.col("nth") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    rows = placed.select("shard", "ball", "vector", (F.col("nth") == 0).alias("asks"), F.col("part").alias("own"),
                         F.explode(asked).alias("part")).withColumn("member", F.col("own") == F.col("part")).drop("own")

    def edges(table: pa.Table) -> pa.Table:
        names = table.column("ball").to_numpy()
        return pa.table({"node": names, "edges": pa.array([names[e].tolist() for e in build(matrix(table.column("vector")))],
                                                         pa.list_(pa.int64()))})

    graph = (rows.where("member").groupBy("shard", "part").applyInArrow(edges, "node long, edges array<long>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))

    def find(table: pa.Table) -> pa.Table:
        members = table.filter(table.column("member"))
        names, vectors = members.column("ball").to_pylist(), matrix(members.column("vector"))
        at = {name: k for k, name in enumerate(names)}
        near = [np.array([at[e] for e in ends if e in at], "int64") for ends in members.column("edges").to_pylist()]
        medoid = int((vectors @ vectors.sum(axis=0)).argmax()) if names else None
        a, b, apart = [], [], []
        asking = table.filter(table.column("asks"))
        for name, query in zip(asking.column("ball").to_pylist(), matrix(asking.column("vector")) if len(asking) else ()):
            starts = [medoid, at[name]] if name in at else [medoid]
            found = [k for k in search(query, starts, vectors, near, cosine, WIDTH) if names[k] != name] if names else []
            a += [min(name, names[k]) for k in found]
            b += [max(name, names[k]) for k in found]
            apart += angle(vectors[found] @ query).tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "apart": pa.array(apart, pa.float64())})

    found = (rows.join(graph, F.col("ball") == F.col("node")).drop("node").groupBy("shard", "part")
             .applyInArrow(find, "a long, b long, apart double"))
    return found.groupBy("a", "b").agg(F.min("apart").alias("apart"))


def recall(balls: DataFrame, pairs: DataFrame, cosine: float) -> float:
    """The share of near balls found, for the ``AUDITED`` balls of the least hashes against all."""
    asked = balls.select("ball", "vector").orderBy(F.xxhash64("vector", "ball")).limit(AUDITED).toArrow()
    names, queries = asked.column(0).to_numpy(), matrix(asked.column(1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                others = batch.column(0).to_numpy()
                query, other = np.nonzero(queries @ matrix(batch.column(1)).T >= cosine)
                x, y = names[query], others[other]
                yield pa.RecordBatch.from_arrays([np.minimum(x, y)[x != y], np.maximum(x, y)[x != y]], ["a", "b"])

    true = balls.select("ball", "vector").mapInArrow(compare, "a long, b long").distinct()
    counted = true.join(pairs.select("a", "b", F.lit(1).alias("hit")), ["a", "b"], "left").agg(
        F.count("hit").alias("hits"), F.count(F.lit(1)).alias("all")).first()
    return counted["hits"] / counted["all"] if counted["all"] else 1.0


def compared(pairs: DataFrame, balls: DataFrame, cosine: float) -> DataFrame:
    """For pairs of balls, with how many vectors of the other ball each vector is linked: ``a, b, of_a, of_b``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column("size").to_pylist()
            of_a, of_b = [], []
            for n, left, right in zip(size, batch.column("vectors").to_pylist(), batch.column("others").to_pylist()):
                left = np.frombuffer(left, "float64").reshape(n, -1)
                linked = left @ np.frombuffer(right, "float64").reshape(-1, left.shape[1]).T >= cosine
                of_a.append(linked.sum(axis=1).tolist())
                of_b.append(linked.sum(axis=0).tolist())
            counts = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(of_a, counts),
                                              pa.array(of_b, counts)], ["a", "b", "of_a", "of_b"])

    return (pairs.join(balls.select(F.col("ball").alias("a"), "size", "vectors"), "a")
            .join(balls.select(F.col("ball").alias("b"), F.col("vectors").alias("others")), "b")
            .select("a", "b", "size", "vectors", "others")
            .mapInArrow(compare, "a long, b long, of_a array<long>, of_b array<long>").where(F.exists("of_a", lambda n: n > 0)))


def both_ways(pairs: DataFrame, of_a: str, of_b: str) -> DataFrame:
    return pairs.select(F.col("a").alias("ball"), F.col(of_a).alias("n")).union(pairs.select("b", of_b))


def linked_vectors(table: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding",
                   least_recall: float = 0.98, report: Callable[[int, float], None] | None = None) -> DataFrame:
    """For every vector, how many others have at least ``cosine`` to it, and its group.

    Returns a row per input row: ``vec_id, n_links, component_id`` (the least id
    that links lead to, itself included) and ``kept`` (it has that id). Every link
    counted holds exactly; a few may be missed, as the search is approximate.
    ``report`` is told the copies in shards and the recall of every audit.
    Vectors that are NULL or zero, that have a NULL or infinite component or another
    length than most, are linked with nothing. Rows that repeat an id are rows of
    their own: equal vectors are linked, and all rows with the least id are kept.
    """
    ensure_shipped(table.sparkSession)
    vectors = written(unit_vectors(table, id_col, vector_col), "unit-vectors")
    directed = vectors.where("vector IS NOT NULL")
    alone = vectors.where("vector IS NULL").select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                                                   F.col("id").alias("component_id"))
    rows = directed.count()
    if not rows:
        return alone.withColumn("kept", F.lit(True))

    reach = math.acos(cosine)
    radius = reach / 2 - ROUNDING  # so that all vectors of a ball are linked
    balls = written(balls_of(with_parts(in_shards(directed, cluster_centres(directed, rows), 1)), radius), "balls")
    centres = cluster_centres(balls, balls.count())
    copies, within = 3, math.cos(min(math.pi, reach + 2 * radius + ROUNDING))
    while True:
        pairs = written(near_balls(balls, centres, copies, within), "near-balls")
        found = recall(balls, pairs, within)
        if report:
            report(copies, found)
        if found >= least_recall or copies >= len(centres):
            break
        copies *= 2

    about = balls.select("ball", "reach", "size")
    pairs = (pairs.join(about.toDF("a", "reach_a", "size_a"), "a").join(about.toDF("b", "reach_b", "size_b"), "b")
             .withColumn("whole", F.col("apart") + F.col("reach_a") + F.col("reach_b") <= reach - ROUNDING)
             .where(F.col("apart") - F.col("reach_a") - F.col("reach_b") <= reach + ROUNDING))
    whole = pairs.where("whole")
    partly = written(compared(pairs.where("NOT whole").select("a", "b"), balls, cosine), "compared-balls")
    to_all = both_ways(whole, "size_b", "size_a").groupBy("ball").agg(F.sum("n").alias("to_all"))
    to_some = (both_ways(partly, "of_a", "of_b").select("ball", F.posexplode("n").alias("at", "n"))
               .groupBy("ball", "at").agg(F.sum("n").alias("to_some")))
    named = components(whole.select("a", "b").union(partly.select("a", "b"))).select(F.col("node").alias("ball"), "component")
    groups = written(balls.select("ball", "size", F.array_min("ids").alias("least")).join(named, "ball", "left")
                     .join(to_all, "ball", "left").select("ball", F.coalesce("component", "ball").alias("component"), "least",
                                                          (F.col("size") - 1 + F.coalesce("to_all", F.lit(0))).alias("n")),
                     "ball-groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    each = (balls.select("ball", F.posexplode("ids").alias("at", "vec_id"))
            .join(groups.join(least, "component").select("ball", "n", "component_id"), "ball")
            .join(to_some, ["ball", "at"], "left")
            .select("vec_id", (F.col("n") + F.coalesce("to_some", F.lit(0))).alias("n_links"), "component_id"))
    return each.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
