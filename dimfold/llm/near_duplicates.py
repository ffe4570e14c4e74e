"""Near-duplicate documents: MinHash banding, signature verification, exact confirmation, components.

Two documents are linked when the sets of their five-word shingles overlap by 75% or more.
Finding all links takes these steps:

1. Every document gets its shingle set's identity and the band keys of a MinHash signature.
   Documents with equal sets are one node from here on, however many copies there are.
2. Nodes that share a band key belong to one family (a connected component of the band buckets).
3. Within a family, signatures choose the pairs worth comparing and full sets confirm them.  The
   search walks from confirmed node to confirmed node and compares each only with nodes not yet
   reached, so it gives a spanning set of links and never all pairs of a group.  A family too
   large for one task is cut into blocks, and every two blocks are compared in a task of their own.
4. The links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimfold.llm.components import connected_components
from dimfold.llm.tables import bound_batches, materialize, runs
from dimfold.llm.words import mix, shingle_sets

WIDTH = 5
SIMILARITY = (75, 100)
BANDS, ROWS = 32, 4
#: Shingles of a family that one side of a comparison holds (8 bytes each).
BLOCK = 2_000_000
#: How far below the threshold a signature's estimate may lie, in standard errors, to be compared.
SLACK = 6.0


def _hash_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(977)
    return rng.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1), rng.integers(0, 1 << 32, n, dtype=np.uint32)


def signatures(sets: list[np.ndarray], n: int = BANDS * ROWS) -> np.ndarray:
    """For each of the non-empty sets, the least value of each of ``n`` universal hash functions."""
    out = np.empty((len(sets), n), np.uint32)
    factors, shifts = _hash_family(n)
    begin = 0
    while begin < len(sets):  # some sets at a time, which stay in the processor's cache
        end, size = begin, 0
        while end < len(sets) and (size == 0 or size + len(sets[end]) <= 1 << 15):
            size += len(sets[end])
            end += 1
        x = (np.concatenate(sets[begin:end]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[begin:end - 1]], dtype=np.int64)])
        hashed = np.empty_like(x)
        for i in range(n):
            np.multiply(x, factors[i], out=hashed)
            hashed += shifts[i]
            out[begin:end, i] = np.minimum.reduceat(hashed, starts)
        begin = end
    return out


def _set_id(shingles: np.ndarray) -> bytes:
    """128 bits that name a set: its size enters both halves."""
    n = np.uint64(len(shingles))
    return np.array([mix(shingles).sum() + n, mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum() ^ n], np.uint64).tobytes()


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "set_id", "bands"]
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    weights = np.array([3, 5, 7, 11][:ROWS], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), WIDTH))
        filled = [s for s in sets if len(s)]
        rows = signatures(filled).astype(np.uint64).reshape(-1, BANDS, ROWS)
        keys = iter((mix(mix(rows) @ weights + salt)).view(np.int64))
        sizes = [len(s) for s in sets]
        ids = [_set_id(s) if len(s) else None for s in sets]
        bands = [next(keys) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], names)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle sets of nodes; rows whose text is not the node's own are left out."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), WIDTH))
        own = [len(s) > 0 and _set_id(s) == i for s, i in zip(sets, batch.column("set_id").to_pylist())]
        out = batch.drop_columns(["text"])
        packed = pa.array([s.tobytes() if o else None for s, o in zip(sets, own)], pa.binary())
        yield out.append_column("shingles", packed).filter(pa.array(own, pa.bool_()))


def spanning_links(ids: list[int], sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all members whose sets overlap enough, directly or through others."""
    part, whole = SIMILARITY
    share = part / whole
    marks = signatures(sets)
    sizes = np.array([len(s) for s in sets])
    least = share - SLACK * (share * (1 - share) / marks.shape[1]) ** 0.5
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    members = [codes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    present = np.zeros(codes.max() + 1, bool)
    rest = np.arange(1, len(ids))
    reached = [0]
    while len(rest) or reached:
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        x = reached.pop()
        if not len(rest):
            break
        alike = ((marks[rest] == marks[x]).mean(axis=1) >= least)
        alike &= whole * np.minimum(sizes[rest], sizes[x]) >= part * np.maximum(sizes[rest], sizes[x])
        at = np.flatnonzero(alike)
        if not len(at):
            continue
        near = rest[at]
        present[members[x]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
        common = np.add.reduceat(present[np.concatenate([members[i] for i in near])], starts, dtype=np.int64)
        present[members[x]] = False
        linked = whole * common >= part * (sizes[near] + sizes[x] - common)
        for i in near[linked]:
            yield ids[x], ids[i]
        reached += near[linked].tolist()
        rest = np.delete(rest, at[linked])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for family in runs(batches, ["family", "low", "high"]):
        ids = family.column("node").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in family.column("shingles").to_pylist()]
        if len(ids) > 1:
            found = list(spanning_links(ids, sets))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored): ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (whether the document is that one).

    Null and empty texts, and texts without words, have no shingles and are linked with nothing,
    as are rows without a doc_id (component_id null, kept).  Equal texts are always linked.  Rows
    that repeat a doc_id each get a result row, and all of them count as that one document.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = materialize(texts.mapInArrow(_fingerprints, "doc_id long, n_shingles long, set_id binary, bands array<long>"), "fingerprints")

    nodes = prints.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.min("n_shingles").alias("size"), F.any_value("bands").alias("bands"))
    nodes = materialize(nodes, "sets")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    families = connected_components(bands.join(shared.select("band", "first"), "band").filter("node > first").select("node", "first").distinct(), "node", "first")

    members = nodes.select("node", "set_id", "size").join(families.withColumnRenamed("component", "family"), "node")
    volumes = members.groupBy("family").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    members = members.join(volumes, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    compared = (
        texts.join(members, texts.doc_id == members.node)
        .select("family", "node", "set_id", "block", "blocks", "text")
        .mapInArrow(_sets, "family long, node long, set_id binary, block int, blocks int, shingles binary")
        .dropDuplicates(["node", "set_id"])  # a doc_id may have several texts
        .withColumn("other", F.explode(others))
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "shingles"))
    links = compared.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high").mapInArrow(_links, "a long, b long")
    groups = connected_components(links, "a", "b")

    named = nodes.select("set_id", "node").join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("found"))
    out = prints.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
