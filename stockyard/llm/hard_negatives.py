"""Hard negatives for contrastive training: rows of other labels that come close to an anchor's positives.

Anchors are clustered by direction. For each cluster the candidates are sorted once by an
upper bound on their product with any of its members: a candidate at angle t from the
centre is at least t - r from a member, r being the cluster's radius. Every member walks
this shared list and stops as soon as the bound rules out that anything better follows, so
the result is exact.

Candidates are dealt into chunks of bounded size. Anchors visit all chunks, and the best
of each chunk are merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.operators.ranking import top_per_group

#: Anchors that the cluster centres are learned from, and the number of clusters. Neither changes the result.
SAMPLE, CLUSTERS = 4096, 64
#: Bytes of the candidates that one task holds at once, and chunks at least, so that small tables use several tasks.
CHUNK_BYTES, FEWEST_CHUNKS = 1 << 25, 12
#: Candidates a walk looks at first; each further step is twice as long.
_FIRST_STEP = 256
#: Allowance for rounding, as a share of the largest possible product.
_ROUNDING = 1e-6
_EXACT = 2.0 ** 53


@dataclass
class _Clusters:
    centres: np.ndarray
    radii: np.ndarray


def _matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """``vectors`` times ``scale``, rounded down, as rows of ``width`` numbers; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale)


def _directions(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def _learn_centres(sample: np.ndarray) -> np.ndarray:
    """Directions around which the rows of ``sample`` gather (k-means by angle)."""
    rows = _directions(sample)
    centres = rows[np.linspace(0, len(rows) - 1, min(CLUSTERS, len(rows))).astype(int)]
    for _ in range(5):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(np.any(sums != 0, axis=1, keepdims=True), _directions(sums), centres)
    return centres


def _angles(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_directions(rows) @ centres.T, -1, 1))


class _Chunk:
    """Candidates of one chunk, and their order for the cluster that was asked for last."""

    def __init__(self, batches: list[pa.RecordBatch], width: int, scale: int, clusters: _Clusters):
        self.ids = np.concatenate([b.column("vec_id").to_numpy() for b in batches])
        self.labels = np.concatenate([b.column("label").to_numpy() for b in batches])
        self.rows = np.concatenate([_matrix(b.column("embedding"), width, scale) for b in batches])
        self.norms = np.linalg.norm(self.rows, axis=1)
        self._clusters, self._cluster = clusters, None

    def by_bound(self, cluster: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the shared list of ``cluster``, and the bounds in that order, for members of length 1."""
        if cluster != self._cluster:
            away = _angles(self.rows, self._clusters.centres[cluster:cluster + 1])[:, 0] - self._clusters.radii[cluster]
            bounds = self.norms * (np.cos(np.maximum(away, 0)) + _ROUNDING)
            order = np.argsort(-bounds, kind="stable")
            self._cluster, self._list = cluster, (order, bounds[order])
        return self._list


def _walk(chunk: _Chunk, members: pa.RecordBatch, rows: np.ndarray, cluster: int, k: int, same: bool,
          window: Callable[[int], tuple[float, float]]) -> Iterator[tuple[int, int, int, int]]:
    """The ``k`` best candidates (anchor, slot, candidate, score) for every slot of every member.

    A slot is the score of a positive; ``window`` gives the lowest and highest score that it accepts.
    """
    order, bounds = chunk.by_bound(cluster)
    ids, labels = members.column("vec_id").to_pylist(), members.column("label").to_pylist()
    windows = [[window(slot) for slot in slots] for slots in members.column("slots").to_pylist()]
    norms = np.linalg.norm(rows, axis=1)
    if len(order) and norms.max(initial=0) * chunk.norms.max() >= _EXACT:
        raise ValueError("vectors are too long for exact products")
    nothing = np.empty(0), np.empty(0, np.int64)
    best = [[nothing] * len(w) for w in windows]
    walking, start, step = list(range(len(ids))), 0, _FIRST_STEP
    while walking and start < len(order):
        part = order[start:start + step]
        start, step = start + step, step * 2
        ahead = bounds[start] if start < len(order) else -np.inf
        part_ids, part_labels = chunk.ids[part], chunk.labels[part]
        going = []
        for scores, i in zip(rows[walking] @ chunk.rows[part].T, walking, strict=True):
            fits = ((part_labels == labels[i]) == same) & (part_ids != ids[i])
            open_slots = False
            for slot, (lowest, highest) in enumerate(windows[i]):
                held, held_ids = best[i][slot]
                least = held[-1] if len(held) == k else lowest
                met = np.flatnonzero(fits & (scores >= least) & (scores <= highest))
                if len(met):
                    held, held_ids = np.r_[held, scores[met]], np.r_[held_ids, part_ids[met]]
                    first = np.lexsort((held_ids, -held))[:k]
                    best[i][slot] = held, held_ids = held[first], held_ids[first]
                    least = held[-1] if len(held) == k else lowest
                open_slots |= bool(norms[i] * ahead >= least)
            if open_slots:
                going.append(i)
        walking = going
    for i, slots in enumerate(best):
        for slot, (held, held_ids) in enumerate(slots):
            for score, found in zip(held.tolist(), held_ids.tolist(), strict=True):
                yield ids[i], slot, found, int(score)


def _search(queries: DataFrame, candidates: DataFrame, chunks: int, clusters: _Clusters, width: int, scale: int, k: int,
            same: bool, window: Callable[[int], tuple[float, float]]) -> DataFrame:
    """Per slot of each query, its ``k`` best candidates: anchor_id, slot, vec_id, score and rank."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, chunk = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("chunk", "cluster")], axis=1)
            edges = np.flatnonzero(np.r_[True, np.any(keys[1:] != keys[:-1], axis=1), True]) if len(keys) else []
            found: list[tuple[int, int, int, int]] = []
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                rows, (at, cluster) = batch.slice(start, end - start), keys[start].tolist()
                if at != number:
                    number, held, chunk = at, [], None
                if cluster < 0:
                    held.append(rows)
                elif held:
                    chunk = chunk or _Chunk(held, width, scale, clusters)
                    found += _walk(chunk, rows, _matrix(rows.column("embedding"), width, scale), cluster, k, same, window)
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor_id", "slot", "vec_id", "score"])

    columns = ["chunk", "cluster", "vec_id", "label", "embedding", "slots"]
    dealt = candidates.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("chunk"), F.lit(-1).alias("cluster"),
        "vec_id", "label", "embedding", F.lit(None).cast("array<long>").alias("slots"))
    visitors = queries.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).select(columns)
    met = dealt.unionByName(visitors).repartition(chunks, F.col("chunk")).sortWithinPartitions("chunk", "cluster").mapInArrow(
        visit, "anchor_id long, slot long, vec_id long, score long")
    return top_per_group(met, ["anchor_id", "slot"], [F.col("score").desc(), F.col("vec_id")], k)


def _assigned(anchors: DataFrame, centres: np.ndarray, width: int, scale: int) -> DataFrame:
    """Anchors with the number of their cluster and their angle to its centre."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = _angles(_matrix(batch.column("embedding"), width, scale), centres)
            nearest = np.argmin(angles, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest, pa.int32()), pa.array(angles[np.arange(len(nearest)), nearest])],
                names=[*batch.schema.names, "cluster", "angle"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema.fields)
    return anchors.mapInArrow(assign, f"{fields}, cluster int, angle double")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high as the positives of each anchor.

    ``vectors`` has vec_id, embedding and label, ``anchors`` the vec_id of some of them.
    Components are multiplied by ``scale`` and rounded down; a score is the inner product
    with the anchor, higher ones come first, ties by smaller vec_id. An anchor's positives
    are its ``positives`` best other rows of the same label. For each of them, the
    ``negatives`` best rows of other labels whose score lies within ``percent`` of the
    positive's are returned: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Fewer are returned where there are fewer.

    Rows with a null id or label, a null vector or a null or non-finite component take no
    part. A shorter vector counts as if it ended in zeros. Vectors so long that a score could
    pass 2**53 make the job fail. Repeated rows count each time; rows that share an id are never
    each other's positives or negatives.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    size = usable.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width")).first()
    width = max(1, size["width"])
    chunks = max(FEWEST_CHUNKS, -(-size["rows"] * width * 8 // CHUNK_BYTES))

    chosen = usable.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", "label", "embedding")
    sample = chosen.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow().column("embedding").combine_chunks()
    centres = _learn_centres(_matrix(sample, width, scale)) if len(sample) else np.zeros((1, width))
    placed = _assigned(chosen, centres, width, scale).checkpoint()
    radii = np.zeros(len(centres))
    for cluster, radius in placed.groupBy("cluster").agg(F.max("angle")).collect():
        radii[cluster] = radius
    clusters = _Clusters(centres, radii)

    everything = placed.withColumn("slots", F.array(F.lit(0).cast("long")))
    best = _search(everything, usable, chunks, clusters, width, scale, positives, True, lambda _: (-np.inf, np.inf)).select(
        "anchor_id", F.struct("rank", F.col("vec_id").alias("id"), "score").alias("positive"))
    listed = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list("positive")).alias("positives")).checkpoint()
    wanted = placed.join(listed.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumn("slots", F.col("positives.score"))
    low, high = percent
    found = _search(wanted, usable, chunks, clusters, width, scale, negatives, False,
                    lambda score: (-(-low * score // 100), high * score // 100))
    positive = F.get("positives", F.col("slot").cast("int"))
    return found.join(listed, "anchor_id").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
