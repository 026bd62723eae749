"""Nearest neighbours by cosine: a block matrix join over quantised vectors.

Queries and candidates meet in tiles. A product of int8 codes gives all cosines
of a tile with a bound on their error; only pairs that can still reach the top
are computed again from the original vectors, and per query a heap keeps the
best. The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Queries of a tile, candidates multiplied at a time, and pairs recomputed at a time.
TILE_QUERIES, TILE_CANDIDATES, BLOCK_PAIRS = 4096, 1024, 20_000


class Vectors:
    """A block of vectors: ids, originals, norms, int8 codes with their scale, and the length of the coding error."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.norm = np.sqrt(np.square(rows.astype(np.longdouble)).sum(axis=1))
        unit = (rows / self.norm[:, None]).astype(np.float64)
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(np.square(unit - self.codes * self.scale[:, None]).sum(axis=1)) + 1e-6


class Tile:
    """The queries of one tile with a heap of (cosine, -id) each."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        self.enough = np.full(len(queries.ids), -np.inf)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        """Offer a block of candidates. Of equal vectors only the k + 1 smallest ids can matter."""
        _, same = np.unique(np.ascontiguousarray(rows).view(np.dtype((np.void, rows.shape[1] * 8))).ravel(), return_inverse=True)
        order = np.lexsort((ids, same))
        start = np.flatnonzero(np.r_[True, np.diff(same[order]) > 0])
        place = np.arange(len(order)) - np.repeat(start, np.diff(np.r_[start, len(order)]))
        useful = order[place <= self.k]
        for at in range(0, len(useful), TILE_CANDIDATES):
            part = useful[at:at + TILE_CANDIDATES]
            self._compare(Vectors(ids[part], rows[part]))

    def _compare(self, found: Vectors) -> None:
        q = self.queries
        exact = np.float32 if found.rows.shape[1] <= 1000 else np.float64
        cosine = (q.codes.astype(exact) @ found.codes.T.astype(exact)) * q.scale[:, None] * found.scale
        error = q.error[:, None] + (1 + q.error[:, None]) * found.error
        own = q.ids[:, None] == found.ids
        cosine[own] = -np.inf
        enough = self.enough
        if cosine.shape[1] > self.k:
            enough = np.maximum(enough, np.partition(cosine - error, -self.k, axis=1)[:, -self.k])
        row, col = np.nonzero((cosine + error >= enough[:, None]) & ~own)
        for at in range(0, len(row), BLOCK_PAIRS):
            i, j = row[at:at + BLOCK_PAIRS], col[at:at + BLOCK_PAIRS]
            dot = (q.rows[i].astype(np.longdouble) * found.rows[j]).sum(axis=1)
            score = (dot / (q.norm[i] * found.norm[j])).astype(np.float64)
            for r, s, vec in zip(i.tolist(), score.tolist(), found.ids[j].tolist()):
                heap = self.heaps[r]
                if len(heap) < self.k:
                    heapq.heappush(heap, (s, -vec))
                else:
                    heapq.heappushpop(heap, (s, -vec))
        self.enough = np.array([h[0][0] if len(h) == self.k else -np.inf for h in self.heaps])

    def best(self) -> pa.RecordBatch:
        found = [(q, -vec, s) for q, heap in zip(self.queries.ids.tolist(), self.heaps) for s, vec in heap]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])


def tile_search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best candidates per query of each tile; rows come sorted by tile, queries first."""
    now, ids, rows, tile = None, [], [], None
    for batch in batches:
        tiles, candidate, vec_ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
        lists = batch.column(3)
        starts = lists.offsets.to_numpy()
        values = lists.values.to_numpy()
        edges = np.flatnonzero(np.r_[True, (np.diff(tiles) != 0) | (np.diff(candidate.astype(int)) != 0), True]) if len(tiles) else []
        for a, b in zip(edges, edges[1:]):
            if tiles[a] != now:
                if tile:
                    yield tile.best()
                now, ids, rows, tile = tiles[a], [], [], None
            part = values[starts[a]:starts[b]].reshape(b - a, -1)
            if not candidate[a]:
                ids.append(vec_ids[a:b])
                rows.append(part)
            elif ids:
                tile = tile or Tile(Vectors(np.concatenate(ids), np.concatenate(rows)), k)
                tile.add(vec_ids[a:b], part)
    if tile:
        yield tile.best()


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                       parts: int | None = None) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query: ``query_id, rank, vec_id, score``.

    ``is_query`` marks the rows of ``vectors`` that are queries; every row but
    the query's own is a candidate. The candidates are dealt over ``parts``
    and meet each group of queries there; unless given, their number grows with
    the square root of the table. Nearest first, equal cosines by the smaller id;
    all candidates if there are fewer than ``k``.

    Vectors that are null, zero or hold null or non-finite components take no
    part. Vectors of different lengths are not compared. Rows with a null id are
    left out, and rows that repeat an id are not neighbours of each other. Other
    columns are ignored.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            is_query.alias("is_query")).where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = usable.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries")).first()
    n_groups = -(-sizes["queries"] // TILE_QUERIES)
    parts = parts or max(24, round(sizes["rows"] ** 0.5 / 24))
    group = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_groups, 1)))
    part = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(parts))

    def tile(group: Column, part: Column) -> Column:
        return (F.size("vector") * F.lit(max(n_groups, 1)) + group) * parts + part

    asked = usable.where("is_query").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        tile(group, F.col("part")).alias("tile"), F.lit(False).alias("candidate"), "vec_id", "vector")
    offered = usable.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)) if n_groups else F.array().cast("array<int>"))).select(
        tile(F.col("group"), part).alias("tile"), F.lit(True).alias("candidate"), "vec_id", "vector")
    met = asked.union(offered).repartition("tile").sortWithinPartitions("tile", "candidate")
    found = met.mapInArrow(lambda batches: tile_search(batches, k), "query_id long, vec_id long, score double")
    nearest = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
