"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers. The best rows for an anchor come
from a threshold algorithm: every dimension has its rows in order, and the
anchor reads all these lists from the end that its own component favours. A row
seen in any list is scored in full. No row still unseen can score more than the
sum over the lists of where the reading stands; once that is below the last row
kept, the rest need not be looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.session import new_run_dir, persist_parquet

#: Anchors of a tile, rows whose lists are ordered at a time, and rows read from each list in the first step.
TILE_ANCHORS, BLOCK_ROWS, FIRST_DEPTH = 4096, 8192, 16

#: Whole numbers up to here are exact in double precision.
EXACT = 2 ** 53


class Lists:
    """A block of rows with one list per dimension, in ascending order."""

    def __init__(self, ids: np.ndarray, labels: pa.Array, codes: np.ndarray):
        self.ids, self.labels = ids, labels
        largest = float(np.abs(codes).max(initial=0))
        self.codes = codes.astype(np.float64) if codes.shape[1] * largest ** 2 < EXACT else codes
        self.order = np.argsort(codes, axis=0).T
        self.values = np.take_along_axis(codes.T, self.order, axis=1)


class Windows:
    """The best ``k`` rows (score, id) of each score range of one anchor. Ranges are in hundredths."""

    def __init__(self, anchor: tuple, ranges: list[tuple[int, int]], k: int):
        (self.id, self.label, self.code), self.ranges, self.k = anchor, ranges, k
        self.scores = [np.empty(0, np.int64) for _ in ranges]
        self.ids = [np.empty(0, np.int64) for _ in ranges]

    def done(self, threshold: int) -> bool:
        """Whether no row that scores ``threshold`` or less can enter any window."""
        return all(100 * threshold < low or (len(s) == self.k and threshold < s[-1]) for (low, _), s in zip(self.ranges, self.scores))

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        for w, (low, high) in enumerate(self.ranges):
            fits = (100 * scores >= low) & (100 * scores <= high)
            if len(self.scores[w]) == self.k:
                fits &= scores >= self.scores[w][-1]
            if fits.any():
                held, numbers = np.r_[self.scores[w], scores[fits]], np.r_[self.ids[w], ids[fits]]
                best = np.lexsort((numbers, -held))[:self.k]
                self.scores[w], self.ids[w] = held[best], numbers[best]

    def search(self, block: Lists, same_label: bool) -> None:
        """The threshold algorithm over one block."""
        rows, code = len(block.ids), self.code
        allowed = pc.equal(block.labels, self.label).to_numpy(zero_copy_only=False) == same_label
        allowed &= block.ids != self.id
        used, up = np.flatnonzero(code), code[code != 0] < 0
        unseen, depth, last = np.ones(rows, bool), FIRST_DEPTH, 0
        weights = code.astype(block.codes.dtype)
        while last < rows:
            depth = min(depth, rows)
            fresh = np.zeros(rows, bool)
            fresh[block.order[used[up], last:depth]] = True
            fresh[block.order[used[~up], rows - depth:rows - last]] = True
            fresh &= unseen
            unseen &= ~fresh
            found = np.flatnonzero(fresh & allowed)
            self.offer((block.codes[found] @ weights).astype(np.int64), block.ids[found])
            edge = np.where(up, block.values[used, depth - 1], block.values[used, rows - depth])
            if self.done(int(code[used] @ edge)):
                return
            depth, last = 4 * depth, depth
        # An anchor of zeros has no list to read.
        found = np.flatnonzero(unseen & allowed)
        self.offer((block.codes[found] @ weights).astype(np.int64), block.ids[found])


def search_tiles(batches: Iterator[pa.RecordBatch], k: int, same_label: bool) -> Iterator[pa.RecordBatch]:
    """The best rows per window of each tile's anchors; rows come sorted by tile, anchors first."""
    now, anchors, held, size = None, [], [], 0

    def compare() -> None:
        if held:
            block = Lists(np.concatenate([h[0] for h in held]), pa.concat_arrays([h[1] for h in held]), np.concatenate([h[2] for h in held]))
            for anchor in anchors:
                anchor.search(block, same_label)
            held.clear()

    def best() -> pa.RecordBatch:
        rows = [(a.id, w, i, s) for a in anchors for w in range(len(a.ranges)) for i, s in zip(a.ids[w].tolist(), a.scores[w].tolist())]
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))],
                                          names=["anchor_id", "window", "vec_id", "score"])

    for batch in batches:
        tiles, candidate, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in range(3))
        starts, values = batch.column(4).offsets.to_numpy(), batch.column(4).values.to_numpy()
        edges = np.flatnonzero(np.r_[True, (np.diff(tiles) != 0) | (np.diff(candidate.astype(int)) != 0), True]) if len(tiles) else []
        for a, b in zip(edges, edges[1:]):
            if tiles[a] != now:
                compare()
                if anchors:
                    yield best()
                now, anchors, size = tiles[a], [], 0
            codes = values[starts[a]:starts[b]].reshape(b - a, -1)
            if not candidate[a]:
                for i, label, code, ranges in zip(ids[a:b].tolist(), batch.column(3).slice(a, b - a), codes, batch.column(5).slice(a, b - a).to_pylist()):
                    anchors.append(Windows((i, label, code), [(r["low"], r["high"]) for r in ranges], k))
            elif anchors:
                for at in range(a, b, BLOCK_ROWS):
                    end = min(b, at + BLOCK_ROWS)
                    held.append((ids[at:end], batch.column(3).slice(at, end - at), codes[at - a:end - a]))
                    size += end - at
                    if size >= BLOCK_ROWS:
                        compare()
                        size = 0
    compare()
    if anchors:
        yield best()


def best_rows(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, n_rows: int, n_anchors: int) -> DataFrame:
    """``anchor_id, window, rank, vec_id, score``: the best ``k`` rows in each of an anchor's ``ranges``.

    Anchors meet the rows in tiles: groups of ``TILE_ANCHORS`` anchors, and parts
    of the rows whose number and size both grow with the square root of the table.
    """
    parts = max(1, round(n_rows ** 0.5 / 24))
    groups = max(1, -(-n_anchors // TILE_ANCHORS))

    def tile(group: Column, part: Column) -> Column:
        return (F.size("code") * F.lit(groups) + group) * F.lit(parts) + part

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = anchors.withColumn("part", every(parts)).select(
        tile(F.pmod(F.xxhash64("vec_id"), F.lit(groups)), F.col("part")).alias("tile"), F.lit(False).alias("candidate"), "vec_id", "label", "code", "ranges")
    offered = rows.withColumn("group", every(groups)).select(
        tile(F.col("group"), F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(parts))).alias("tile"), F.lit(True).alias("candidate"), "vec_id", "label", "code",
        F.lit(None).cast("array<struct<low: long, high: long>>").alias("ranges"))
    met = asked.union(offered).repartition("tile").sortWithinPartitions("tile", "candidate")
    found = met.mapInArrow(lambda batches: search_tiles(batches, k, same_label), "anchor_id long, window int, vec_id long, score long")
    place = F.row_number().over(W.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("anchor_id", "window", "rank", "vec_id", "score")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The hardest negatives for each pair of an anchor and one of its positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Components become whole numbers, floor(``scale`` x), and
    rows score by their inner product with the anchor. An anchor's positives are
    the best ``positives`` other rows of its label. For each, the best
    ``negatives`` rows of other labels are returned that score between ``low`` and
    ``high`` percent of it. Equal scores go by the smaller id; where fewer rows
    qualify, all are returned, and a pair without any has no row.

    Rows with a null id, label or vector take no part, nor do those with null or
    non-finite components. Vectors of different lengths are not compared. Ids are
    whole numbers; a row that repeats an id is a row of its own, but never a
    positive or negative of the same id, and of repeated anchors the first by
    label and vector counts. A hundred times any score has to fit 64 bits. Other columns are ignored.
    """
    vector = F.col("vector")
    usable = vectors.select(vectors[f"`{id_col}`"].cast("long").alias("vec_id"), vectors[f"`{label_col}`"].cast("string").alias("label"),
                            vectors[f"`{vector_col}`"].cast("array<double>").alias("vector"), is_anchor.alias("is_anchor")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    path = new_run_dir(vectors.sparkSession, "mine_hard_negatives")
    rows = persist_parquet(usable.select("vec_id", "label", F.transform(vector, lambda x: F.floor(x * scale)).alias("code"), "is_anchor"), f"{path}/rows")
    first = F.min(F.struct("label", "code"))
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(first.alias("first")).select("vec_id", "first.*")
    n_rows, n_anchors = rows.count(), anchors.count()
    rows = rows.drop("is_anchor")

    everything = F.array(F.struct(F.lit(-2 ** 63).alias("low"), F.lit(2 ** 63 - 1).alias("high")))
    found = best_rows(rows, anchors.withColumn("ranges", everything), positives, True, n_rows, n_anchors)
    found = persist_parquet(found.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                            f"{path}/positives")
    ranges = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("held")).select(
        F.col("anchor_id").alias("vec_id"), F.transform("held", lambda p: F.struct(
            (p["positive_score"] * low).alias("low"), (p["positive_score"] * high).alias("high"))).alias("ranges"))
    hard = best_rows(rows, anchors.join(ranges, "vec_id"), negatives, False, n_rows, n_anchors)
    return found.join(hard.withColumn("place", F.col("window") + 1), ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
