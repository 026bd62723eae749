"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by anchor points. The
64 bits are cut into blocks; two fingerprints that differ in ``distance`` bits
agree up to distance / blocks bits in at least one. In every block the words of
a covering code are the anchors: each value lies within radius 1 of one, its
home, so a partner's home lies within 1 plus that distance of it. Fingerprints
go to all anchors that near, and are compared there with those at home.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, forest
from quarry.session import new_run_dir, persist_parquet

BITS = 64

#: Bits of a block that the Hamming code covers; the other bits are kept as they are.
CODE_BITS = 15

#: Pairs that are compared at a time, to bound memory.
BLOCK_PAIRS = 2_000_000


def fingerprint(raw: bytes, shingle: int, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of a text's shingles, A-Z in lower case; 0 without words."""
    text = b" ".join(raw.lower().split())
    if not text:
        return 0
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(text)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], seed) for a, b in zip(starts, ends[shingle - 1:])] or [digest(text, seed)]
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k:k + (1 << 16)], np.uint64)
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``fp``, the 64 bits as a signed number, of every whole text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    types = rows.select("doc_id", F.lit(0).cast("long").alias("fp")).schema

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(value.as_py() or b"", shingle) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], names=["doc_id", "fp"])

    return rows.mapInArrow(hashed, types)


def syndrome(values: np.ndarray) -> np.ndarray:
    """Which bit of the first 15, counted from 1, leads to a word of the Hamming code; 0: none."""
    out = np.zeros(len(values), np.int64)
    for bit in range(CODE_BITS):
        out ^= np.where((values >> bit) & 1, bit + 1, 0)
    return out


def near_anchors(width: int, radius: int) -> list[np.ndarray]:
    """By syndrome, the changes of at most ``radius`` bits that turn a value of ``width`` bits into an anchor."""
    changes = np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(width), n)], np.int64)
    leads = syndrome(changes)
    return [changes[leads == s] for s in range(CODE_BITS + 1)]


def anchored(fps: np.ndarray, distance: int, blocks: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, anchor, at home) for every anchor that a fingerprint goes to."""
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    for k, (low, high) in enumerate(zip(edges, edges[1:])):
        width = int(high - low)
        values = ((fps.view(np.uint64) >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64)
        lead = syndrome(values)
        home = np.where(lead > 0, values ^ (1 << np.maximum(lead - 1, 0)), values)
        for s, changes in enumerate(near_anchors(width, 1 + distance // blocks)):
            rows = np.flatnonzero(lead == s)
            anchors = values[rows, None] ^ changes
            yield np.repeat(rows, len(changes)), (anchors * blocks + k).ravel(), (anchors == home[rows, None]).ravel()


def links_at_anchors(fps: DataFrame, distance: int, blocks: int, salts: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits.

    An anchor's visitors are dealt over ``salts`` parts and its residents go to
    each part, so a crowded anchor is shared by several tasks. Each task turns
    the pairs it finds into a forest, so a group of near copies costs about one
    link per member.
    """
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_fps = batch.column(0).to_numpy()
            for start in range(0, len(all_fps), 4096):
                part = all_fps[start:start + 4096]
                for rows, anchor, at_home in anchored(part, distance, blocks):
                    salt = (part[rows].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % salts
                    keys = [anchor * salts + salt, (anchor[at_home, None] * salts + np.arange(salts)).ravel()]
                    values = [part[rows], np.repeat(part[rows[at_home]], salts)]
                    home = np.repeat([False, True], [len(keys[0]), len(keys[1])])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), pa.array(home), pa.array(np.concatenate(values))], names=["anchor", "home", "fp"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            links = forest(np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(x) for x in links], names=["a", "b"])

        for home, visitors in at_one_anchor(batches):
            for a, b in close_pairs(home, visitors, distance):
                found.append(forest(a, b))
            if sum(len(a) for a, _ in found) > BLOCK_PAIRS:
                yield packed()
        if found:
            yield packed()

    spots = fps.mapInArrow(placed, "anchor long, home boolean, fp long")
    return spots.repartition("anchor").sortWithinPartitions("anchor", "home").mapInArrow(compared, "a long, b long")


def at_one_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]]:
    """Residents and visitors, each as (anchor, fingerprint) arrays sorted by anchor, in blocks of whole anchors."""
    rest: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        anchor, home, fp = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        cut = np.searchsorted(anchor, anchor[-1]) if len(anchor) else 0
        rest.append((anchor[:cut], home[:cut], fp[:cut]))
        if cut:
            yield split_home(rest)
            rest = []
        rest.append((anchor[cut:], home[cut:], fp[cut:]))
    if rest:
        yield split_home(rest)


def split_home(parts: list[tuple[np.ndarray, ...]]) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    anchor, home, fp = (np.concatenate(x) for x in zip(*parts))
    return (anchor[home], fp[home]), (anchor[~home], fp[~home])


def close_pairs(home: tuple[np.ndarray, np.ndarray], visitors: tuple[np.ndarray, np.ndarray], distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of different fingerprints at the same anchor within ``distance`` bits, compared in bounded blocks."""
    first, last = (np.searchsorted(visitors[0], home[0], side) for side in ("left", "right"))
    count = last - first
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    for start in range(0, total, BLOCK_PAIRS):
        pair = np.arange(start, min(total, start + BLOCK_PAIRS))
        row = np.searchsorted(ends, pair, "right")
        a, b = home[1][row], visitors[1][first[row] + pair - (ends[row] - count[row])]
        near = np.bitwise_count((a ^ b).view(np.uint64)) <= distance
        near &= a != b
        if near.any():
            yield a[near], b[near]


def near_duplicates(docs: DataFrame, shingle: int = 5, distance: int = 3, blocks: int = 3, salts: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the smallest id reachable over links.
    Copies share a fingerprint and are compared once. Fewer ``blocks`` replicate
    each fingerprint more often but compare fewer; they suit collections of more
    than some hundred million distinct fingerprints.

    Null and empty texts and those of white space have fingerprint zero and are
    linked like any other. Texts with fewer words than a shingle are hashed
    whole. Repeated rows stay. Other columns are ignored, and an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near_duplicates")
    prints = persist_parquet(with_fingerprints(docs, shingle, id_col, text_col), f"{path}/fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    links = links_at_anchors(distinct.select("fp"), distance, blocks, salts)
    roots = connected_components(links)
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = persist_parquet(rooted.join(least, "root").select("fp", "component_id"), f"{path}/groups")
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
