"""Removal of long byte strings that occur more than once.

Two places with the same ``length`` bytes also share an anchor: the gram of 32
bytes whose hash is the smallest inside that stretch. So only the suffixes at
anchors are sorted, not all. Tasks sort theirs into runs, exchange the runs
front-coded (shared prefix length, then the rest), and merge them with a loser
tree that knows how much of each suffix agrees with the last one put out and
compares only what follows. Equal neighbours are grams that occur twice. Around
those, an exact check compares all stretches of ``length`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir, persist_parquet

GRAM = 32

#: Bytes that are hashed at a time, anchors of a run, and contexts that are compared at a time.
BLOCK_BYTES, RUN_ANCHORS, BLOCK_CONTEXTS = 1 << 20, 1 << 20, 10_000

#: Places that pass by the merge together.
SETTLED_PLACES = 1 << 16

#: Contexts of one gram that one task compares; those of commoner grams are spread over all tasks.
CROWD = 50_000

#: Rolling hash: a random number per byte value, times a power of an odd base.
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


def prefix_hashes(raw: np.ndarray) -> np.ndarray:
    """Sums of the coded bytes before each position of the last axis; a difference of two hashes what lies between."""
    coded = np.cumsum(BYTE_CODES[raw] * powers(BASE, raw.shape[-1]), axis=-1)
    return np.concatenate([np.zeros((*raw.shape[:-1], 1), np.uint64), coded], axis=-1)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = best(values[:-span], values[span:]), 2 * span
    rest = width - span
    return best(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(raw: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Positions of the grams with the smallest hash of some stretch; ``ends`` has each byte's text end."""
    if len(raw) < length:
        return np.empty(0, np.int64)
    sums, reach = prefix_hashes(raw), length - GRAM
    grams = (sums[GRAM:] - sums[:-GRAM]) * powers(pow(BASE, -1, 1 << 64), len(raw) - GRAM + 1)
    grams = (grams ^ grams >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    least = sliding(np.minimum, grams, reach + 1)
    least[np.arange(len(least)) + length > ends[:len(least)]] = 0
    edge = np.zeros(reach, np.uint64)
    return np.flatnonzero((sliding(np.maximum, np.concatenate([edge, least, edge]), reach + 1) == grams) & (grams > 0))


def anchored_grams(ids: np.ndarray, offsets: np.ndarray, raw: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(gram, id, position) arrays for the anchors of a batch of texts, some texts or one part of a long text at a time."""
    first = 0
    while first < len(ids):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        start, end = offsets[first], offsets[last]
        bounds, sizes = offsets[first:last + 1], np.diff(offsets[first:last + 1])
        seen = -1
        for at in range(start, max(end - length + 1, start + 1), BLOCK_BYTES):
            part = raw[at:min(end, at + BLOCK_BYTES + length - 1)]
            text_end = np.repeat(bounds[1:], sizes)[at - start:at - start + len(part)] - at
            found = anchors(part, np.minimum(text_end, len(part)), length)
            found = found[found + at > seen]
            if len(found):
                seen = found[-1] + at
                row = np.searchsorted(bounds, found + at, "right") - 1
                yield np.lib.stride_tricks.sliding_window_view(part, GRAM)[found], ids[first + row], found + at - bounds[row]
        first = last


def front_coded(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that each row of a sorted table shares with the row before, and the bytes that follow them."""
    differs = grams[1:] != grams[:-1]
    shared = np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), GRAM)][:len(grams)].astype(np.uint8)
    return shared, grams[np.arange(GRAM) >= shared[:, None]]


class LoserTree:
    """Merges front-coded runs. ``agreed`` is how many bytes a run's head shares with the last suffix put out."""

    def __init__(self, runs: list[tuple[bytes, bytes]]):
        self.runs = [self._suffixes(shared, rest) for shared, rest in runs]
        self.agreed, self.heads = [0] * len(runs), [b""] * len(runs)
        self.losers = [0] * len(runs)
        for run in range(len(runs)):
            self._advance(run)
        self.winner = self._build(1)

    @staticmethod
    def _suffixes(shared: bytes, rest: bytes) -> Iterator[tuple[int, bytes]]:
        at, last = 0, b""
        for n in shared:
            last = last[:n] + rest[at:at + GRAM - n]
            at += GRAM - n
            yield n, last

    def _advance(self, run: int) -> None:
        self.agreed[run], self.heads[run] = next(self.runs[run], (-1, b""))

    def _build(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        winner, self.losers[node] = self._match(self._build(2 * node), self._build(2 * node + 1))
        return winner

    def _match(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser. The one that agrees longer is smaller; only equals compare, from there on."""
        agreed = self.agreed
        known = agreed[a]
        if known != agreed[b]:
            return (a, b) if known > agreed[b] else (b, a)
        if known < 0 or known == GRAM:
            return a, b
        x, y = int.from_bytes(self.heads[a][known:]), int.from_bytes(self.heads[b][known:])
        if x > y:
            a, b = b, a
        agreed[b] = GRAM - ((x ^ y).bit_length() + 7) // 8
        return a, b

    def __iter__(self) -> Iterator[tuple[int, bool]]:
        """(run, whether its suffix equals the one before) in sorted order."""
        winner, losers, n = self.winner, self.losers, len(self.runs)
        while self.agreed[winner] >= 0:
            yield winner, self.agreed[winner] == GRAM
            self._advance(winner)
            node = (winner + n) // 2
            while node:
                winner, losers[node] = self._match(winner, losers[node])
                node //= 2


def repeated_anchors(docs: DataFrame, length: int) -> DataFrame:
    """``key, at`` of every anchor whose gram occurs more than once, from rows of (``key``, ``text``).

    A run gives the merge each gram once, at its first place, marked if it has
    more; those are settled and pass by the merge. So a gram that is everywhere weighs no
    more in its range than the number of runs.
    """
    ranges = 4 * docs.rdd.getNumPartitions()

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def runs() -> pa.RecordBatch:
            grams, ids, at = (np.concatenate(x) for x in zip(*held))
            held.clear()
            # Suffixes with the same first 8 bytes go to the same range of the merge.
            head = np.ascontiguousarray(grams[:, :8]).view(np.uint64).ravel() * np.uint64(BASE) >> np.uint64(33)
            part = (head % np.uint64(ranges)).astype(np.int32)
            order = np.lexsort((np.ascontiguousarray(grams).view(f"S{GRAM}").ravel(), part))
            grams, ids, at, part = grams[order], ids[order], at[order], part[order]
            new = np.r_[True, (grams[1:] != grams[:-1]).any(axis=1)]
            rows = []
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            for a, b in zip(edges, edges[1:]):
                own = a + np.flatnonzero(new[a:b])
                shared, rest = front_coded(grams[own])
                rows.append((int(part[a]), shared.tobytes(), rest.tobytes(), (np.diff(np.r_[own, b]) > 1).tobytes(), ids[own].tobytes(), at[own].astype(np.int32).tobytes()))
            again = np.flatnonzero(~new)
            for some in np.array_split(again, -(-len(again) // SETTLED_PLACES)) if len(again) else ():
                rows.append((-1 - int(ids[some[0]] % ranges), b"", b"", b"", ids[some].tobytes(), at[some].astype(np.int32).tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "shared", "rest", "again", "ids", "at"]).cast(run_schema)

        for batch in batches:
            offsets, raw = binary_buffers(batch.column(1))
            held.extend(anchored_grams(batch.column(0).to_numpy(), offsets, raw, length))
            if sum(len(x[1]) for x in held) > RUN_ANCHORS:
                yield runs()
        if held:
            yield runs()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, runs = None, []
        for batch in batches:
            for part, *run in zip(*(c.to_pylist() for c in batch.columns)):
                if part < 0:
                    yield places_of(run, slice(None))
                    continue
                if part != now and runs:
                    yield from repeats(runs)
                    runs = []
                now = part
                runs.append(run)
        if runs:
            yield from repeats(runs)

    run_schema = pa.schema([("part", pa.int32())] + [(c, pa.binary()) for c in ("shared", "rest", "again", "ids", "at")])
    runs = docs.mapInArrow(sorted_runs, "part int, shared binary, rest binary, again binary, ids binary, at binary")
    return runs.repartition("part").sortWithinPartitions("part").mapInArrow(merged, "key long, at int")


def repeats(runs: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range and return the first places of all grams that occur twice."""
    twice = [bytearray(run[2]) for run in runs]
    place, last = [0] * len(runs), (0, 0)
    for run, equal in LoserTree([(run[0], run[1]) for run in runs]):
        here = run, place[run]
        place[run] += 1
        if equal:
            twice[run][here[1]] = twice[last[0]][last[1]] = True
        last = here
    for run, chosen in zip(runs, twice):
        yield places_of(run, np.frombuffer(chosen, bool))


def places_of(run: list[bytes], chosen: slice | np.ndarray) -> pa.RecordBatch:
    """The chosen ids and positions of a run."""
    ids, at = np.frombuffer(run[3], np.int64)[chosen], np.frombuffer(run[4], np.int32)[chosen]
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(at)], names=["key", "at"])


def binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column without nulls."""
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return starts, np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)


def joined_spans(spans: np.ndarray) -> np.ndarray:
    """Union of (start, end) spans as maximal ones, sorted."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.r_[True, spans[1:, 0] > reach[:-1]])
    return np.c_[spans[first, 0], reach[np.r_[first[1:] - 1, len(spans) - 1]]]


def contexts(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """What surrounds each repeated anchor, as far as a stretch that holds the anchor reaches.

    One table with three kinds of rows: distinct contexts of a batch, anchors
    whose context is yet to be judged, and spans that are settled because the
    same context occurs twice in the batch. A context is known by its hash and
    its gram's.
    """
    reach = length - GRAM

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[int, list] = {}
            found = []
            for own, doc_id, text, spots in zip(*(batch.column(c).to_pylist() for c in (0, 1)), batch.column(2), batch.column(3)):
                raw = text.as_buffer().to_pybytes()
                spots = np.unique(spots.values.to_numpy())
                keys = []
                for at in spots.tolist():
                    start = max(at - reach, 0)
                    around = raw[start:at + length]
                    key = xxhash.xxh3_64_intdigest(raw[at:at + GRAM]) >> 1, xxhash.xxh3_64_intdigest(around, at - start) >> 1
                    keys.append(key)
                    if key in known:
                        known[key][2] += 1
                    else:
                        known[key] = [at - start, around, 1]
                found.append((own, doc_id, len(raw), spots, keys))
            rows = [(0, None, None, None, None, *key, *value) for key, value in known.items()]
            for own, doc_id, size, spots, keys in found:
                settled = np.array([known[k][2] > 1 and len(known[k][1]) >= length for k in keys], bool)
                rows += [(1, own, doc_id, at, None, *key, None, None, None) for at, key, s in zip(spots.tolist(), keys, settled) if not s]
                if settled.any():
                    at = spots[settled].astype(np.int64)
                    spans = joined_spans(np.c_[np.maximum(at - reach, 0), np.minimum(at + length, size)])
                    rows += [(2, own, doc_id, a, b, None, None, None, None, None) for a, b in spans.tolist()]
            for k in range(0, len(rows), 50_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k:k + 50_000]), types)], names=names)

    types = [pa.int32(), *[pa.int64()] * 6, pa.int32(), pa.binary(), pa.int64()]
    names = ["kind", "key", "doc_id", "start", "end", "gram", "context", "before", "around", "n"]
    spots = places.groupBy("key").agg(F.collect_list("at").alias("spots"))
    return docs.join(spots, "key").select("key", "doc_id", "text", "spots").mapInArrow(
        gather, "kind int, key long, doc_id long, start long, end long, gram long, context long, before int, around binary, n long")


def merged_contexts(found: DataFrame) -> DataFrame:
    """Every context of a gram once, with the number of anchors that have it."""
    return found.groupBy("gram", "context").agg(F.first("before").alias("before"), F.first("around").alias("around"), F.sum("n").alias("n"))


def judged_in_crowds(found: DataFrame, length: int) -> DataFrame:
    """What ``judged_contexts`` returns, for any number of contexts of one gram: every stretch is a row and meets its equals.

    Equals have the gram at the same place; a stretch with two anchors has them at different ones, so it does not meet itself.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = []
                for gram, context, before, around, n in zip(*(c.to_pylist() for c in batch.slice(k, 500).columns)):
                    rows += [(xxhash.xxh3_128_digest(around[i:i + length]), gram, context, before - i, n)
                             for i in range(min(before, len(around) - length) + 1)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["stretch", "gram", "context", "shift", "n"])

    types = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    cut = merged_contexts(found).mapInArrow(stretches, "stretch binary, gram long, context long, shift int, n long")
    again = cut.groupBy("stretch", "shift").agg(F.sum("n").alias("places")).where("places > 1")
    return cut.join(again, ["stretch", "shift"], "left_semi").groupBy("gram", "context").agg(
        (-F.max("shift")).cast("long").alias("low"), (F.lit(length) - F.min("shift")).cast("long").alias("high"))


def judged_contexts(found: DataFrame, length: int) -> DataFrame:
    """``gram, context, low, high``: the span around an anchor that repeated stretches cover, relative to the anchor."""
    reach = length - GRAM

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks().to_batches()[0]
            gram = table.column(0).to_numpy()
            cut = int(np.searchsorted(gram, gram[-1]))
            if cut:
                yield from compare(table.slice(0, cut))
            rest = table.slice(cut)
        if rest is not None:
            yield from compare(rest)

    def compare(table: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        gram = table.column(0).to_numpy()
        start = 0
        while start < len(gram):
            end = min(len(gram), start + BLOCK_CONTEXTS)
            if end < len(gram):
                whole = int(np.searchsorted(gram, gram[end]))
                end = whole if whole > start else int(np.searchsorted(gram, gram[start], "right"))
            yield spans(table.slice(start, end - start))
            start = end

    def spans(table: pa.RecordBatch) -> pa.RecordBatch:
        gram, before, n = (table.column(c).to_numpy() for c in (0, 2, 4))
        around = table.column(3).to_pylist()
        after = np.array([len(a) for a in around]) - before - GRAM
        low, high = np.full(len(gram), -1), np.full(len(gram), -1)
        width, inverse = 2 * reach + GRAM, powers(pow(BASE, -1, 1 << 64), 2 * reach + GRAM)
        some = max(1, min(reach + 1, BLOCK_CONTEXTS * (reach + 1) // len(gram)))
        for first in range(0, reach + 1, some):
            shifts = np.arange(first, min(first + some, reach + 1))
            hashes = np.empty((len(shifts), len(gram)), np.uint64)
            for k in range(0, len(gram), BLOCK_CONTEXTS):
                part = b"".join(a.rjust(len(a) + reach - b, b"\0").ljust(width, b"\0") for a, b in zip(around[k:k + BLOCK_CONTEXTS], before[k:k + BLOCK_CONTEXTS].tolist()))
                sums = prefix_hashes(np.frombuffer(part, np.uint8).reshape(-1, width))
                at = reach - shifts
                hashes[:, k:k + BLOCK_CONTEXTS] = ((sums[:, at + length] - sums[:, at]) * inverse[at]).T
            for shift, row in zip(shifts.tolist(), hashes):
                held = np.flatnonzero((before >= shift) & (after >= reach - shift))
                keys = row[held] ^ gram[held].view(np.uint64)
                order = np.argsort(keys)
                same = keys[order][1:] == keys[order][:-1]
                again = held[order][np.r_[False, same] | np.r_[same, False] | (n[held][order] > 1)] if len(held) else held
                high[again] = np.where(high[again] < 0, length - shift, high[again])
                low[again] = shift
        hit = low >= 0
        return pa.RecordBatch.from_arrays(
            [*(table.column(c).filter(pa.array(hit)) for c in (0, 1)), pa.array(-low[hit]), pa.array(high[hit])], names=["gram", "context", "low", "high"])

    return merged_contexts(found.repartition("gram")).sortWithinPartitions("gram").mapInArrow(judge, "gram long, context long, low long, high long")


def remove_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts elsewhere.

    Returns ``doc_id, n_bytes, spans, kept``: the maximal removed (start, end)
    byte spans and the remaining bytes. The same text counts as elsewhere, and
    so do overlapping strings; no string spans two texts. All strings are judged
    on the texts as they came.

    Null texts are empty. Ids are whole numbers; rows are told apart by id and
    text, so an id may have several texts, and a text that is there twice is
    elsewhere, too. A text with a null id is kept whole. Other columns are ignored.
    """
    path = new_run_dir(docs.sparkSession, "remove_repeats")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    known = rows.where(F.col("doc_id").isNotNull())
    places = repeated_anchors(known.select("key", "text"), length)
    found = persist_parquet(contexts(known, places, length), f"{path}/contexts")
    around = found.where("kind = 0").select("gram", "context", "before", "around", "n")
    # Grams are counted in groups of a tenth of a crowd on average, so few of them go with a crowded one.
    grouped = around.withColumn("group", F.pmod("gram", F.lit(1 + 10 * around.count() // CROWD)))
    crowded = persist_parquet(grouped.groupBy("group").count().where(F.col("count") > CROWD).select("group"), f"{path}/crowded")
    judged = judged_contexts(grouped.join(crowded, "group", "left_anti").drop("group"), length).union(
        judged_in_crowds(grouped.join(crowded, "group", "left_semi").drop("group"), length))
    open_ = found.where("kind = 1").select("key", "doc_id", "start", "gram", "context")
    spans = open_.join(judged, ["gram", "context"]).select("key", "doc_id", (F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high")).alias("end"))
    per_text = spans.union(found.where("kind = 2").select("key", "doc_id", "start", "end")).groupBy("key", "doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    per_text = persist_parquet(per_text, f"{path}/spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                raw = text.as_buffer().to_pybytes()
                spans = joined_spans(np.array([(s["start"], s["end"]) for s in found])).tolist() if found else []
                sizes.append(len(raw))
                removed.append([{"start": a, "end": b} for a, b in spans])
                kept.append(b"".join(raw[a:b] for a, b in zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(raw)])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, span), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "spans", "kept"])

    return rows.join(per_text, ["key", "doc_id"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: bigint, end: bigint>>, kept binary")
