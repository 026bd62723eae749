"""Secret scans: written patterns, and a test for random-looking strings.

Three patterns find assigned credentials, access keys and long hexadecimal
strings. What they find are samples of random strings; long strings made of
whole words and numbers are samples of ordinary identifiers. Both kinds train a
Markov model of characters, and a string that the first explains far better is a
secret, too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import decoded
from quarry.session import new_run_dir, persist_parquet

#: The kinds of findings in the order in which equal starts are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

#: Only ASCII letters have two cases here. The value has to be of 8 characters or more.
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
SHORTEST_VALUE = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")

#: Strings long enough to be judged by their characters.
STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Words and numbers inside a string. Those of ordinary identifiers are this long on average, or longer.
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
WORD_LENGTH = 4

#: Codes of ASCII; 0 stands before and after each string.
SYMBOLS = 128

#: Share of a uniform distribution over printable characters in the model of random strings.
EVEN_SHARE = 0.2

SPAN = "struct<kind: string, start: long, end: long>"


def written_findings(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything that the patterns find, by start, then kind."""
    found = [(m.start(), ASSIGN, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE] if "=" in text or ":" in text else []
    found += [(m.start(), ACCESS, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), HEX, m.end()) for m in HEX_STRING.finditer(text)]
    return [(kind, start, end) for start, kind, end in sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))]


def sample_kind(string: str, known: bool) -> bool | None:
    """What a long string teaches: true for a random one, false for an ordinary one, null for nothing."""
    return True if known else False if WORD_LENGTH * len(WORDS.findall(string)) <= len(string) else None


def scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, base, strings``: the written findings of each whole text, and its long strings.

    A string that a finding touches is marked as ``random``, one that looks ordinary as not.
    """
    rows = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{text_col}`"].cast("binary").alias("text"))
    long_string = "struct<start: long, end: long, string: string, random: boolean>"
    types = rows.select("doc_id", F.lit(None).cast(f"array<{SPAN}>").alias("base"), F.lit(None).cast(f"array<{long_string}>").alias("strings")).schema
    span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    string = [("start", pa.int64()), ("end", pa.int64()), ("string", pa.string()), ("random", pa.bool_())]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, strings = [], []
            for text in decoded(batch.column(1)):
                spans = written_findings(text)
                base.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                starts, reach = [a for _, a, _ in spans], [0, *accumulate((b for _, _, b in spans), max)]
                strings.append([{"start": m.start(), "end": m.end(), "string": m[0],
                                 "random": sample_kind(m[0], reach[bisect_left(starts, m.end())] > m.start())}
                                for m in STRING.finditer(text)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, pa.list_(pa.struct(span))), pa.array(strings, pa.list_(pa.struct(string)))], names=types.names)

    return rows.mapInArrow(found, types)


def steps(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The character pairs of all strings as numbers, and where each string's pairs start."""
    codes = np.frombuffer(("\0" + "".join(s + "\0" for s in strings)).encode("ascii"), np.uint8).astype(np.int64)
    lengths = np.array([len(s) + 1 for s in strings], np.int64)
    return codes[:-1] * SYMBOLS + codes[1:], np.cumsum(lengths) - lengths


def fit_string_models(samples: DataFrame, smoothing: float = 0.5) -> np.ndarray:
    """Log-likelihood ratio of every character pair, random strings against ordinary ones.

    ``samples`` has the columns ``string`` (ASCII) and ``random`` (boolean); all
    rows are used. The driver receives one count per pair and class.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SYMBOLS ** 2), np.int64)
        for batch in batches:
            is_random = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for kind in (0, 1):
                total[kind] += np.bincount(steps(batch.column(0).filter(pa.array(is_random == kind)).to_pylist())[0], minlength=SYMBOLS ** 2)
        kind, pair = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(total[kind, pair])], names=["kind", "pair", "n"])

    counts = np.full((2, SYMBOLS, SYMBOLS), smoothing)
    for r in samples.select("string", "random").dropna().mapInArrow(count, "kind long, pair long, n long").groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect():
        counts[r["kind"], r["pair"] // SYMBOLS, r["pair"] % SYMBOLS] += r["n"]
    ordinary, random = counts / counts.sum(axis=2, keepdims=True)
    random = (1 - EVEN_SHARE) * random + EVEN_SHARE / 66
    return np.log(random / ordinary).ravel()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 12.0) -> DataFrame:
    """``doc_id, base, spans``: what the patterns find in each text, and that with the random strings added.

    Both are arrays of (kind, start, end) in code points, end exclusive, ordered
    by start and kind. The models learn from the strings of all texts. One of at
    least 16 characters that no pattern found is ``random`` if its log-likelihood ratio is above
    ``threshold``. Without any finding there is nothing to learn, and none is added.

    Texts are read once; the strings found are written and judged from there.
    Null texts are empty. Repeated rows stay, and other columns are ignored.
    """
    found = persist_parquet(scan(docs, id_col, text_col), new_run_dir(docs.sparkSession, "find_secrets"))
    samples = found.select(F.explode("strings").alias("s")).select("s.string", "s.random")
    taught = samples.where("random").limit(1).count() > 0
    shared = docs.sparkSession.sparkContext.broadcast(fit_string_models(samples) if taught else None)
    types = found.select("doc_id", "base", F.col("base").alias("spans")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch.column(2)
            flat, sizes = strings.flatten().to_pylist(), np.diff(strings.offsets.to_numpy())
            hit = np.zeros(len(flat), bool)
            if taught and flat:
                pairs, starts = steps([s["string"] for s in flat])
                hit = (np.add.reduceat(shared.value[pairs], starts) > threshold) & ~np.array([s["random"] is True for s in flat], bool)
            spans, ends = [], np.cumsum(sizes).tolist()
            for base, first, end in zip(batch.column(1).to_pylist(), [0, *ends], ends):
                added = [{"kind": RANDOM, "start": flat[k]["start"], "end": flat[k]["end"]} for k in range(first, end) if hit[k]]
                spans.append(sorted(base + added, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, batch.schema.field(1).type)], names=types.names)

    return found.mapInArrow(judge, types)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
