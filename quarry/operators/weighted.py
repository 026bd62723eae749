"""Top-k search by sums of term weights, for a whole table of queries.

A document's score is the sum, over the terms it shares with the query, of the
query's weight times the document's weight. With many queries nearly every
query shares a common term with every document, so a table of these pairs would
outgrow any disk. Queries and documents are therefore dealt into blocks, and one
task scores one block of documents for one block of queries. It hands on only
the best ``k`` of its documents per query, which a last top-k merges.

Many queries are scored together, first in single precision: common terms by a
matrix product, the others posting by posting. Documents whose estimate comes so
close to the ``k``-th best that they could be among the best are then scored
exactly, so none of those is left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from quarry.operators.ranking import top_k

#: Most rows of a block: term weights of queries and of documents.
QUERY_ROWS = 1_000_000
DOCUMENT_ROWS = 3_000_000

#: Most numbers of a block that are held at once: scores, and weights of terms that many documents have.
SCORES = 4_000_000
DENSE_WEIGHTS = 16_000_000

#: Weights of single documents that are added up together.
POSTINGS = 30_000

#: A term's share of the queries times its share of the documents from which on a matrix product adds its weights.
DENSE_SHARE = 0.005

#: Up to this many settings are searched one by one, more of them share their fields' scores.
FEW_SETTINGS = 4

#: What sums of the same weights may differ by, added in another order.
SLACK = 1e-8


def best_places(scores: np.ndarray, k: int, width: int = 64) -> np.ndarray:
    """Places of the ``k`` highest positive scores, rounded to 9 places; the first of equal ones."""
    groups = len(scores) // width
    if groups > k:
        # Each group's highest score is one document's, so the k-th of them is no higher than the k-th score.
        highest = scores[: groups * width].reshape(groups, width).max(axis=1)
        least = np.partition(highest, groups - k)[groups - k] - 1e-8
        places = (np.flatnonzero(highest >= least)[:, None] * width + np.arange(width)).ravel()
        found = np.concatenate([places, np.arange(groups * width, len(scores))])
        found = found[(scores[found] > 0) & (scores[found] >= least)]
    else:
        found = np.flatnonzero(scores > 0)
    return found[np.argsort(-np.round(scores[found], 9), kind="stable")[:k]]


class _Asked(NamedTuple):
    """The queries' terms and their weights, one query after the other; ``ends`` has where each begins, and the end."""

    ends: np.ndarray
    term: np.ndarray
    weight: np.ndarray


class _Postings:
    """A block's document weights by term, then document, to be searched by many queries at once."""

    def __init__(self, ends: np.ndarray, term: np.ndarray, doc: np.ndarray, weight: np.ndarray, width: int):
        self.ends, self.doc, self.weight, self.width = ends, doc, weight, width
        self.pair, self.brief = term * width + doc, weight.astype(np.float32)
        self.most = np.maximum.reduceat(weight, ends[:-1])
        self.bounded = bool((weight >= 0).all())

    def matrix(self, asked_by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each term's row in a matrix of weights (-1: not in it) and the matrix; ``asked_by`` is each term's share of the queries.

        It holds the terms for which a product over all documents costs less than their postings, one by one.
        """
        worth = asked_by * np.diff(self.ends) / self.width
        chosen = np.flatnonzero(worth > DENSE_SHARE)
        chosen = chosen[np.argsort(-worth[chosen], kind="stable")[: max(1, DENSE_WEIGHTS // self.width)]]
        row = np.full(len(worth), -1)
        row[chosen] = np.arange(len(chosen))
        dense = np.zeros((len(chosen), self.width), np.float32)
        for t in chosen.tolist():
            part = slice(self.ends[t], self.ends[t + 1])
            dense[row[t], self.doc[part]] = self.weight[part]
        return row, dense

    def estimates(self, query: np.ndarray, term: np.ndarray, asked: np.ndarray, n: int, row: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Scores of all documents for ``n`` queries, in single precision."""
        often = row[term] >= 0
        wanted = np.zeros((n, len(dense)), np.float32)
        np.add.at(wanted, (query[often], row[term[often]]), asked[often].astype(np.float32))
        scores = wanted @ dense
        query, term, asked = query[~often], term[~often], asked[~often].astype(np.float32)
        starts, ends = self.ends[term], self.ends[term + 1]
        size, flat = ends - starts, scores.reshape(-1)
        cuts = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + POSTINGS, POSTINGS), "right")
        for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            parts = [slice(a, b) for a, b in zip(starts[first:last].tolist(), ends[first:last].tolist())]
            if parts:
                at = np.concatenate([self.doc[p] for p in parts])
                at += np.repeat(query[first:last] * self.width, size[first:last])
                added = np.concatenate([self.brief[p] for p in parts])
                added *= np.repeat(asked[first:last], size[first:last])
                np.add.at(flat, at, added)
        return scores

    def looked_up(self, queries: _Asked, query: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a query and a document."""
        size = queries.ends[query + 1] - queries.ends[query]
        before = np.cumsum(size) - size
        places = np.arange(size.sum()) + np.repeat(queries.ends[query] - before, size)
        wanted = queries.term[places] * self.width + np.repeat(docs, size)
        found = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
        return np.add.reduceat(np.where(self.pair[found] == wanted, queries.weight[places] * self.weight[found], 0.0), before)

    def scored_in_full(self, term: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """Exact scores of all documents for one query."""
        scores = np.zeros(self.width)
        for t, a in zip(term.tolist(), asked.tolist()):
            part = slice(self.ends[t], self.ends[t + 1])
            scores[self.doc[part]] += a * self.weight[part]
        return scores

    def best(self, queries: _Asked, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` documents of every query: places of queries and documents, and scores."""
        ends, term, asked = queries
        n, size = len(ends) - 1, np.diff(ends)
        row, dense = self.matrix(np.bincount(term, minlength=len(self.most)) / n)
        # No estimate is further off than this.
        off = np.add.reduceat(asked * self.most[term], ends[:-1]) * (size + 8) * 2.0**-23 + SLACK
        bounded = self.bounded and bool((asked >= 0).all())
        step, found = max(1, SCORES // self.width), []
        for first in range(0, n, step):
            last = min(first + step, n)
            part, in_full = slice(ends[first], ends[last]), np.arange(first, last)
            if bounded:
                scores = self.estimates(np.repeat(np.arange(last - first), size[first:last]), term[part], asked[part], last - first, row, dense)
                least = _reached(scores, k) - 2 * off[first:last]
                query, docs = np.divmod(np.flatnonzero((scores >= least.astype(np.float32)[:, None]) & (scores > 0)), self.width)
                # Where many documents are about as good, one sum over all of them costs less.
                many = np.bincount(query, minlength=last - first) > 16 * k + 64
                in_full, query, docs = in_full[many], query[~many[query]] + first, docs[~many[query]]
                if len(query):
                    score = self.looked_up(queries, query, docs)
                    order = np.lexsort((docs, -np.round(score, 9), query))
                    order = order[score[order] > 0]
                    query, docs, score = query[order], docs[order], score[order]
                    best = np.arange(len(query)) - np.searchsorted(query, query) < k
                    found.append((query[best], docs[best], score[best]))
            for q in in_full.tolist():
                score = self.scored_in_full(term[ends[q] : ends[q + 1]], asked[ends[q] : ends[q + 1]])
                docs = best_places(score, k)
                found.append((np.full(len(docs), q), docs, score[docs]))
        return tuple(np.concatenate(x) for x in zip((np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)), *found))


def _reached(scores: np.ndarray, k: int, width: int = 64) -> np.ndarray:
    """Per row, a score that at least ``k`` of its documents reach, close to the k-th highest; 0 if there are fewer."""
    groups = scores.shape[1] // width
    if groups >= k:
        # Each group's highest score is one document's.
        scores = scores[:, : groups * width].reshape(len(scores), width, groups).max(axis=1)
    at = scores.shape[1] - k
    return np.partition(scores, at, axis=1)[:, at].astype(np.float64) if at >= 0 else np.zeros(len(scores))


def _numbered(ids: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The different rows of ``ids`` in ascending order, and each row's place among them."""
    code = np.zeros(ids.num_rows, dtype=np.int64)
    for column in ids.flatten().columns:
        values = column.combine_chunks().dictionary_encode(null_encoding="encode")
        code = code * len(values.dictionary) + values.indices.to_numpy()
    _, first, place = np.unique(code, return_index=True, return_inverse=True)
    different = ids.take(pa.array(first))
    plain = different.flatten()
    order = pc.sort_indices(plain, sort_keys=[(name, "ascending") for name in plain.column_names], null_placement="at_start")
    rank = np.empty(len(first), dtype=np.int64)
    rank[order.to_numpy()] = np.arange(len(first))
    return different.take(order), rank[place]


def _weights(table: pa.Table) -> np.ndarray:
    return table["weight"].to_numpy().astype(np.float64)


def _common_terms(df: np.ndarray, layers: np.ndarray, n_layers: int, width: int, postings: tuple) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per layer, each term's row in a dense matrix of weights (-1: not in it) and the matrix; it holds terms of many documents."""
    term, doc, weight = postings
    found = []
    for layer in range(n_layers):
        often = np.flatnonzero((layers == layer) & (df * 25 >= width))
        often = often[np.argsort(-df[often], kind="stable")[: max(1, DENSE_WEIGHTS // (n_layers * width))]]
        row = np.full(len(df), -1)
        row[often] = np.arange(len(often))
        dense, kept = np.zeros((len(often), width)), row[term] >= 0
        dense[row[term[kept]], doc[kept]] = weight[kept]
        found.append((row, dense))
    return found


def _scores(query, term, asked, n: int, layers, common, ends, doc, weight) -> np.ndarray:
    """Scores by layer, query and document: common terms by a matrix product, the others posting by posting."""
    width = common[0][1].shape[1]
    scores = np.empty((len(common), n, width))
    for layer, (row, dense) in enumerate(common):
        own = layers[term] == layer
        often, seldom = own & (row[term] >= 0), own & (row[term] < 0)
        wanted = np.zeros((n, len(dense)))
        np.add.at(wanted, (query[often], row[term[often]]), asked[often])
        np.matmul(wanted, dense, out=scores[layer])
        start, size = ends[term[seldom]], ends[term[seldom] + 1] - ends[term[seldom]]
        places = np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)
        flat = np.repeat(query[seldom] * width, size) + doc[places]
        np.add.at(scores[layer].reshape(-1), flat, np.repeat(asked[seldom], size) * weight[places])
    return scores


def _score_block(queries: pa.Table, docs: pa.Table, ids: list[str], fields: list[str], settings: np.ndarray, k: int, schema: pa.Schema) -> pa.Table:
    if queries.num_rows == 0 or docs.num_rows == 0:
        return schema.empty_table()
    documents, doc = _numbered(docs.select(ids))
    terms, term = _numbered(docs.select(["field", "term"]))
    # Weights by term, then document; rows of the same term and document add up.
    pair, place = np.unique(term * documents.num_rows + doc, return_inverse=True)
    weight = np.bincount(place, weights=_weights(docs))
    term, doc = np.divmod(pair, documents.num_rows)
    ends = np.searchsorted(term, np.arange(terms.num_rows + 1))
    field_of = pc.index_in(terms["field"], pa.array(fields)).to_numpy()

    known = terms.append_column("_term", pa.array(np.arange(terms.num_rows)))
    asked = queries.select(["query_id", "field", "term", "weight"]).join(known, ["field", "term"], join_type="inner")
    if asked.num_rows == 0:
        return schema.empty_table()
    asking, query = _numbered(asked.select(["query_id"]))
    order = np.argsort(query, kind="stable")
    query_ends = np.searchsorted(query[order], np.arange(asking.num_rows + 1))
    query, asked_term, asked_weight = query[order], asked["_term"].to_numpy()[order], _weights(asked)[order]

    found: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
    if len(settings) <= FEW_SETTINGS:
        postings = _Postings(ends, term, doc, weight, documents.num_rows)
        for setting, boost in enumerate(settings):
            q, best, score = postings.best(_Asked(query_ends, asked_term, asked_weight * boost[field_of[asked_term]]), k)
            found.append((q, np.full(len(q), setting), best, score))
    else:
        n_layers, width = len(fields), documents.num_rows
        common = _common_terms(np.diff(ends), field_of, n_layers, width, (term, doc, weight))
        step = max(1, SCORES // (n_layers * width))
        for first in range(0, asking.num_rows, step):
            last = min(first + step, asking.num_rows)
            part = slice(query_ends[first], query_ends[last])
            scores = _scores(query[part] - first, asked_term[part], asked_weight[part], last - first, field_of, common, ends, doc, weight)
            for q in range(last - first):
                for setting, total in enumerate(settings @ scores[:, q]):
                    best = best_places(total, k)
                    found.append((np.full(len(best), first + q), np.full(len(best), setting), best, total[best]))
    query, setting, best, score = (np.concatenate(x) for x in zip(*found))
    columns = [asking["query_id"].take(pa.array(query)), pa.array(setting.astype(np.int32)), *documents.take(pa.array(best)).columns, pa.array(score)]
    return pa.table(columns, names=schema.names).cast(schema)


def weighted_topk(
    queries: DataFrame, docs: DataFrame, k: int, boosts: dict[str, float] | list[dict[str, float]],
    ids: Sequence[str] = ("doc_id",), keys: Sequence[str] = (), query_rows: int = QUERY_ROWS, document_rows: int = DOCUMENT_ROWS,
) -> DataFrame:
    """The ``k`` best documents per query and setting: query_id, setting, the ``ids``, rank, score.

    ``queries`` has query_id, field, term, weight and ``docs`` the ``ids``, field,
    term, weight; both have the ``keys``, which must be equal. A setting gives each
    field's boost; ``setting`` is its place in the list. Only positive scores
    count. They tie when equal after rounding to 9 places, and then go by ``ids``.
    Both tables are read twice, so they should be stored.
    """
    settings = boosts if isinstance(boosts, list) else [boosts]
    fields = sorted({field for setting in settings for field in setting})
    matrix = np.array([[float(setting.get(field, 0.0)) for field in fields] for setting in settings])
    keys, ids = list(keys), list(ids)
    # With keys, one of them may hold most queries; else the blocks of documents are work for all cores, and copies of them cost disk.
    query_parts = 4 if keys else 1
    if keys:
        queries, docs = queries.dropna(subset=keys), docs.dropna(subset=keys)
    else:
        queries, docs, keys = queries.withColumn("_all", F.lit(0)), docs.withColumn("_all", F.lit(0)), ["_all"]
    docs = docs.where(F.col("field").isin(fields))
    n_queries, n_docs = (table.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)) for table, name in ((queries, "_nq"), (docs, "_nd")))
    # Small tables are cut finer, so that all cores have work.
    cores = queries.sparkSession.sparkContext.defaultParallelism
    total = n_queries.agg(F.sum("_nq")).crossJoin(n_docs.agg(F.sum("_nd"))).first()
    per_query_block = min(query_rows, max(20_000, (total[0] or 0) // query_parts))
    per_document_block = min(document_rows, max(20_000, (total[1] or 0) // cores))
    blocks = n_queries.join(n_docs, keys).select(
        *keys, F.ceil(F.col("_nq") / per_query_block).cast("int").alias("_nq"), F.ceil(F.col("_nd") / per_document_block).cast("int").alias("_nd"))
    q = queries.join(blocks, keys).select(
        *keys, "query_id", "field", "term", "weight", F.pmod(F.xxhash64("query_id"), "_nq").cast("int").alias("_q"), F.explode(F.sequence(F.lit(0), F.col("_nd") - 1)).alias("_d"))
    d = docs.join(blocks, keys).select(
        *keys, *ids, "field", "term", "weight", F.pmod(F.xxhash64(*ids), "_nd").cast("int").alias("_d"), F.explode(F.sequence(F.lit(0), F.col("_nq") - 1)).alias("_q"))
    schema = StructType([queries.schema["query_id"], StructField("setting", IntegerType()), *[docs.schema[i] for i in ids], StructField("score", DoubleType())])
    schema = StructType([StructField(f.name, f.dataType) for f in schema])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        types = {"query_id": left.schema.field("query_id").type, "setting": pa.int32(), **{i: right.schema.field(i).type for i in ids}, "score": pa.float64()}
        return _score_block(left, right, ids, fields, matrix, k, pa.schema(list(types.items())))

    group = [*keys, "_q", "_d"]
    best = q.groupBy(*group).cogroup(d.groupBy(*group)).applyInArrow(run, schema)
    return top_k(best, ["query_id", "setting"], "score", k, ids).withColumn("rank", F.col("rank").cast("int"))
