"""Ranked search of all documents for a set of queries, by bit-sliced Bloom signatures.

A document's signature is a column of bits; a signature row holds one bit of each
document in a group, packed. The bits of a term are a few rows, so the AND of those
rows marks every document of the group that may hold the term, and some that don't.
Weighted sums of such bitmaps bound each document's score from above. Terms that occur
two or four times are also entered as terms of their own, which keeps the bounds near.

Documents whose bound is below a query's current best ones are excluded; all others are
scored exactly. Each task keeps the best documents it has seen for every query, and the
bests of all tasks are merged by Spark.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.words import NOT_ALNUM, lower_ascii, mix, pieces, span_hashes, utf8_buffer, word_slices

# Queries sent to every task at once, as bytes of text; a larger set is searched in several passes.
BLOCK_BYTES = 16 << 20
PROBES = 3            # signature rows of a term
ROWS_PER_TERM = 8     # signature rows for each distinct term of the largest document in a group
GROUP_DOCUMENTS = 512
GROUP_BITS = 1 << 24  # a group of documents with many terms is smaller
REPEATS = (1, 2, 4)   # occurrences from which a term is entered again


def _term_hashes(texts: pa.Array):
    """Text number and hash of every term, a slice at a time; terms are runs of letters, digits and non-ASCII characters."""
    offsets, data = utf8_buffer(texts)
    data = lower_ascii(data)
    for starts, ends in word_slices(offsets, data, NOT_ALNUM):
        yield np.searchsorted(offsets, starts, "right") - 1, span_hashes(data, starts, ends)


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term hash and occurrences of every distinct term, ordered by text and hash."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    parts += [_counted(text, term, np.ones(len(text), np.int64)) for text, term in _term_hashes(texts)]
    return _counted(*map(np.concatenate, zip(*parts))) if len(parts) > 2 else parts[-1]


def _counted(text: np.ndarray, term: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.argsort(term)
    order = order[np.argsort(text[order], kind="stable")]
    text, term = text[order], term[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (term[1:] != term[:-1]))[:len(text)])
    return text[new], term[new], np.add.reduceat(n[order], new) if len(new) else n


def _small_batches(batches):
    """(ids, texts) of about a megabyte of texts each; a longer text comes alone."""
    for batch in batches:
        offsets, _ = utf8_buffer(batch.column(1))
        for i, j in pieces(offsets):
            yield batch.column(0)[i:j], batch.column(1)[i:j]


class QuerySet:
    """The terms of a block of queries, with their weights once the documents are counted."""

    def __init__(self, queries: list[tuple[int, str]]):
        self.ids = np.array([i for i, _ in queries], np.int64)
        text, term, times = term_counts(pa.array([t for _, t in queries], pa.large_string()))
        self.terms, self.term = np.unique(term, return_inverse=True)
        self.times = times
        self.first = np.searchsorted(text, np.arange(len(queries) + 1))  # of each query's terms in ``term`` and ``times``

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash among the query terms, -1 for other terms."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def weigh(self, texts: DataFrame) -> QuerySet:
        """Count the documents and terms, and how many documents hold each query term, over all of ``texts``."""
        def run(batches):
            held, total = np.zeros(len(self.terms) + 2, np.int64), Counter()
            for _, some in _small_batches(batches):
                text, term, n = term_counts(some)
                at = self.find(term)
                held[:-2] += np.bincount(at[at >= 0], minlength=len(self.terms))
                held[-2:] += len(np.unique(text)), n.sum()
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(held[at])], ["term", "n"])

        held = np.zeros(len(self.terms) + 2, np.int64)
        for term, n in texts.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
            held[term] = n
        self.documents, self.length = int(held[-2]), int(held[-1])
        self.weight = np.floor(1000 * np.log((2 * self.documents + 2) / (2 * held[:-2] + 1))).astype(np.int64)
        return self


def _gain(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term of weight one adds to a score."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


class Signatures:
    """Bit-sliced signatures of a group of documents, from their distinct terms in order."""

    def __init__(self, document: np.ndarray, term: np.ndarray, n: np.ndarray, documents: int):
        most = int(np.bincount(document, minlength=1).max())
        self.bits = min(20, max(6, (ROWS_PER_TERM * most - 1).bit_length()))
        columns = np.zeros((1 << self.bits, documents), bool)
        for level, least in enumerate(REPEATS):
            often = n >= least
            for rows in self._rows(term[often], level):
                columns[rows, document[often]] = True
        self.rows = np.packbits(columns, axis=1)
        self.documents = documents

    def _rows(self, term: np.ndarray, level: int):
        hashed = mix(term + np.uint64(level))
        for probe in range(PROBES):
            yield ((hashed >> np.uint64(20 * probe)) & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def may_hold(self, terms: np.ndarray, level: int) -> np.ndarray:
        """(term, document) whether the document may hold the term at least ``REPEATS[level]`` times."""
        marked = np.full((len(terms), self.rows.shape[1]), 255, np.uint8)
        for rows in self._rows(terms, level):
            marked &= self.rows[rows]
        return np.unpackbits(marked, axis=1, count=self.documents)


class Searcher:
    """One task's search: the best documents so far for every query."""

    def __init__(self, queries: QuerySet, top: int):
        self.queries, self.top = queries, top
        self.best = np.zeros((0, 3), np.int64)  # query, score, doc_id
        self.bar = np.ones(len(queries.ids), np.int64)  # least score that can still be among the best
        self.scored = 0

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        text, term, n = term_counts(texts)
        length = np.bincount(text, n, minlength=len(ids)).astype(np.int64)
        # documents of like size share signatures
        distinct = np.bincount(text, minlength=len(ids))
        order = np.argsort(distinct, kind="stable")
        order = order[length[order] > 0]
        while len(order):
            size = min(GROUP_DOCUMENTS, len(order))
            while size > 1 and size * ROWS_PER_TERM * distinct[order[size - 1]] > GROUP_BITS:
                size //= 2
            place = np.full(len(ids), -1)
            group, order = np.sort(order[:size]), order[size:]
            place[group] = np.arange(len(group))
            own = place[text] >= 0
            self._search(ids[group], length[group], place[text[own]], term[own], n[own])

    def _search(self, ids, length, document, term, n) -> None:
        q = self.queries
        norm = 75 + 25 * length * q.documents // q.length
        bounds = self._bounds(Signatures(document, term, n, len(ids)), norm, np.maximum.reduceat(n, np.searchsorted(document, np.arange(len(ids)))))
        # the most promising documents first: they raise the bar for the others
        first = np.zeros(bounds.shape, bool)
        if len(ids) > self.top:
            np.put_along_axis(first, np.argpartition(-bounds, self.top, axis=1)[:, :self.top], True, axis=1)
        for chosen in (first, ~first):
            query, at = np.nonzero(chosen & (bounds >= self.bar[:, None]))
            if len(query):
                self._keep(query, self._scores(query, at, norm, document, term, n), ids[at])

    def _bounds(self, signatures: Signatures, norm: np.ndarray, most: np.ndarray) -> np.ndarray:
        """(query, document) upper bounds: sums of the marked terms' weights, by how much a term can add at each level."""
        q, before = self.queries, 0
        out = np.zeros((len(q.ids), len(norm)), np.int64)
        weights = (q.weight[q.term] * q.times).astype(np.float64)
        for level in range(len(REPEATS)):
            until = REPEATS[level + 1] - 1 if level + 1 < len(REPEATS) else np.iinfo(np.int32).max
            gain = _gain(np.minimum(most, until), norm)
            held = signatures.may_hold(q.terms, level).astype(np.float64)
            for i, (a, b) in enumerate(zip(q.first[:-1], q.first[1:])):
                out[i] += (weights[a:b] @ held[q.term[a:b]]).astype(np.int64) * (gain - before)
            before = gain
        return out

    def _scores(self, query, at, norm, document, term, n) -> np.ndarray:
        """Exact scores of (query, document) pairs."""
        q = self.queries
        self.scored += len(query)
        known = q.find(term)
        held = known >= 0
        key, n = document[held] * len(q.terms) + known[held], n[held]
        out = np.zeros(len(query), np.int64)
        sizes = np.diff(q.first)[query]
        low = 0
        while low < len(query):  # about a million terms at a time
            high = low + max(1, int(np.searchsorted(np.cumsum(sizes[low:]), 1 << 20)))
            size = sizes[low:high]
            pair = np.repeat(np.arange(low, min(high, len(query))), size)
            own = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size, size) + q.first[query[pair]]
            wanted = at[pair] * len(q.terms) + q.term[own]
            found = np.minimum(np.searchsorted(key, wanted), max(len(key) - 1, 0))
            hit = key[found] == wanted if len(key) else np.zeros(len(pair), bool)
            pair, own, times = pair[hit], own[hit], n[found[hit]]
            np.add.at(out, pair, q.weight[q.term[own]] * q.times[own] * _gain(times, norm[at[pair]]))
            low = high
        return out

    def _keep(self, query, score, ids) -> None:
        rows = np.concatenate([self.best, np.stack([query, score, ids], axis=1)[score > 0]])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], np.arange(len(self.bar) + 1))
        self.best = rows[np.arange(len(rows)) - first[rows[:, 0]] < self.top]
        full = np.flatnonzero(np.diff(first) >= self.top)
        self.bar[full] = rows[first[full] + self.top - 1, 1]


def _query_blocks(queries: DataFrame):
    """The queries in blocks small enough to send to every task."""
    rows = (queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
            .where("item_id is not null").groupBy("item_id").agg(F.coalesce(F.max("text"), F.lit("")).alias("text")))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        yield QuerySet(rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect())


def search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` best documents for every query; equal scores rank by doc_id.

    Terms are compared whole, with A-Z in lower case. A score sums, over the query's terms
    with repeats, a weight for rare terms times a saturating count, both in whole numbers.
    Only scores above zero count, so null and empty texts and queries give no rows. Queries
    that repeat an item_id count once, with the greatest text; rows without an id are left out.
    Documents that repeat a doc_id are ranked each.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    out = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _query_blocks(queries):
        if not len(block.terms):
            continue
        block.weigh(texts)

        def run(batches, block=block):
            searcher = Searcher(block, top)
            for ids, some in _small_batches(batches):
                searcher.add(ids.to_numpy(zero_copy_only=False), some)
            query, score, ids = searcher.best.T
            yield pa.RecordBatch.from_arrays([pa.array(block.ids[query]), pa.array(ids), pa.array(score)], ["item_id", "doc_id", "score"])

        out = out.unionByName(texts.mapInArrow(run, out.schema))
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
