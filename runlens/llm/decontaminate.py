"""Find and remove documents that contain benchmark passages.

Containment search in the manner of LSH ensembles: both sides are partitioned by
size. Benchmark items fall into classes by their number of shingles, and for each
class every document is cut into overlapping windows four times as long as the
class's items, each item-long stretch whole in one of them. Within a class,
containment then bounds the Jaccard similarity from below, however long the
document, and one-permutation MinHash sketches of the windows find the candidates.
The shortest items have too few shingles for a sketch: all shingles are looked up.
A candidate counts once its exact shingles are compared with the item's.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import cut_batches
from runlens.llm.words import NOT_ALNUM, pieces, shingle_hashes, span_hashes, utf8_buffer, word_spans

# Items sent to every task at once, as bytes of text; a larger benchmark is searched in several passes.
BLOCK_BYTES = 16 << 20
# Items of up to this many shingles are looked up by all of them.
FEW_SHINGLES = 8
# Bytes of documents searched at a time: their shingles and windows take some hundred times that.
SEARCHED_BYTES = 1 << 18
# Bins of document windows that are filled at once.
BINS = 1 << 20
WORD = re.compile(r"[a-z0-9\u0080-\U0010ffff]+")


def shingles(text: str, k: int) -> set[tuple[str, ...]]:
    """Distinct runs of ``k`` words; fewer words are one shorter run. Words are lower-cased letters and digits."""
    words = WORD.findall(text.lower())
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _runs(text: str, k: int) -> Iterator[tuple[str, ...]]:
    """The runs of ``shingles`` one after another, repeats included."""
    words = (m[0] for m in WORD.finditer(text.lower()))
    run = deque(islice(words, k), k)
    if run:
        yield tuple(run)
    for word in words:
        run.append(word)
        yield tuple(run)


class ItemIndex:
    """The sketches of a block of benchmark items, and their exact shingles."""

    def __init__(self, items: list[tuple[int, str]], k: int, containment: float):
        self.k, self.containment = k, containment
        self.items = [(item_id, found) for item_id, text in items if (found := shingles(text or "", k))]
        by_class = defaultdict(list)
        for at, (_, found) in enumerate(self.items):
            by_class[max(FEW_SHINGLES, 1 << (len(found) - 1).bit_length())].append(at)
        self.classes = []
        for size, members in sorted(by_class.items()):
            hashes, owner = self._item_hashes(members)
            order = np.argsort(hashes, kind="stable")
            self.classes.append((size, hashes[order], owner[order]))

    def _item_hashes(self, members: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """One row per shingle, hashed as in documents."""
        rows = pa.array([" ".join(run) for at in members for run in sorted(self.items[at][1])])
        hashes, row = _hash_shingles(*utf8_buffer(rows), self.k)
        owner = np.repeat(members, [len(self.items[at][1]) for at in members])
        return hashes, owner[row]

    def candidates(self, hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs that share a shingle or a minimum of their sketches, from the texts' shingles in order."""
        found = [np.zeros((0, 2), np.int64)]
        first = np.searchsorted(owner, owner)
        place = np.arange(len(owner)) - first
        length = np.searchsorted(owner, owner, "right") - first
        for size, wanted, item in self.classes:
            if size == FEW_SHINGLES:
                found.append(self._sharing_enough(hashes, owner, wanted, item))
                continue
            # a text with fewer shingles than its share of the class's smallest item holds none of them
            enough = length >= self.containment * min(len(self.items[at][1]) for at in np.unique(item))
            found.append(self._sharing_minimum(hashes[enough], owner[enough], first[enough], place[enough], size, wanted, item))
        return np.unique(np.concatenate(found), axis=0)

    def _sharing_minimum(self, hashes, owner, first, place, size: int, wanted: np.ndarray, item: np.ndarray) -> np.ndarray:
        """(text, item) pairs where a window of the text has one of the item's shingles as the minimum of its bin."""
        step, bins = 3 * size, 8 * size
        window = place // step
        # a window holds its own stretch and the first shingles of the next one
        tail = (place % step < size) & (window > 0)
        number = np.concatenate([first + window, (first + window - 1)[tail]])
        values, text = np.concatenate([hashes, hashes[tail]]), np.concatenate([owner, owner[tail]])
        names, number = np.unique(number, return_inverse=True)
        text_of = np.zeros(len(names), np.int64)
        text_of[number] = text
        found, together = [np.zeros((0, 2), np.int64)], max(1, BINS // bins)
        for low in range(0, len(names), together):
            own = slice(None) if len(names) <= together else (number >= low) & (number < low + together)
            lowest = np.full(min(together, len(names) - low) * bins, np.iinfo(np.uint64).max)
            np.minimum.at(lowest, (number[own] - low) * bins + (values[own] % np.uint64(bins)).astype(np.int64), values[own])
            lo = np.searchsorted(wanted, lowest, "left")
            count = np.searchsorted(wanted, lowest, "right") - lo
            hit = np.flatnonzero(count)
            times = count[hit]
            at = np.repeat(lo[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append(np.stack([np.repeat(text_of[low + hit // bins], times), item[at]], axis=1))
        return np.concatenate(found)

    def _sharing_enough(self, hashes: np.ndarray, owner: np.ndarray, wanted: np.ndarray, item: np.ndarray) -> np.ndarray:
        """(text, item) pairs with enough equal shingle hashes, each counted once a text."""
        lo = np.searchsorted(wanted, hashes, "left")
        hit = np.flatnonzero(wanted[np.minimum(lo, len(wanted) - 1)] == hashes)
        text, lo = np.unique(np.stack([owner[hit], lo[hit]], axis=1), axis=0).T
        times = np.searchsorted(wanted, wanted[lo], "right") - lo
        at = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
        pairs, shared = np.unique(np.stack([np.repeat(text, times), item[at]], axis=1), axis=0, return_counts=True)
        sizes = np.array([len(found) for _, found in self.items])
        return pairs[shared >= self.containment * sizes[pairs[:, 1]]]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, item_id, shingles shared, shingles of the item) for every item contained in a text."""
        offsets, data = utf8_buffer(pa.array([(t.as_py() or "").lower() for t in texts], texts.type))
        for i, j in pieces(offsets, SEARCHED_BYTES):
            hashes, owner = _hash_shingles(offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]], self.k)
            for at, pairs in groupby(self.candidates(hashes, owner).tolist(), key=lambda pair: pair[0]):
                items = [item for _, item in pairs]
                wanted = set().union(*(self.items[item][1] for item in items))
                own = {run for run in _runs(texts[i + at].as_py(), self.k) if run in wanted}
                for item in items:
                    item_id, runs = self.items[item]
                    if (shared := len(runs & own)) >= self.containment * len(runs):
                        yield i + at, item_id, shared, len(runs)


def _hash_shingles(offsets: np.ndarray, data: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = word_spans(offsets, data, NOT_ALNUM)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return shingle_hashes(span_hashes(data, starts, ends), np.searchsorted(offsets, starts, "right") - 1, k)


def _item_blocks(items: DataFrame, k: int, containment: float) -> Iterator[ItemIndex]:
    """The benchmark in blocks small enough to send to every task."""
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for block in range(blocks):
        yield ItemIndex(items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect(), k, containment)


def find_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles, containment) for every item a document contains.

    A document contains an item if it has at least ``containment`` of the item's
    distinct ``shingle_words``-word shingles. Words are letters and digits, lower-cased;
    an item of fewer words is one shingle. Null or empty texts and items match
    nothing. Repeated documents and items are reported for each row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, shared long, item_shingles long, containment double"
    names = ["doc_id", "item_id", "shared", "item_shingles", "containment"]
    out = docs.sparkSession.createDataFrame([], schema)
    for index in _item_blocks(items, shingle_words, containment):
        def run(batches, index=index):
            for batch in cut_batches(batches):
                ids = batch.column(0)
                found = [(ids[row].as_py(), item, shared, size, shared / size)
                         for row, item, shared, size in index.matches(batch.column(1))]
                if found:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema=_ARROW)
        out = out.unionByName(texts.mapInArrow(run, schema))
    return out


_ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("shared", pa.int64()),
                    ("item_shingles", pa.int64()), ("containment", pa.float64())])


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows stay where they are, without a shuffle."""
    at = docs.columns.index("text")
    for index in _item_blocks(items, shingle_words, containment):
        def run(batches, index=index):
            for batch in cut_batches(batches):
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in index.matches(batch.column(at))]] = False
                yield batch.filter(pa.array(keep))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
