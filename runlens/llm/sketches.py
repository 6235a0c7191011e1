"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraph digests.

A text is cut into paragraphs, and long paragraphs after words that a hash picks, so
that an edit changes only the pieces around it. Each piece's digest is added to three
cells of a small table. Subtracting another version's table cancels what both share;
cells left with a single digest give it away, and removing it uncovers more, until
all differing digests are known. Where two versions differ in more than the table
can hold, larger tables are tried.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.words import SPACE, mix, pieces, span_hashes, utf8_buffer, word_spans

CELLS = 18         # of a stored fingerprint; a multiple of three
CUT_ODDS = 4       # a paragraph is cut after one word in so many,
LONGEST = 16       # and after so many words without a cut
_ROW = np.dtype([("count", "<i4"), ("check", "<u4"), ("key", "<u8")])


def piece_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Digest and text number of every piece; a piece that a text repeats counts each time."""
    offsets, data = utf8_buffer(texts)
    digests, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for i, j in pieces(offsets):
        at, own = offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]]
        starts, ends = word_spans(at, own, SPACE)
        chosen = span_hashes(own, starts, ends) % np.uint64(CUT_ODDS) == 0
        number, begins = np.arange(len(starts)), np.zeros(len(starts) + 1, bool)
        begins[np.searchsorted(starts, at)] = True
        since = number - np.maximum.accumulate(np.where(chosen | begins[:-1], number, 0))
        chosen = ends[chosen | (since % LONGEST == LONGEST - 1)]
        cuts = np.unique(np.concatenate([at, np.flatnonzero(own == 10) + 1, chosen]))
        digests.append(span_hashes(own, cuts[:-1], cuts[1:]))
        owners.append(np.searchsorted(at, cuts[:-1], "right") - 1 + i)
    digest, owner = np.concatenate(digests), np.concatenate(owners)
    order = np.lexsort((digest, owner))
    digest, owner = digest[order], owner[order]
    new = np.ones(len(digest), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])
    repeat = np.arange(len(digest)) - np.maximum.accumulate(np.where(new, np.arange(len(digest)), 0))
    return np.where(repeat > 0, mix(digest + repeat.astype(np.uint64)), digest), owner


class Tables:
    """One table of cells per text, all in the same arrays."""

    def __init__(self, sizes: np.ndarray, seed: int = 0):
        self.sizes, self.seed = sizes, seed
        self.first = np.cumsum(sizes) - sizes
        self.count, self.check, self.key = (np.zeros(int(sizes.sum()), t) for t in (np.int64, np.uint64, np.uint64))

    def add(self, keys: np.ndarray, owner: np.ndarray, sign: np.ndarray | int = 1) -> None:
        sign = np.broadcast_to(np.asarray(sign, np.int64), keys.shape)
        turn = sign.astype(np.uint64)  # -1 wraps around, as the sums do
        third = (self.sizes[owner] // 3).astype(np.uint64)
        for j in range(3):
            salted = mix(keys + np.uint64((self.seed * 3 + j + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
            cell = self.first[owner] + ((salted % third) + np.uint64(j) * third).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.add.at(self.check, cell, turn * _check(keys))
            np.add.at(self.key, cell, turn * keys)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Digests, texts and signs of what the tables hold, and which texts were recovered whole. Empties the tables."""
        owner_of = np.repeat(np.arange(len(self.sizes)), self.sizes)
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while True:
            cell = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[cell]
            key = sign.astype(np.uint64) * self.key[cell]
            single = _check(key) == sign.astype(np.uint64) * self.check[cell]
            key, owner, sign = key[single], owner_of[cell[single]], sign[single]
            if not len(key):
                break
            order = np.lexsort((key, owner))
            key, owner, sign = key[order], owner[order], sign[order]
            new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))
            found.append((key[new], owner[new], sign[new]))
            self.add(key[new], owner[new], -sign[new])
        whole = np.ones(len(self.sizes), bool)
        whole[owner_of[(self.count != 0) | (self.key != 0) | (self.check != 0)]] = False
        return *(np.concatenate(x) for x in zip(*found)), whole

    def strings(self) -> list[str]:
        """Each text's table as base64."""
        rows = np.zeros(len(self.count), _ROW)
        rows["count"], rows["check"], rows["key"] = self.count, self.check & np.uint64(0xFFFFFFFF), self.key
        data = rows.tobytes()
        return [base64.b64encode(data[a * _ROW.itemsize:(a + n) * _ROW.itemsize]).decode()
                for a, n in zip(self.first, self.sizes)]


def _check(keys: np.ndarray) -> np.ndarray:
    return mix(keys ^ np.uint64(0x5851F42D4C957F2D)) & np.uint64(0xFFFFFFFF)


def _table(digests: np.ndarray, owner: np.ndarray, texts: int) -> Tables:
    table = Tables(np.full(texts, CELLS))
    table.add(digests, owner)
    return table


def differing_digests(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], texts: int
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one of two versions has: digest, text, and 1 for the first version or -1 for the second."""
    pieces_of = np.bincount(a[1], minlength=texts) + np.bincount(b[1], minlength=texts)
    todo, sizes, seed, found = np.arange(texts), np.full(texts, CELLS), 0, []
    while len(todo):
        place = np.full(texts, -1)
        place[todo] = np.arange(len(todo))
        difference = Tables(sizes, seed)
        for (digest, owner), sign in ((a, 1), (b, -1)):
            here = place[owner] >= 0
            difference.add(digest[here], place[owner[here]], sign)
        digest, owner, sign, whole = difference.peel()
        keep = whole[owner]
        found.append((digest[keep], todo[owner[keep]], sign[keep]))
        todo, seed = todo[~whole], seed + 1
        sizes = 3 * (pieces_of[todo] // 2 * seed + CELLS)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)


def _lists(values: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner, minlength=texts))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values[order].view(np.int64)))


def compare_versions(rows: DataFrame, text: str, others: list[str], keep: list[str]) -> DataFrame:
    """Fingerprints of the text column ``text`` and of each column in ``others``, and how these differ from it.

    Returns the columns ``keep``, ``fingerprint``, and for each other column X: ``X_fingerprint``,
    ``X_removed`` and ``X_added`` (digests that only ``text``, or only X, has) and ``X_likeness``
    (shared pieces over all pieces, 1 for two empty texts). Null texts count as empty.
    Equal texts have equal fingerprints.
    """
    rows = rows.select(*keep, *[F.col(c).cast("string").alias(f"_{i}") for i, c in enumerate([text, *others])])
    more = "".join(f", {c}_fingerprint string, {c}_removed array<long>, {c}_added array<long>, {c}_likeness double" for c in others)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:len(keep)])
    schema = ", ".join(x for x in (kept, "fingerprint string" + more) if x)

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            own = piece_digests(batch.column(len(keep)))
            size = np.bincount(own[1], minlength=n)
            out = {name: batch.column(i) for i, name in enumerate(keep)} | {"fingerprint": pa.array(_table(*own, n).strings(), pa.string())}
            for i, name in enumerate(others):
                other = piece_digests(batch.column(len(keep) + 1 + i))
                digest, owner, sign = differing_digests(own, other, n)
                gone, new = sign > 0, sign < 0
                shared = size - np.bincount(owner[gone], minlength=n)
                union = shared + np.bincount(owner, minlength=n)
                out |= {f"{name}_fingerprint": pa.array(_table(*other, n).strings(), pa.string()),
                        f"{name}_removed": _lists(digest[gone], owner[gone], n),
                        f"{name}_added": _lists(digest[new], owner[new], n),
                        f"{name}_likeness": pa.array(np.where(union > 0, shared / np.maximum(union, 1), 1.0))}
            yield pa.RecordBatch.from_pydict(out)

    return rows.mapInArrow(run, schema)
