"""Token ids as directly addressable codes: any token is read without decoding its neighbours.

An id is cut into chunks of bits, lowest first. Level 0 holds the first chunk of
every token and a bitmap telling which tokens go on; level 1 holds the second
chunk of those tokens only, and so on. To follow a token to the next level, a
rank directory gives the number of set bits before it. Chunk widths are chosen
per block for the smallest size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.storage import small_batches
from runlens.llm.words import SPACE, span_hashes, utf8_buffer, word_spans

# A block closes once it has this many tokens; documents are never split.
BLOCK_TOKENS = 1 << 18
# Ids of words that a worker remembers; once it has so many, it keeps them and encodes other words each time.
REMEMBERED_IDS = 8_000_000
RANK_STEP = 512
GROUP_CHARS = 1 << 18
TOGETHER = 500  # new words in one row for the tokenizer
MARKS = np.isin(np.arange(256), list(string.punctuation.encode()))

FILE_SCHEMA = ("part int, block int, tokens long, doc_ids array<long>, lengths array<long>, "
               "widths array<int>, chunks array<binary>, more array<binary>, ranks array<binary>")


def level_widths(ids: np.ndarray) -> list[int]:
    """Chunk widths, lowest bits first, with the fewest bits in total for these ids."""
    bits = max(1, int(ids.max(initial=0)).bit_length())
    longer = [len(ids), *(int(np.count_nonzero(ids >> np.uint32(b))) for b in range(1, bits + 1))]
    best = {bits: (0, [])}  # from this bit upwards: size and widths
    for low in range(bits - 1, -1, -1):
        best[low] = min((longer[low] * (high - low + (high < bits)) + best[high][0], [high - low, *best[high][1]])
                        for high in range(low + 1, bits + 1))
    return best[0][1]


def _pack(values: np.ndarray, width: int) -> bytes:
    low_bytes = values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :(width + 7) // 8]
    bits = np.unpackbits(low_bytes, axis=1, bitorder="little")[:, :width]
    return np.packbits(bits, bitorder="little").tobytes() + bytes(8)


def _unpack(packed: bytes, width: int, at: np.ndarray) -> np.ndarray:
    """The values at positions ``at``; each is cut out of the eight bytes that hold it."""
    bit = at * width
    words = np.ndarray((len(packed) - 7,), "<u8", packed, strides=(1,))
    return (words[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)


def encode_ids(ids: np.ndarray) -> dict:
    """The levels of a block: widths, chunks, continuation bitmaps and rank directories."""
    widths, chunks, more, ranks = level_widths(ids), [], [], []
    rest = ids.astype(np.uint32)
    for level, width in enumerate(widths):
        chunks.append(_pack(rest & np.uint32((1 << width) - 1), width))
        if level < len(widths) - 1:
            rest = rest >> np.uint32(width)
            goes_on = rest > 0
            steps = np.add.reduceat(goes_on, np.arange(0, len(rest), RANK_STEP), dtype=np.uint32) if len(rest) else []
            more.append(np.packbits(goes_on, bitorder="little").tobytes() + bytes(RANK_STEP // 8))
            ranks.append(np.cumsum([0, *steps], dtype=np.uint32).astype("<u4").tobytes())
            rest = rest[goes_on]
    return {"widths": widths, "chunks": chunks, "more": more, "ranks": ranks}


def ids_at(block, at: np.ndarray) -> np.ndarray:
    """The token ids at positions ``at`` of a block, reading only the bytes that hold them."""
    at = np.asarray(at, np.int64)
    out, todo, shift = np.zeros(len(at), np.uint32), np.arange(len(at)), 0
    for level, width in enumerate(block["widths"]):
        out[todo] |= (_unpack(block["chunks"][level], width, at) << np.uint64(shift)).astype(np.uint32)
        shift += width
        if level == len(block["widths"]) - 1 or not len(at):
            break
        bitmap = np.frombuffer(block["more"][level], np.uint8)
        on = (bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
        at, todo = at[on], todo[on]
        step = at // RANK_STEP
        inside = bitmap[(step * (RANK_STEP // 8))[:, None] + np.arange(RANK_STEP // 8)]
        before = np.clip((at % RANK_STEP)[:, None] - 8 * np.arange(RANK_STEP // 8), 0, 8)
        partial = np.bitwise_count(inside & ((1 << before) - 1).astype(np.uint8)).sum(axis=1, dtype=np.int64)
        at = np.frombuffer(block["ranks"][level], "<u4")[step].astype(np.int64) + partial
    return out


def decode_ids(block) -> np.ndarray:
    """All token ids of a block, level by level from the last."""
    counts = [block["tokens"], *(int(np.frombuffer(r, "<u4")[-1]) for r in block["ranks"])]
    values = None
    for level in range(len(block["widths"]) - 1, -1, -1):
        width = block["widths"][level]
        own = _unpack(block["chunks"][level], width, np.arange(counts[level])).astype(np.uint32)
        if values is not None:
            bitmap = np.frombuffer(block["more"][level], np.uint8)
            goes_on = np.unpackbits(bitmap, count=counts[level], bitorder="little").astype(bool)
            own[goes_on] |= values << np.uint32(width)
        values = own
    return values


def _cores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, leads: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with ASCII words in lower case, and word spans with final ASCII marks after a letter from a to z apart.

    Words that may hold one of the tokenizer's control strings (they start like ``leads``) stay as they are.
    """
    def without(found: np.ndarray) -> np.ndarray:
        if not found.any():
            return np.ones(len(starts), bool)
        total = np.append(0, np.cumsum(found, dtype=np.int64))
        return total[ends] == total[starts]

    control = np.zeros(len(data), bool)
    for lead in leads:
        control[:-1] |= (data[:-1] == lead[0]) & (data[1:] == lead[1])
    free = without(control)
    plain = free & without(data > 127)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[plain]] = 1
    inside[ends[plain]] -= 1
    upper = (data >= 65) & (data <= 90) & np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    data = np.where(upper, data + np.uint8(32), data)
    # the last byte of each word that is no mark
    last = np.maximum.accumulate(np.where(MARKS[data], -1, np.arange(len(data))))[ends - 1]
    apart = np.flatnonzero(free & (last >= starts) & (last < ends - 1) & (data[last] >= 97) & (data[last] <= 122))
    cut = last[apart] + 1
    return data, np.insert(starts, apart + 1, cut), np.insert(ends, apart, cut)


class TextEncoder:
    """Encodes texts word by word with a ``tokenizers`` file, remembering the ids of words seen.

    For tokenizers that lower-case, drop white space, part letters from marks and have a suffix for
    word ends: then the ids of a text are those of its words in turn. Words are looked up by 64-bit
    hashes, a group of texts at a time; only words not seen before are encoded. Remembering a word
    costs the same however many are known.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # the same without normal forms, which leave the letters a to z as they are
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = self.tokenizer.pre_tokenizer
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.leads = sorted({t.content.encode()[:2] for t in self.tokenizer.get_added_tokens_decoder().values()})
        self.ids = np.zeros(1 << 16, "<u4")
        self.n_ids = self.n_words = 0
        self._clear(1 << 16)

    def _clear(self, slots: int) -> None:
        self.hashes = np.zeros(slots, np.uint64)  # a hash table of the words seen; 0 marks a free slot
        self.places = np.zeros((slots, 2), np.int32)  # where each word's ids start in ``ids``, and how many there are

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, or the free one where it belongs."""
        last = np.uint64(len(self.hashes) - 1)
        at, todo = hashes & last, np.arange(len(hashes))
        while len(todo):
            found = self.hashes[at[todo]]
            todo = todo[(found != hashes[todo]) & (found != 0)]
            at[todo] = (at[todo] + (hashes[todo] >> np.uint64(32) | np.uint64(1))) & last
        return at

    def _remember(self, hashes: np.ndarray, places: np.ndarray) -> None:
        """Add words that the table does not hold; it grows before two thirds are full."""
        self.n_words += len(hashes)
        if 3 * self.n_words > 2 * len(self.hashes):
            used = self.hashes != 0
            hashes, places = np.append(self.hashes[used], hashes), np.append(self.places[used], places, axis=0)
            self._clear(1 << (2 * self.n_words).bit_length())
        while len(hashes):
            at = self._slots(hashes)
            self.hashes[at] = hashes
            placed = self.hashes[at] == hashes  # of several words for one free slot, one gets it
            self.places[at[placed]] = places[placed]
            hashes, places = hashes[~placed], places[~placed]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        offsets, data = utf8_buffer(pa.array(texts, pa.large_string()))
        starts, ends = word_spans(offsets, data, SPACE)
        if not len(starts):
            return [b""] * len(texts)
        data, starts, ends = _cores(data, starts, ends, self.leads)
        hashes = np.maximum(span_hashes(data, starts, ends), np.uint64(1))
        at = self._slots(hashes)
        places, new = self.places[at], np.flatnonzero(self.hashes[at] != hashes)
        if len(new):
            unseen, first, word = np.unique(hashes[new], return_index=True, return_inverse=True)
            ids, sizes = self._learn(data, starts[new[first]], ends[new[first]])
            learned = np.stack([self.n_ids + np.cumsum(sizes) - sizes, sizes], axis=1).astype(np.int32)
            places[new] = learned[word]
            total = self.n_ids + len(ids)
            if total > len(self.ids):
                self.ids = np.append(self.ids[:self.n_ids], np.zeros(total, "<u4"))
            self.ids[self.n_ids:total] = ids
            if total <= REMEMBERED_IDS:  # else the next new words take their place
                self.n_ids = total
                self._remember(unseen, learned)
        begin, size = places.T
        done = np.append(0, np.cumsum(size, dtype=np.int64))
        tokens = self.ids[np.repeat(begin - done[:-1], size) + np.arange(done[-1])]
        cut = done[np.searchsorted(starts, offsets)]
        return [tokens[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words in turn, and how many each has. Words of the letters a to z alone never become Python objects."""
        letters = np.append(0, np.cumsum((data >= 97) & (data <= 122), dtype=np.int64))
        plain = letters[ends] - letters[starts] == ends - starts
        others = self._learn_others([data[a:b].tobytes() for a, b in zip(starts[~plain], ends[~plain])])
        ids = self._learn_letters(data, starts[plain], ends[plain])
        sizes = np.zeros(len(starts), np.int64)
        sizes[plain] = np.diff(np.flatnonzero(self.ends_word[ids]) + 1, prepend=0)
        sizes[~plain] = [len(other) // 4 for other in others]
        joined, of_plain = np.zeros(sizes.sum(), "<u4"), np.repeat(plain, sizes)
        joined[of_plain], joined[~of_plain] = ids, np.frombuffer(b"".join(others), "<u4")
        return joined, sizes

    def _learn_letters(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The ids of words of the letters a to z, encoded in long rows since calls are dear: each word ends with its first word-end token."""
        size = ends - starts + 1
        done = np.cumsum(size)
        text = data.take(np.repeat(starts - done + size, size) + np.arange(size.sum()), mode="clip")
        text[done - 1] = 32
        row = text.tobytes().decode()
        cuts = [0, *done[TOGETHER - 1:-1:TOGETHER].tolist(), len(row)]
        return np.concatenate(self._ids(self.letters, [row[a:b] for a, b in zip(cuts[:-1], cuts[1:])]))

    def _learn_others(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word. Words of letters alone are encoded in long rows too."""
        found: dict[bytes, bytes] = {}
        alone = [w for w in words if not w.decode().isalpha()]
        letters = list(set(words).difference(alone))
        rows = [letters[i:i + TOGETHER] for i in range(0, len(letters), TOGETHER)]
        for row, ids in zip(rows, self._ids(self.tokenizer, [b" ".join(row).decode() for row in rows])):
            ends = (np.flatnonzero(self.ends_word[ids]) + 1).tolist()
            if len(ends) != len(row):  # a letter that the tokenizer's normal form takes apart
                alone += row
                continue
            data = ids.tobytes()
            found.update((word, data[4 * start:4 * end]) for word, start, end in zip(row, [0, *ends], ends))
        found.update((word, ids.tobytes()) for word, ids in zip(alone, self._ids(self.tokenizer, [w.decode() for w in alone])))
        return [found[word] for word in words]

    @staticmethod
    def _ids(tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


text_encoder = lru_cache(maxsize=2)(TextEncoder)


def _encoded(rows: Iterable[tuple[int | None, str | None]], path: str, end_id: int) -> Iterable[tuple[int | None, bytes]]:
    """Each document's ids; texts are encoded in groups of about ``GROUP_CHARS``."""
    encoder, end = text_encoder(path), np.array([end_id], "<u4").tobytes()
    group, size = [], 0
    for row in chain(rows, [None]):
        if row is not None:
            group.append(row)
            size += len(row[1] or "")
        if group and (row is None or size >= GROUP_CHARS):
            for (doc_id, _), ids in zip(group, encoder.encode([text or "" for _, text in group])):
                yield doc_id, ids + end
            group, size = [], 0


def _blocks(documents: Iterable[tuple[int | None, bytes]]) -> Iterable[dict]:
    ids, texts, size = [], [], 0

    def block() -> dict:
        tokens = np.frombuffer(b"".join(texts), "<u4")
        return {"tokens": len(tokens), "doc_ids": ids, "lengths": [len(t) // 4 for t in texts]} | encode_ids(tokens)

    for doc_id, encoded in documents:
        ids.append(doc_id)
        texts.append(encoded)
        size += len(encoded) // 4
        if size >= BLOCK_TOKENS:
            yield block()
            ids, texts, size = [], [], 0
    if ids:
        yield block()


def write_token_files(docs: DataFrame, tokenizer_path: str, out: str, end_id: int) -> None:
    """Encode every text and write the ids to ``out`` in ascending doc_id order.

    Each document's ids end with ``end_id``; a null or empty text has that id only.
    Documents without a doc_id come first, repeated ids follow one another.
    Every file row is one block of whole documents; (part, block) gives their order.
    """
    def run(batches):
        part = TaskContext.get().partitionId()
        rows = ((i.as_py(), t.as_py()) for b in batches for i, t in zip(b.column(0), b.column(1)))
        for number, block in enumerate(_blocks(_encoded(rows, tokenizer_path, end_id))):
            yield pa.RecordBatch.from_pylist([{"part": part, "block": number} | block], schema=_ARROW)

    with small_batches(docs.sparkSession):
        (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
         .mapInArrow(run, FILE_SCHEMA).write.option("compression", "uncompressed").parquet(out))


_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("widths", pa.list_(pa.int32())), ("chunks", pa.list_(pa.binary())),
                    ("more", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def run(batches):
        for batch in batches:
            for block in chain.from_iterable(batch.slice(at, 1).to_pylist() for at in range(batch.num_rows)):
                ends = np.cumsum(block["lengths"])
                starts = ends - block["lengths"]
                data = decode_ids(block).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([block["part"]] * len(ends), pa.int32()),
                    "block": pa.array([block["block"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(block["doc_ids"], pa.int64()), "offset": pa.array(starts),
                    "n_tokens": pa.array(block["lengths"], pa.int64()),
                    "ids": pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())})

    documents = files.mapInArrow(run, "part int, block int, doc_id long, offset long, n_tokens long, ids binary")
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # one row per file part: small however many documents there are
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = files.select("part", "block", "tokens", F.coalesce(F.sum("tokens").over(in_part), F.lit(0)).alias("before"))
    totals = files.groupBy("part").agg(F.sum("tokens").alias("tokens")).select(
        "part", F.coalesce(F.sum("tokens").over(parts), F.lit(0)).alias("base"))
    starts = blocks.join(totals, "part").select("part", "block", (F.col("base") + F.col("before")).alias("first"))
    return documents.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids")
