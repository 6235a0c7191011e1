"""Phrases whose words occur together far more often than their parts do apart.

Every word starts one window: itself and the words that follow it in its piece of text, up
to the longest phrase length. Only these longest windows are counted. A
ROLLUP over their words then sums them over ever shorter beginnings, which gives the
occurrences of all phrases of every length at once.

A phrase can't be frequent if a word, pair or triple in it isn't. Counts of 32-bit hashes find
the frequent ones; filters of fixed size tell every task about them, and windows end where
a phrase is surely rare. What the filters let through only costs time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.storage import small_batches, stored
from runlens.llm.words import lower_ascii, mix, span_hashes, utf8_buffer, word_slices

LONGEST = 5
# Words in the runs that are counted for the filters.
FILTERED = (1, 2, 3)
# Bits of each filter, 8 MB whatever the corpus. More frequent runs only make it less selective.
FILTER_BITS = 1 << 26
# Bytes of text a task works on at a time: its arrays take some fifty times that.
SLICE_BYTES = 1 << 18
# Hashes, and distinct windows, that a task gathers before it passes on their counts.
GATHERED, WINDOWS = 1 << 21, 1 << 19
# Counts in a batch, and partitions of the texts that one task may count together.
BATCH_ROWS, SHARE = 1 << 16, 16

_BLANK = np.zeros(256, bool)
_BLANK[[9, 32]] = True
_CUT = np.zeros(256, bool)  # marks and line ends that part pieces of text
_CUT[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _frequent(counts: DataFrame, least: int) -> np.ndarray:
    """A filter: bits that are set for every hash of (hash, n) rows that add up to ``least``, and for few others."""
    often = counts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("hash").bitwiseAND(FILTER_BITS - 1)
    rows = (often.select(F.shiftright(place, 3).alias("at"), F.expr("shiftleft(1, CAST(hash & 7 AS INT))").alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return out


def _in(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(32)) & np.uint64(8 * len(bits) - 1)
    return (bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words in a window."""
    count = hashes.shape[1] - size + 1
    runs = hashes[:, :count]
    for i in range(1, size):
        runs = mix(runs * _MULTIPLIER + hashes[:, i:i + count])
    return runs


def _kept(hashes: np.ndarray, joined: np.ndarray, filters: list[np.ndarray]) -> np.ndarray:
    """For each word of a window, whether it and all words before it may be part of a frequent phrase."""
    kept = joined.copy()
    for size, bits in enumerate(filters, 1):
        if size <= hashes.shape[1]:
            kept[:, size - 1:] &= _in(bits, _runs(hashes, size))
    return np.logical_and.accumulate(kept, axis=1)


class _Words:
    """The words of a batch of (lang, text), slice by slice."""

    def __init__(self, batch: pa.RecordBatch):
        langs = batch.column(0).dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy(zero_copy_only=False)
        at, names = utf8_buffer(self.langs)
        self.salt = np.array([span_hashes(names, at[i:i + 1], at[i + 1:i + 2])[0] if at[i] < at[i + 1] else 0 for i in range(len(at) - 1)], np.uint64)
        self.offsets, self.data = utf8_buffer(batch.column(1))

    def windows(self):
        """(spans, hashes, joined, lang) of the words that start a window: each with the words after it, and whether they share a piece.

        ``spans`` and ``hashes`` have a column for each of the window's words.
        """
        rest = np.zeros((0, 5), np.int64)  # start, end, hash, piece and lang of words that still lack followers
        piece, done, last = 0, 0, -1
        for starts, ends in word_slices(self.offsets, self.data, _BLANK | _CUT, SLICE_BYTES):
            if not len(starts):
                continue
            text = np.searchsorted(self.offsets, starts, "right") - 1
            low, part = starts[0], self.data[starts[0]:ends[-1]]
            cuts = np.cumsum(_CUT[part], dtype=np.int32)[starts - low]
            fresh = np.append(text[0] != last or _CUT[self.data[done:starts[0]]].any(), (np.diff(cuts) > 0) | (np.diff(text) > 0))
            hashes = mix(span_hashes(lower_ascii(part), starts - low, ends - low) * _MULTIPLIER + self.salt[self.lang[text]])
            rows = np.stack([starts, ends, hashes.view(np.int64), piece + np.cumsum(fresh), self.lang[text]], axis=1)
            piece, done, last = int(rows[-1, 3]), int(ends[-1]), int(text[-1])
            rest = np.concatenate([rest, rows])
            yield self._window(rest)
            rest = rest[max(0, len(rest) - LONGEST + 1):]
        if len(rest):
            yield self._window(np.concatenate([rest, np.full((LONGEST - 1, 5), -1)]))

    @staticmethod
    def _window(rows: np.ndarray):
        follow = np.lib.stride_tricks.sliding_window_view(rows, LONGEST, axis=0) if len(rows) >= LONGEST else np.zeros((0, 5, LONGEST), np.int64)
        return follow[:, :2], follow[:, 2].view(np.uint64) if len(follow) else np.zeros((0, LONGEST), np.uint64), follow[:, 3] == follow[:, 3, :1], follow[:, 4, 0]


def _run_counts(texts: DataFrame, size: int, filters: list[np.ndarray], single: bool = False) -> DataFrame:
    """(hash, n) of the runs of ``size`` words that ``filters`` let through, or of their ``single`` words, counted in each task first."""
    def run(batches):
        gathered, total = [], 0

        def counted():
            found, n = np.unique(np.concatenate(gathered), return_counts=True)
            return pa.table([pa.array(found.view(np.int32)), pa.array(n)], ["hash", "n"]).to_batches(BATCH_ROWS)

        for batch in batches:
            for _, window, joined, _ in _Words(batch).windows():
                window = window[:, :size]
                window = window[_kept(window, joined[:, :size], filters)[:, -1]]
                found = window.ravel() if single else _runs(window, size)[:, 0]
                gathered.append((found >> np.uint64(32)).astype(np.uint32))
                total += len(gathered[-1])
                if total >= GATHERED:
                    yield from counted()
                    gathered, total = [], 0
        if total:
            yield from counted()

    return texts.mapInArrow(run, "hash int, n long")


def _phrases(data: np.ndarray, spans: np.ndarray, size: np.ndarray) -> pa.Array:
    """The first ``size`` words of each window in lower case, with a space between them."""
    taken = np.arange(LONGEST) < size[:, None]
    later = taken & (np.arange(LONGEST) > 0)  # these bring the byte before them, which becomes the space
    starts = np.where(taken, spans[:, 0] - later, 0).ravel()
    sizes = np.where(taken, spans[:, 1], 0).ravel() - starts
    offsets = np.append(0, np.cumsum(sizes))
    text = lower_ascii(data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])])
    text[offsets[:-1][later.ravel()]] = 32
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets[::LONGEST].astype(np.int32)), pa.py_buffer(text))


def longest_windows(texts: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """(lang, phrase, n): how often each window occurs, without its words from the first rare run on.

    A task gives each window once, or once for every ``WINDOWS`` / 2 different ones.
    """
    def merged(gathered):
        sums = pa.Table.from_batches(gathered).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches(BATCH_ROWS)

    def run(batches):
        gathered, rows = [], 0
        for batch in batches:
            words = _Words(batch)
            for spans, hashes, joined, lang in words.windows():
                size = _kept(hashes, joined, filters).sum(axis=1)
                # one hash for the words kept, the language alone where there are none
                key = np.where(size > 0, hashes[:, 0], lang.astype(np.uint64))
                for i in range(1, LONGEST):
                    key = np.where(size > i, mix(key * _MULTIPLIER + hashes[:, i]), key)
                _, one, n = np.unique(key, return_index=True, return_counts=True)
                gathered.append(pa.RecordBatch.from_arrays(
                    [words.langs.take(pa.array(lang[one])), _phrases(words.data, spans[one], size[one]), pa.array(n)], ["lang", "phrase", "n"]))
                rows += len(one)
                if rows >= WINDOWS:
                    gathered = merged(gathered)
                    rows = sum(map(len, gathered))
                    if rows >= WINDOWS // 2:
                        yield from gathered
                        gathered, rows = [], 0
        if gathered:
            yield from merged(gathered)

    return texts.mapInArrow(run, "lang string, phrase string, n long")


def _in_shares(texts: DataFrame) -> DataFrame:
    """The texts with a task for each core, or for every ``SHARE`` partitions if that is more.

    Every task passes on most of the frequent phrases. Fewer tasks pass on fewer rows.
    """
    tasks = max(texts.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // SHARE)
    return texts.coalesce(tasks)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, size, phrase, n): the words of each language (size 0), and all its phrases of up to five words with ``least`` occurrences."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    names = [f"w{i + 1}" for i in range(LONGEST)]
    filters: list[np.ndarray] = []
    with small_batches(docs.sparkSession):
        for size in FILTERED:
            filters.append(_frequent(_run_counts(texts, size, filters), least))
            if size == 2:  # from here on only words that are part of a frequent pair matter
                texts = _in_shares(texts)
                filters[0] = _frequent(_run_counts(texts, size, filters, single=True), least)
        windows = stored(longest_windows(texts, filters).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "windows")
    words = F.split("phrase", " ")
    windows = windows.select("lang", "n", *(F.coalesce(F.get(words, F.lit(i)), F.lit("")).alias(w) for i, w in enumerate(names)))
    size = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    sums = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), size.cast("int").alias("size"))
    last = F.element_at(F.array(F.lit("-"), *names), F.col("size") + 1)
    return sums.where((F.col("size") == 0) | ((F.col("size") > 0) & (last != "") & (F.col("n") >= least))).select(
        "lang", "size", F.concat_ws(" ", *names).alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of two to five words by how much their words attract each other.

    Words are runs without blanks, A-Z in lower case; phrases don't cross marks or line ends.
    Cut in two, a phrase with a occurrences, l and r of its parts, and n words in all scores
    floor(1000 a n / (l r)). Its lowest-scoring cut counts, of equal ones the first. A phrase
    that only occurs inside one longer phrase is left out. Null languages are 'und'; null and
    empty texts have no words. Repeated rows count each.
    """
    counts = stored(phrase_counts(docs, least), "phrases")
    totals = counts.where("size = 0").select("lang", F.col("n").alias("words"))
    phrases = counts.where("size > 0")
    longer = phrases.where("size > 2").select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase")).distinct()
    candidates = phrases.where("size > 1").join(longer, ["lang", "phrase", "n"], "left_anti")
    cuts = candidates.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    part = lambda side, n: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    score = F.expr("(CAST(a AS DECIMAL(19,0)) * 1000 * CAST(words AS DECIMAL(15,0))) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
              .groupBy("lang", "phrase", "a", F.col("words").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")))
    order = Window.partitionBy("lang").orderBy(F.col("best.score").desc(), F.col("a").desc(), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"))
