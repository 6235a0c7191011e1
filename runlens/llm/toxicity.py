"""Toxicity scores: gradient-boosted trees over a few dense features, with isotonic calibration.

The lexicon is learned: words and word beginnings that toxic documents use far more often
than others. Features are how densely a document uses it, plainly or with digits and signs in
place of letters, how near such words stand to words for "you", and its rates of capitals,
punctuation and disguised words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored
from runlens.llm.words import NOT_ALNUM, SPACE, pieces, span_hashes, utf8_buffer, word_spans

LEXICON_TERMS = 500
BEGINNINGS = (4, 5, 6, 8)  # bytes of a word that are terms of their own
NEAR = 10                  # words within which "you" counts as addressed

# Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself du dich dir dein deine deiner ihr euch euer eure
tu te toi ton ta tes vous votre vos tú ti tuyo tuya usted ustedes vosotros vuestro""".split()
# Digits and signs written for letters, and those letters.
DISGUISES = ("013457@$!", "oieastasi")

_UPPER, _LETTER, _PUNCTUATION, _LOUD, _SIGN = np.zeros((5, 256), bool)
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_PUNCTUATION[[i for i in range(33, 127) if not chr(i).isalnum()]] = True
_LOUD[[ord("!"), ord("?")]] = True
_SIGN[[ord(c) for c in "0123456789@$*!#%"]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[ord(c) for c in DISGUISES[0]]] = [ord(c) for c in DISGUISES[1]]

FEATURES = ["lexicon", "lexicon_count", "disguised_lexicon", "lexicon_near_you", "you", "capitals", "punctuation", "loud",
            "disguised_words", "log_words"]


def _terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of each word and of its beginnings: one row per kind of term, zero where the word is shorter."""
    rows = [span_hashes(data, starts, ends)]
    for size in BEGINNINGS:
        short = ends - starts < size
        rows.append(np.where(short, np.uint64(0), span_hashes(data, starts, np.minimum(ends, starts + size)) + np.uint64(size)))
    return np.stack(rows)


def _lower(texts: pa.Array) -> pa.Array:
    return pa.array([(t.as_py() or "").lower() for t in texts], pa.string())


def _any_per_word(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(flags, dtype=np.int32))
    return total[ends] > total[starts]


def learn_lexicon(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms that toxic documents of (text, toxic) use most distinctly."""
    def run(batches):
        for batch in batches:
            offsets, data = utf8_buffer(_lower(batch.column(0)))
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for i, j in pieces(offsets):
                at, own = offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]]
                starts, ends = word_spans(at, own, NOT_ALNUM)
                terms = _terms(own, starts, ends)
                text = np.broadcast_to(np.searchsorted(at, starts, "right") - 1, terms.shape)
                seen = np.unique(np.stack([terms.ravel(), text.ravel().astype(np.uint64)]), axis=1)
                seen = seen[:, seen[0] > 0]
                yield pa.RecordBatch.from_pydict({"term": pa.array(seen[0].view(np.int64)),
                                                  "toxic": pa.array(toxic[i + seen[1].astype(np.int64)])})

    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    share = (F.col("hits") + 0.5) / (toxic + 1), (F.col("n") - F.col("hits") + 0.5) / (clean + 1)
    best = (labelled.select("text", F.col("toxic").cast("long")).mapInArrow(run, "term long, toxic long")
            .groupBy("term").agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
            .where((F.col("hits") >= 3) & (share[0] > 8 * share[1]))
            .orderBy((F.col("hits") * F.log(share[0] / share[1])).desc(), "term").limit(LEXICON_TERMS).select("term"))
    return np.sort(np.array([r[0] for r in best.collect()], np.int64).view(np.uint64))


def _in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(values.shape, bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def text_features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zero for a null or empty text."""
    raw_offsets, raw = utf8_buffer(texts)
    offsets, data = utf8_buffer(_lower(texts))
    you = pa.array(SECOND_PERSON)
    you_offsets, you_data = utf8_buffer(you)
    you_hashes = np.sort(span_hashes(you_data, you_offsets[:-1], you_offsets[1:]))
    out = np.zeros((len(texts), len(FEATURES)))
    for i, j in pieces(offsets):
        n = j - i
        at, own = offsets[i:j + 1] - offsets[i], data[offsets[i]:offsets[j]]
        starts, ends = word_spans(at, own, NOT_ALNUM)
        text = np.searchsorted(at, starts, "right") - 1
        terms = _terms(own, starts, ends)
        hit, addressed = _in(terms, lexicon).any(axis=0), _in(terms[0], you_hashes)
        # words between white space, with signs read as the letters they stand for
        plain = _PLAIN[own]
        wide, wide_ends = word_spans(at, own, SPACE)
        mixed = _any_per_word(_LETTER[own], wide, wide_ends) & _any_per_word(_SIGN[own], wide, np.maximum(wide, wide_ends - 1))
        wide_text = np.searchsorted(at, wide, "right") - 1
        hidden = np.zeros(len(wide), bool)
        hidden[mixed] = _in(_terms(plain, wide[mixed], wide_ends[mixed]), lexicon).any(axis=0)
        place = np.flatnonzero(addressed)
        near = np.zeros(len(hit), bool)
        if len(place):
            after = np.searchsorted(place, np.arange(len(hit)))
            for k in (np.minimum(after, len(place) - 1), np.maximum(after - 1, 0)):
                near |= (np.abs(place[k] - np.arange(len(hit))) <= NEAR) & (text[place[k]] == text)
        count = lambda flags, owner: np.bincount(owner[flags], minlength=n)
        words = np.maximum(np.bincount(text, minlength=n), 1)
        out[i:j, :5] = np.stack([count(hit, text) / words, count(hit, text), count(hidden, wide_text) / words,
                                 count(hit & near, text) / words, count(addressed, text) / words], axis=1)
        out[i:j, 8] = count(mixed, wide_text) / words
        out[i:j, 9] = np.log1p(np.bincount(text, minlength=n))
        lo = raw_offsets[i:j + 1] - raw_offsets[i]
        source = raw[raw_offsets[i]:raw_offsets[j]]
        for column, kind in ((5, _UPPER), (6, _PUNCTUATION), (7, _LOUD)):
            total = np.append(0, np.cumsum(kind[source], dtype=np.int64))
            out[i:j, column] = (total[lo[1:]] - total[lo[:-1]]) / np.maximum(np.diff(lo), 1)
    return out


def with_features(docs: DataFrame, lexicon: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` and a vector ``features`` of its text."""
    rows = docs.select(*keep, F.col("text").cast("string").alias("_text"))

    def run(batches):
        for batch in batches:
            features = text_features(batch.column(len(keep)), lexicon)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(features.tolist(), pa.list_(pa.float64()))],
                                             [*keep, "features"])

    schema = rows.drop("_text").withColumn("features", F.array(F.lit(0.0))).schema
    return rows.mapInArrow(run, schema).withColumn("features", array_to_vector("features"))


class ToxicityModel:
    """Lexicon, trees and calibration curve."""

    def __init__(self, lexicon: np.ndarray, trees, curve):
        self.lexicon, self.trees, self.curve = lexicon, trees, curve

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` and ``score``, the calibrated probability that the text is toxic.

        Null and empty texts have no features and get the score of such texts. The
        uncalibrated probability breaks ties within a step of the curve.
        """
        rows = with_features(docs, self.lexicon, keep)
        if self.trees is None:
            return rows.select(*keep, F.lit(0.0).alias("score"))
        raw = _raw(self.trees, rows, keep)
        return self.curve.transform(raw).select(*keep, (0.999 * F.col("calibrated") + 0.001 * F.col("raw")).alias("score"))


def _raw(trees, rows: DataFrame, keep: list[str]) -> DataFrame:
    return trees.transform(rows).select(*keep, vector_to_array("probability")[1].alias("raw"))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on the rows of (doc_id, text, toxic).

    A quarter of them, by a hash of the id, is kept from the trees and sets the calibration
    curve. If all labels are equal or missing, nothing is learned and every score is zero.
    """
    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    rows = stored(labelled.where("toxic is not null")
                  .select("doc_id", F.col("text").cast("string"), F.col("toxic").cast("double"))
                  .withColumn("curve", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
                  .repartition(tasks, "doc_id").sortWithinPartitions("doc_id"), "labelled-texts")
    if rows.where("not curve").select("toxic").distinct().count() < 2:
        return ToxicityModel(np.zeros(0, np.uint64), None, None)
    lexicon = learn_lexicon(rows.where("not curve"))
    features = stored(with_features(rows, lexicon, ["toxic", "curve"]), "labelled-features")
    trees = GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=5).fit(features.where("not curve"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(
        _raw(trees, features.where("curve"), ["toxic"]))
    return ToxicityModel(lexicon, trees, curve)
