"""Near-duplicate groups by SimHash, searched with the generalised pigeonhole principle.

A document's fingerprint has a bit set where more than half of its word shingles'
hashes have it set. Two fingerprints within ``max_bits`` differing bits are linked.

The search splits the 64 bits into parts and gives each part a budget of bits that
it may differ in. If the budgets (each plus one) add up to ``max_bits + 1``, every
close pair stays within budget in at least one part. Bits that tend to be set
together share a part, and the budgets are unequal: a dynamic programme picks the
parts and budgets with the fewest expected candidates, from bit counts over all
fingerprints. Each fingerprint then probes one key per way to stay in budget, and
only fingerprints that share a key are compared.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.components import connected_components
from runlens.llm.storage import small_batches, stored

BITS = 64
# Keys shared by more fingerprints than this are resolved through midpoints, not by comparing pairs.
PAIRWISE_MAX = 64


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a long) of every row.

    Letters A-Z are lower-cased and words are runs without ASCII white space. A
    text with fewer words than a shingle counts as one shingle; an empty or null
    text has fingerprint zero. Other columns are not read.
    """
    def run(batches):
        for batch in batches:
            texts = batch.column(1)
            prints = np.zeros(len(texts), np.uint64)
            pending, rows, size = [], [], 0
            for i, text in enumerate(texts):
                hashes = _shingle_xxh64((text.as_py() or "").encode(), shingle_words)
                if len(hashes):
                    pending.append(hashes)
                    rows.append(i)
                    size += len(hashes)
                if size > 100_000:
                    prints[rows] = _majority_bits(pending)
                    pending, rows, size = [], [], 0
            if rows:
                prints[rows] = _majority_bits(pending)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def _shingle_xxh64(text: bytes, k: int) -> np.ndarray:
    words = text.lower().split()
    if len(words) > k:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    else:
        shingles = [b" ".join(words)] if words else []
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)


def _majority_bits(groups: list[np.ndarray]) -> np.ndarray:
    """For each group of hashes, the bits set in more than half of them."""
    sizes = np.array([len(g) for g in groups])
    bits = np.unpackbits(np.concatenate(groups).view(np.uint8), bitorder="little").reshape(-1, BITS)
    ones = np.add.reduceat(bits, np.cumsum(sizes) - sizes, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > sizes[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def _bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have both bit i and bit j set, over all of them."""
    def run(batches):
        total = np.zeros((BITS, BITS))
        rows = 0
        for batch in batches:
            values = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False))
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            total += bits.T @ bits
            rows += len(values)
        pair = np.append(np.arange(BITS * BITS), -1)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(np.append(total.ravel(), rows).astype(np.int64))],
                                         ["pair", "n"])

    sums = dict(prints.select("fingerprint").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect())
    return sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(BITS * BITS)], float).reshape(BITS, BITS)


def plan_masks(rows: int, together: np.ndarray, max_bits: int) -> list[int]:
    """Masks such that any two fingerprints within ``max_bits`` agree under at least one of them.

    ``together[i, j]`` counts fingerprints with bits i and j both set. The choice
    of masks changes how many candidates are compared, never which links are found.
    """
    share = together / max(rows, 1)
    p = np.diag(share)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p))) + 1e-9
    related = np.abs(share - np.outer(p, p)) / spread
    np.fill_diagonal(related, 0)
    best = (np.inf, [])
    for parts in range(1, max_bits + 3):
        groups = _group_bits(related, parts)
        costs = [[0.0] + [_probe_cost(rows, p[g], radius) for radius in range(max_bits + 1)] for g in groups]
        # table[b]: cheapest way for the parts so far to use up b of the budget, and the budgets it gives
        table = {0: (0.0, ())}
        for cost in costs:
            step: dict = {}
            for used, (total, given) in table.items():
                for more in range(max_bits + 2 - used):
                    option = (total + cost[more], (*given, more))
                    step[used + more] = min(step.get(used + more, (np.inf, ())), option)
            table = step
        total, given = table[max_bits + 1]
        if total < best[0]:
            best = (total, [(g, n - 1) for g, n in zip(groups, given) if n])
    return [sum(1 << int(b) for b in group if b not in free)
            for group, radius in best[1] for free in combinations(group, radius)]


def _group_bits(related: np.ndarray, parts: int) -> list[list[int]]:
    """Bits in groups of near-equal size; each group grows by the bit most correlated with it."""
    left, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: (related[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (related[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _probe_cost(rows: int, p: np.ndarray, radius: int) -> float:
    """Keys written plus pairs expected to agree on the part but for ``radius`` bits."""
    chance = np.zeros(radius + 1)
    chance[0] = 1.0
    for differ in 2 * p * (1 - p):
        chance[1:] = chance[1:] * (1 - differ) + chance[:-1] * differ
        chance[0] *= 1 - differ
    return 10.0 * rows * comb(len(p), radius) + rows * rows / 2 * chance.sum()


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b) ids of distinct fingerprints that differ in at most ``max_bits`` bits, each connected set kept connected.

    ``prints`` has one row (fingerprint, id) per distinct fingerprint. A key shared
    by many fingerprints is not searched pair by pair: its fingerprints are listed
    under the values one flip away, where close ones meet.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    rows, together = _bit_counts(prints)
    masks = [_signed(m) for m in plan_masks(rows, together, max_bits)]
    probes = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(masks)])
    keys = prints.select("fingerprint", "id", F.explode(probes).alias("probe")).select("fingerprint", "id", "probe.*")
    sizes = stored(keys.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1"), "probe-sizes")
    shared = stored(keys.join(sizes, ["mask", "key"]), "probes")
    few = shared.where(F.col("size") <= PAIRWISE_MAX)
    a, b = few.alias("a"), few.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    pairs = (a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.key") == F.col("b.key"))
                    & (F.col("a.id") < F.col("b.id")) & near)
             .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")))
    return pairs.unionByName(_links_by_midpoint(shared.where(F.col("size") > PAIRWISE_MAX), max_bits))


def _links_by_midpoint(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded keys, in time linear in their number.

    Two fingerprints two bits apart both lie one flip from a value between them.
    At most 65 distinct fingerprints meet at such a value, all within two bits.
    With one bit allowed, one of the two is itself the value where they meet.
    """
    own = crowded.select("fingerprint", "id").distinct()
    flips = F.array(*[F.lit(_signed(m)) for m in [0, *(1 << b for b in range(BITS))]][:1 if max_bits == 0 else None])
    meet = own.select("fingerprint", "id", F.explode(flips).alias("flip")).select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"), "id", "fingerprint")
    if max_bits == 1:  # one of the two is itself the value where they meet
        centre = own.select(F.col("fingerprint").alias("middle"), F.col("id").alias("a"))
        return meet.join(centre, "middle").where("a != id").select("a", F.col("id").alias("b"))
    groups = meet.groupBy("middle").agg(F.min("id").alias("a"), F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    return groups.select("a", F.explode("ids").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint as 16 hex digits, component_id) of every row.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits. Rows with equal fingerprints, empty texts
    included, are one group. A row without a doc_id gets its own fingerprint's
    group; ids repeated in the input are repeated in the result.
    """
    with small_batches(docs.sparkSession):
        prints = stored(fingerprint_documents(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    roots = connected_components(close_links(distinct.where("id is not null"), max_bits))
    groups = stored(distinct.join(roots, F.col("id") == F.col("node"), "left")
                    .select("fingerprint", F.coalesce("root", "id").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id stay. Of rows that repeat one doc_id, one stays.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    drop = stored(found.groupBy("doc_id").agg(F.min("component_id").alias("kept"), F.count("*").alias("rows"))
                  .where("doc_id != kept or (doc_id is not null and rows > 1)"), "duplicates")
    repeated = drop.where("doc_id = kept").select("doc_id")
    rest = docs.join(drop.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))
