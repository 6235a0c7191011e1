"""The text operators against brute force, exact round trips and held-out accuracy, on small rows that the tests make up."""

from __future__ import annotations

import os
import re
import tempfile
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from runlens.llm import (chat, decontaminate, jobs, mixing, pii, quality, sharding, simhash, sketches, storage, token_codes,
                         toxicity, training)
from runlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, fingerprint string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()


def _rows() -> list[tuple]:
    """Null, empty, blank, one-word, repeated and long texts; null ids and sources; columns named like results."""
    rng = np.random.default_rng(3)
    prose = [" ".join(rng.choice(WORDS, 60)) for _ in range(30)]
    texts = [None, "", " \n", "word", "word", *prose, *prose[:5], prose[0] + " mu", "long " * 40_000, "ß" * 5000, "a\nb\n\na\nb"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None, "x", "y", "z") for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(odd, empty):
    got = simhash.near_duplicates(odd).collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in odd.collect())
    prints = {r[0]: _print(r[1]) for r in _rows()}
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" for r in got)
    ids = sorted(i for i in prints if i is not None)
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            root[a] = min(root[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert all(r.component_id == root[r.doc_id] for r in got if r.doc_id is not None)
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(root.values()), None])
    assert simhash.near_duplicates(empty).count() == 0


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE_MAX", 2)
    rng = np.random.default_rng(1)
    base = [int(x) for x in rng.integers(0, 1 << 62, 20)]
    prints = sorted({b ^ sum(1 << int(k) for k in rng.choice(62, rng.integers(0, 4), replace=False)) for b in base for _ in range(40)})
    rows = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, id long")
    for bits in (1, 2):
        roots = dict(connected_components(simhash.close_links(rows, bits)).collect())
        want = list(range(len(prints)))
        for _ in range(8):
            for i, p in enumerate(prints):
                want[i] = min(want[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= bits)
        assert [roots.get(i, i) for i in range(len(prints))] == want


def test_masks_cover_every_close_pair():
    rng = np.random.default_rng(5)
    together = rng.random((64, 64)) * 500
    masks = simhash.plan_masks(1_000_000, together + together.T, 2)
    for _ in range(2000):
        flips = sum(1 << int(b) for b in rng.choice(64, 2, replace=False))
        assert any(flips & m == 0 for m in masks)


def test_contaminated_documents_match_exact_containment(spark, odd, empty):
    rng = np.random.default_rng(9)
    item = " ".join(rng.choice(WORDS, 20))
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(
        [(100, "filler " * 9000 + item.upper().replace(" ", ", ") + " filler" * 9000), (101, item[:60])], "doc_id long, text string"))
    items = [(1, item), (2, None), (3, ""), (4, "word"), (5, _rows()[10][1]), (5, _rows()[10][1])]
    got = decontaminate.find_contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = Counter()
    for doc_id, text in docs.collect():
        for item_id, wanted in items:
            runs = decontaminate.shingles(wanted or "", 5)
            if runs and len(runs & decontaminate.shingles(text or "", 5)) >= 0.8 * len(runs):
                want[doc_id, item_id] += 1
    assert Counter((r.doc_id, r.item_id) for r in got) == want and (100, 1) in want
    clean = decontaminate.drop_contaminated(odd, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == odd.columns and clean.where("text = 'word'").count() == 0 and clean.where("text is null").count() == 1
    assert decontaminate.drop_contaminated(empty, spark.createDataFrame(items[:1], "item_id long, text string")).count() == 0


def test_short_items_are_always_found():
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(5000)]
    items = [(i, " ".join(rng.choice(words, 3 + i % 12))) for i in range(600)]
    texts = [" ".join([*rng.choice(words, 40), item, *rng.choice(words, 40)]) if i % 12 > 1 else item for i, item in items]
    found = decontaminate.ItemIndex(items, 5, 0.8).matches(pa.array(texts))
    assert {(row, item) for row, item, *_ in found} >= {(i, i) for i, _ in items}


def test_long_items_are_found_in_bounded_memory():
    import tracemalloc
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(50_000)]
    item = " ".join(rng.choice(words, 30_000))
    texts = [" ".join(rng.choice(words, 100)) for _ in range(1200)] + ["before " * 5000 + item[:-20_000] + " after" * 40_000]
    index = decontaminate.ItemIndex([(1, item), (2, texts[3]), (3, " ".join(rng.choice(words, 900)))], 5, 0.8)
    tracemalloc.start()
    found = {(row, i) for row, i, *_ in index.matches(pa.array(texts))}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(3, 2), (1200, 1)} and peak < 300 << 20


def test_texts_are_scored_and_searched_in_little_memory():
    rng = np.random.default_rng(5)
    texts = pa.array([" ".join(f"w{k}" for k in row) for row in rng.integers(0, 9000, (400, 1500))])
    net, index = quality.ByteConvNet(), decontaminate.ItemIndex([(1, texts[7].as_py()[:2000]), (2, "w1 w2 w3 w4 w5 w6")], 5, 0.8)
    list(index.matches(texts[:1]))  # fills lasting tables
    for work in (lambda: len(net.scores(texts)) == 400, lambda: [m[:2] for m in index.matches(texts)] == [(7, 1)]):
        tracemalloc.start()
        assert work()
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
        tracemalloc.stop()


def test_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = spark.range(0, 3000, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long")
    with storage.small_batches(spark):
        assert [r.n for r in sizes.collect()] == [1000] * 3
    assert spark.conf.get(name) == before
    batch = pa.RecordBatch.from_pydict({"n": range(2500)})
    assert [len(b) for b in storage.cut_batches([batch, batch[:0]])] == [1000, 1000, 500]


def test_mix_reaches_targets_and_repeats_exactly(spark, odd, empty):
    rng = np.random.default_rng(2)
    sizes = spark.createDataFrame([(i, None if i % 5 == 0 else f"s{i % 5}", int(rng.integers(0, 50))) for i in range(3000)],
                                  "doc_id long, source string, size long")
    weights = spark.createDataFrame([("s1", 3.0), ("s2", 1.0), ("s3", 0.0), (None, 9.0)], "source string, weight double")
    plan = mixing.plan_mix(sizes, weights, 1.2, 2.0)
    rows = plan.collect()
    assert {tuple(r) for r in rows} == {tuple(r) for r in mixing.plan_mix(sizes.repartition(5), weights, 1.2, 2.0).collect()}
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert len(rows) == 3000 and target["s3"] == target["s4"] == 0
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    mixed = mixing.mix_documents(odd, mixing.repeating_weights(odd, (3.0, 1.0)), 1.5, 2.0)
    assert mixed.columns == odd.columns and mixed.count() > 0
    assert mixing.mix_documents(empty, mixing.repeating_weights(empty, (1.0,))).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


def test_token_files_round_trip(spark, odd, empty, tokenizer):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer)
    more = spark.createDataFrame([(200, "It's 12 O'Clock,x. <|endoftext|> İstanbul ΣΑΣ क़́ é"), (201, "a\x1cb\x85c. D.."), (202, "A<|EndOfText|> B<|endoftext|>, <|STARTOFTEXT|>. X<|")], "doc_id long, text string")
    docs = odd.select("doc_id", "text").union(more)
    out = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_codes.write_token_files(docs, tokenizer, out, 2)
    got = token_codes.read_token_files(spark, out).orderBy("start").collect()
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    at = 0
    for r, (doc_id, text) in zip(got, want, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, at, len(ids), ids)
        at += len(ids)
    token_codes.write_token_files(empty, tokenizer, out + "-none", 2)
    assert token_codes.read_token_files(spark, out + "-none").count() == 0


def test_new_words_cost_the_same_however_many_are_known(tokenizer, monkeypatch):
    from tokenizers import Tokenizer
    plain, rng = Tokenizer.from_file(tokenizer), np.random.default_rng(5)
    # words made up for the test, some with marks, accents, digits or control strings
    more = ["", "", "", "$$$", ",", ".&&", "'", "'s!", "é", "ß?", "7", "_", "<|", "<|endoftext|>", "\x1c.", "…!"]
    texts = [" ".join("".join(chr(c) for c in rng.choice([*range(97, 123), 65, 233], 5)) + more[rng.integers(len(more))]
                      for _ in range(400)) for _ in range(200)]

    def check(encoder, texts):
        for i in range(0, len(texts), 10):
            for text, ids in zip(texts[i:i + 10], encoder.encode(texts[i:i + 10]), strict=True):
                assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids

    encoder = token_codes.TextEncoder(tokenizer)
    tables = {id(encoder.hashes): encoder.hashes}
    for i in range(0, len(texts), 10):
        check(encoder, texts[i:i + 10])
        tables[id(encoder.hashes)] = encoder.hashes
    assert len(tables) <= 3  # the memory is rebuilt when it grows by a multiple, not for each group
    assert encoder.n_words > 50_000
    check(encoder, texts[:20])
    monkeypatch.setattr(token_codes, "REMEMBERED_IDS", 20_000)
    full = token_codes.TextEncoder(tokenizer)
    check(full, texts[:40] + texts[:20])
    assert 0 < full.n_ids <= 20_000


def test_any_token_is_read_alone():
    rng = np.random.default_rng(4)
    for n in (1, 511, 512, 5000):
        ids = (rng.pareto(0.5, n) * 100).clip(0, 49_407).astype(np.uint32)
        block = token_codes.encode_ids(ids) | {"tokens": n}
        at = rng.integers(0, n, 100)
        assert (token_codes.ids_at(block, at) == ids[at]).all() and (token_codes.decode_ids(block) == ids).all()


def test_shards_hold_the_mixture(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 50)
    docs = spark.createDataFrame([(i, "hot" if i % 3 else f"s{i % 4}") for i in range(2003)], "doc_id long, source string")
    rows = sharding.shard_documents(docs, 7).collect()
    slots, mixture = defaultdict(list), Counter()
    for r in rows:
        slots[r.shard].append(r.slot)
        mixture[r.shard, r.source] += 1
    assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} == {286, 287}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(max(n) - min(n) <= 2 for s in {r.source for r in rows} for n in [[mixture[k, s] for k in range(7)]])
    placed = sharding.shard_documents(odd, 4)
    assert placed.count() == odd.count() and sharding.shard_documents(empty, 4).count() == 0
    out = tempfile.mkdtemp(prefix="shards-") + "/out"
    sharding.write_shards(placed, out)
    assert spark.read.parquet(out).count() == odd.count()


def test_small_sources_spread_over_all_shards(spark):
    docs = spark.createDataFrame([(i, "large" if i % 2 else f"site{i}") for i in range(4000)], "doc_id long, source string")
    large = Counter(r.shard for r in sharding.plan_shards(docs, 8).join(docs, "doc_id").where("source = 'large'").collect())
    assert all(150 < large[shard] < 350 for shard in range(8))


def test_sketches_recover_the_differences(spark, odd):
    rows = odd.select("doc_id", "text", F.concat("text", F.lit("\nadded words")).alias("longer"), F.lit("something else entirely").alias("other"))
    got = sketches.compare_versions(rows, "text", ["text", "longer", "other"], ["doc_id"]).collect()
    by_text = defaultdict(set)
    texts = {r[0]: r[1] or "" for r in _rows()}
    for r in got:
        by_text[texts[r.doc_id]].add(r.fingerprint)
        assert r.text_likeness == 1 and not r.text_added and not r.text_removed and r.fingerprint == r.text_fingerprint
        own = sketches.piece_digests(pa.array([texts[r.doc_id]]))[0].view(np.int64).tolist()
        new = sketches.piece_digests(pa.array(["something else entirely"]))[0].view(np.int64).tolist()
        assert sorted(r.other_removed) == sorted(set(own) - set(new)) and sorted(r.other_added) == sorted(set(new) - set(own))
    assert all(len(prints) == 1 for prints in by_text.values())
    assert all(r.longer_likeness > r.other_likeness for r in got if len(texts[r.doc_id]) > 300 and "ß" not in texts[r.doc_id])


def test_conversations_come_back_exactly(spark):
    # Made-up turns, some with control strings, odd roles, nulls and repeated places.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|a <\\\\|b <|"), (1, 2, "assistant", None),
             (1, 3, "user", "last"), (2, 0, None, None), (3, None, "a%0A\nb", "x\n"), (3, 1, "assistant", ""), (3, 1, "assistant", ""), (None, 0, "user", "q")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.expand_replies(rows).cache()
    assert examples.where("loss_start is not null").count() == sum(t[2] == "assistant" for t in turns)
    for r in chat.restore_conversations(examples).collect():
        own = [t for t in turns if t[0] == r.conv_id]
        assert [tuple(t) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert r.replies == [t[3] or "" for t in own if t[2] == "assistant"]
    assert chat.expand_replies(rows.limit(0)).count() == 0


def test_surrogates_are_consistent_and_distinct(spark, odd, empty):
    # Made-up personal data.
    texts = ["Mr. Miller met Alice Miller: a.b@mail.example.com, +1 (017) 555-7713.", "Alice Jones, 4736962573099581, 10.20.30.40",
             "a.b@mail.example.com and c.d@mail.example.com; version 4.0.1", "x" * 200_000 + "@"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pii.replace_personal_data(rows, "k").orderBy("doc_id").collect()]
    assert not any(v in t for v in ("Miller", "Alice", "Jones", "a.b@", "555-7713", "4736962573099581", "10.20.30.40") for t in got)
    surname = re.match(r"Mr\. (\w+) met (\w+) (\w+): ", got[0])
    assert surname[1] == surname[3] and surname[2] in pii.GIVEN_NAMES["latin_f"] and got[1].startswith(surname[2])
    first, second = re.findall(r"\S+@\S+\.com", got[2])
    assert first in got[0] and first != second and got[2].endswith("version 4.0.1") and got[3] == texts[3]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\.$", got[0])
    same = pii.replace_personal_data(odd, "k")
    assert Counter(map(str, same.drop("n_replaced").collect())) == Counter(map(str, odd.collect()))
    assert pii.replace_personal_data(empty, "k").count() == 0
    values = spark.range(3000).select(F.format_string("%d.0.0.%d", F.col("id") % 250, F.col("id") % 12).alias("value")).distinct()
    pairs = pii.assign_surrogates(values, "k").collect()
    assert len({r.surrogate for r in pairs}) == len(pairs) == values.count() and not {r.surrogate for r in pairs} & {r.value for r in pairs}


def test_every_mention_of_a_person_is_replaced(spark):
    # Made-up people.
    texts = ["Alice Miller called. Miller then left, and Alice wrote back to Miller's office.", "Mr. McDonald, Dr. O'Brien and O’Brien's aunt",
             "Alice Smith-Jones; later Jones", "Alice In Wonderland. In time, a miller came.", "Dr. O'brien@mail.example.com", "Ms. Alice van der Berg Lopez", "Señor del Toro, Herr von Braun, Mr. al-Rashid"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pii.replace_personal_data(rows, "k").orderBy("doc_id").collect()
    first = re.fullmatch(r"(\w+) (\w+) called\. (\w+) then left, and (\w+) wrote back to (\w+)'s office\.", got[0].text)
    assert first[1] == first[4] != "Alice" and first[2] == first[3] == first[5] != "Miller" and got[0].n_replaced == 5
    second = re.fullmatch(r"Mr\. (\w+), Dr\. (\w+) and (\w+)'s aunt", got[1].text.replace("’", "'"))
    assert second[1] not in ("McDonald", second[2]) and second[2] == second[3]
    third = re.fullmatch(r"(\w+) (\w+)-(\w+); later (\w+)", got[2].text)
    assert third[1] == first[1] and third[3] == third[4] != "Jones" and third[2] != "Smith"
    assert got[3].text == texts[3] and "brien@mail" not in got[4].text
    assert re.fullmatch(r"Ms\. \w+ van der \w+ \w+", got[5].text) and not re.search("Alice|Berg|Lopez", got[5].text)
    assert re.fullmatch(r"Señor del \w+, Herr von \w+, Mr\. al-\w+", got[6].text) and not re.search("Toro|Braun|Rashid", got[6].text)


def test_people_are_found_beyond_the_surrogate_names(spark):
    # Made-up people.
    texts = ["Maria Gonzalez and John Smith met Jean-Pierre Martin, John F. Kennedy and Фёдор Миллер.", "-".join(["Anna"] * 40_000), "O'" * 80_000,
             "Anna " * 40_000, "A.b" * 60_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pii.replace_personal_data(rows, "k").orderBy("doc_id").collect()]
    assert re.fullmatch(r"\w+ \w+ and \w+ \w+ met \w+-\w+ \w+, \w+ F\. \w+ and \w+ \w+\.", got[0])
    assert not set(re.findall(r"\w{2,}", texts[0])) & set(re.findall(r"\w{2,}", got[0])) - {"and", "met"}
    assert got[1:3] == texts[1:3] and got[4] == texts[4]


def test_short_addresses_do_not_run_out_of_surrogates(spark):
    # Made-up addresses: all there are of one letter on each side.
    letters = "abcdefghijklmnopqrstuvwxyz"
    values = {f"{a}@{b}.com" for a in letters for b in letters}
    pairs = pii.assign_surrogates(spark.createDataFrame([(v,) for v in values], "value string"), "k").collect()
    assert {r.value for r in pairs} == values and len({r.surrogate for r in pairs}) == len(pairs) == len(values)
    assert not values & {r.surrogate for r in pairs} and all(re.fullmatch(r"[a-z]+@[a-z]\.com", r.surrogate) for r in pairs)


def test_only_chosen_labelled_texts_are_learned_from(spark):
    docs = spark.createDataFrame([(i, "x" * (i * 100)) for i in range(900)] + [(5, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 3 else None) for i in range(0, 2000)], "doc_id long, toxic int")
    rows = training.labelled_texts(docs, labels, "toxic", 100).collect()
    assert len({r.doc_id for r in rows}) == len(rows) and 50 < len(rows) <= 100 and all(len(r.text) <= training.LONGEST_TEXT for r in rows)
    assert all(r.doc_id % 3 and r.toxic == r.doc_id % 2 and len(r.text) == r.doc_id * 100 for r in rows)
    every = training.labelled_texts(docs, labels, "toxic", 10_000, max_bytes=1 << 20)
    assert {r.doc_id for r in every.collect()} == {i for i in range(900) if i % 3}


def test_models_tell_held_out_documents_apart(spark, odd, empty):
    # Made-up texts: bad ones are full of signs, rude ones call names.
    rng = np.random.default_rng(8)
    rows = []
    for i in range(900):
        words = rng.choice(WORDS, rng.integers(20, 120)).tolist()
        bad, rude = i % 4 == 0, i % 5 == 0
        words = [w + "%%%" for w in words] if bad else words
        rows.append((i, " ".join([*words[:9], "you", "nincompoop", *words[9:]] if rude else words), float(not bad), float(rude)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality double, toxic double")
    train, test = labelled.where("doc_id < 600"), labelled.where("doc_id >= 600")
    model = quality.fit_quality(train)
    scored = quality.score_quality(test, model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.97
    judge = toxicity.fit_toxicity(train)
    scored = judge.score(test, ["doc_id", "toxic"]).collect()
    assert np.mean([(r.score >= 0.3) == bool(r.toxic) for r in scored]) > 0.97
    for result in (quality.score_quality(odd, model), judge.score(odd, ["doc_id"])):
        assert all(0 <= r.score <= 1 for r in result.collect()) and result.count() == odd.count()
    assert quality.score_quality(empty, model).count() == judge.score(empty, ["doc_id"]).count() == 0
    assert toxicity.fit_toxicity(train.limit(0)).score(test, ["doc_id"]).count() == 300
