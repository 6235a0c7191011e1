"""Ranked search and phrases against plain Python, and main text on written-out and held-out pages."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from runlens.llm import collocations, lexical_search, main_text
from runlens.llm.page_layouts import Layouts

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VOCABULARY = "the of Éa b2 ÀB ccc 日本 and to Alpha beta gamma delta eps zeta eta".split()


def _texts(n: int) -> list[str | None]:
    rng = np.random.default_rng(11)
    odd = [None, "", " ., ", "the", "the the\nthe", "x" * 2_100_000, "Alpha beta " * 150_000, "ÀB.ÀB,ÀB\tÀB ÀB"]
    share = 1 / np.arange(1, len(VOCABULARY) + 1)
    made = [re.sub(r" (\w)\1", r", \1", " ".join(rng.choice(VOCABULARY, rng.integers(1, 60), p=share / share.sum()))) for _ in range(n)]
    return [*odd, *made, *made[:20]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "de", None][i % 3], 1, "clash") for i, t in enumerate(_texts(700))]
    rows += [rows[20], (None, "no id beta", "en", 1, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, score string").repartition(5).cache()


def test_search_ranks_as_plain_scoring_does(spark, docs):
    items = [(1, "Beta beta, ETA the"), (2, None), (3, "unknown"), (4, "日本 ÀB éa Éa"), (5, " ".join(VOCABULARY * 30)), (4, "")]
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in lexical_search.search(
        docs, spark.createDataFrame(items, "item_id long, text string"), top=15).collect()}
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(LOWER)))
    held = [(r.doc_id, terms(r.text)) for r in docs.collect() if r.doc_id is not None]
    held = [(i, c) for i, c in held if c]
    n, length, df = len(held), sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    want = {}
    for item, text in items[:-1]:
        scores = []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * n // length
            scores.append((-sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t, k in terms(text).items() if c[t]), i))
        want |= {(item, rank + 1): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:15]) if s < 0}
    assert got == want and len({item for item, _ in want}) == 3
    none = spark.createDataFrame([], docs.schema)
    assert lexical_search.search(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert lexical_search.search(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_most_documents_are_excluded_by_their_bounds():
    import pyarrow as pa
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 4000, 80)) for _ in range(4000)]
    queries = lexical_search.QuerySet([(1, texts[5]), (2, texts[77])])
    queries.documents, queries.length, queries.weight = 4000, 320_000, np.full(len(queries.terms), 4000)
    searcher = lexical_search.Searcher(queries, 10)
    for low in range(0, 4000, 1000):
        searcher.add(np.arange(low, low + 1000), pa.array(texts[low:low + 1000]))
    assert searcher.scored < 0.3 * 8000 and {5, 77} <= set(searcher.best[:, 2].tolist())


@pytest.mark.parametrize("filter_bits", [1 << 26, 1 << 6])  # the small filter lets much through
def test_collocations_equal_counting_every_phrase(spark, docs, monkeypatch, filter_bits):
    monkeypatch.setattr(collocations, "FILTER_BITS", filter_bits)
    got = [tuple(r) for r in collocations.collocations(docs, least=20, top=60).collect()]
    counts: dict[str, Counter] = {}
    for r in docs.collect():
        own = counts.setdefault(r.lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (r.text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    want = []
    for lang, own in counts.items():
        n = sum(a for p, a in own.items() if len(p) == 1)
        often = {p: a for p, a in own.items() if a >= 20}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        rows = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:60])]
    assert sorted(got) == sorted(want) and len(want) > 60
    assert collocations.collocations(spark.createDataFrame([], docs.schema)).count() == 0


def test_windows_take_little_memory_beside_the_texts():
    import tracemalloc
    import pyarrow as pa
    rng = np.random.default_rng(3)
    text = " ".join(f"W{k}" for k in rng.integers(0, 4000, 200_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 40, "text": [text] * 40})
    words = sum(len(lang) for *_, lang in collocations._Words(batch.slice(0, 1)).windows())  # also fills lasting tables
    tracemalloc.start()
    assert sum(len(lang) for *_, lang in collocations._Words(batch).windows()) == 40 * words == 8_000_000
    assert tracemalloc.get_traced_memory()[1] < batch.nbytes
    tracemalloc.stop()


def test_a_task_passes_on_each_window_once(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    texts = spark.range(0, 300, 1, 6).selectExpr("'en' AS lang", "'One  two\tthree. Four' AS text")
    spark.conf.set(name, 10)
    try:
        got = sorted(tuple(r) for r in collocations.longest_windows(texts.coalesce(1), []).collect())
    finally:
        spark.conf.set(name, before)
    assert got == [("en", "four", 300), ("en", "one two three", 300), ("en", "three", 300), ("en", "two three", 300)]
    collocations.phrase_counts(texts, 100)
    assert spark.conf.get(name) == before


def _page(text: str) -> str:
    return ("<html><head><title>t</title><script>if (a<b) '</p>'</script><style>p{}</style></head><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
            f"<div class='cookie-notice'>We use cookies.</div><div id=main-content>{text}</div><aside class=sidebar><p>Read more of this here.</p></aside>"
            "<div class='comments'><h3>2 comments</h3><p>I liked it a lot, thank you.</p></div><footer>&copy; us</footer></body></html>")


def test_main_text_of_written_and_held_out_pages(spark):
    # made-up pages
    said = "The river rose by two metres in one night, and the old bridge did not hold. "
    cases = {
        1: (f"<h1>The&nbsp;bridge</h1><p>{said * 3}<p>{said}\n\n <b>So&#33;</b> 3 &lt; 4<!-- <p>no</p> --><p><i>{said}", ["The bridge", said * 3, said + "So! 3 < 4", said]),
        2: (f"<p title='a>b'>{said * 2}</p></b></section><ul><li>{said}<li>{said}</ul>", [said * 2, said, said]),
    }
    rows = [(i, "u", _page(body), "x") for i, (body, _) in cases.items()] + [(3, None, None, "x"), (4, "u", "", "x"), (None, "u", "<p <<p>&&#;<!--", "x")]
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(900)]
    sample = ["".join(f"<p>{' '.join(rng.choice(words, 60))}.</p>" for _ in range(6)) for _ in range(150)]
    trees = main_text.fit_main_text(spark.createDataFrame([(100 + i, _page(s)) for i, s in enumerate(sample)], "page_id long, html string"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, trees).collect()}
    assert got[3] == got[4] == "" and len(got) == 5
    for i, (_, blocks) in cases.items():
        assert got[i] == "\n\n".join(" ".join(b.split()) for b in blocks)
    made, nodes = Layouts([" ".join(rng.choice(words, 80)) for _ in range(50)], 987_654_321), main_text.Nodes()
    for _ in range(200):
        nodes.read(made.page())
    right = []
    for text, first, last in zip(main_text.choose(nodes, trees.log_odds(nodes.features())), nodes.pages[:-1], nodes.pages[1:]):
        want = Counter(" ".join(t for t, m in zip(nodes.texts[first:last], nodes.main[first:last]) if m).split())
        found = Counter(text.split())
        right.append(2 * (want & found).total() / max(1, want.total() + found.total()))
    assert np.mean(right) > 0.93
    none = pages.limit(0)
    assert main_text.fit_main_text(none) is None and main_text.extract_main_text(none, None).count() == 0


def test_deep_and_unclosed_pages_are_read():
    nodes = main_text.Nodes()
    for page in ("<div>" * 20_000 + "deep", "<a b='" * 20_000, "<" * 100_000, "<head><p>in body", "<p>a</p" * 3000):
        nodes.read(page)
    nodes.features()
    assert "deep" in nodes.texts and "in body" in nodes.texts


def test_a_page_is_judged_the_same_whatever_its_size_and_company():
    style = f" style='{'x' * 300}'"
    assert main_text._name_votes("div", " class=story" + style) == main_text._name_votes("div", " class=story") == (1, 0)
    assert main_text._name_votes("div", " class=sidebar" + style) == main_text._name_votes("div", " class=sidebar") == (0, 1)
    # made-up pages
    pages = [_page(f"<div class=story{style}><p>One, two.</div>"), "<div class=story>" * 150 + "deep", _page("<p>Three."), ""]
    together, apart = main_text.Nodes(), []
    for page in pages:
        together.read(page)
        apart.append(main_text.Nodes())
        apart[-1].read(page)
    np.testing.assert_array_equal(together.features(), np.concatenate([nodes.features() for nodes in apart]))
