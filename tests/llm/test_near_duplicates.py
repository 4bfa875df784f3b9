import random

import numpy as np
from tests.conftest import data_root
from visitlens.llm import links, near_dedup, paragraph_dedup
from visitlens.llm.text import WordIndex, shingles, words


def shingle_set(text):
    ws = words((text or "").encode())
    return {tuple(ws[i:i + 5]) for i in range(max(1, len(ws) - 4))} if ws else set()


def brute_classes(texts):
    """Smallest id reachable over all pairs with a similarity of 0.8 or more."""
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids, sets = sorted(texts), {i: shingle_set(t) for i, t in texts.items()}
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if len(sets[i] & sets[j]) >= 0.8 * max(1, len(sets[i] | sets[j])):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


def edited(rng, base, n):
    ws = base.split()
    for _ in range(n):
        ws[rng.randrange(len(ws))] = f"new{rng.randrange(10**6)}"
    return " ".join(ws)


def made_up_texts(seed=5):
    rng = random.Random(seed)
    texts = {}
    for _ in range(12):
        base = " ".join(f"w{rng.randrange(4000)}" for _ in range(rng.randrange(120, 300)))
        for n in range(rng.randrange(1, 7)):
            texts[len(texts)] = base = edited(rng, base, n)
    return texts


def test_classes_equal_comparing_all_pairs(spark):
    texts = made_up_texts()
    n = len(texts)
    texts |= {n: texts[0], n + 1: None, n + 2: "", n + 3: "?!", n + 4: "two words", n + 5: "Two, words!", n + 6: "la " * 40_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, texts[0], "x")], "doc_id bigint, text string, bands string")
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(texts) + 1
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == brute_classes(texts)
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(brute_classes(texts).values())) + 1
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_registers_agree_as_often_as_the_bags_are_similar():
    index = WordIndex()
    a = shingles([b"%d" % i for i in range(400)], index)
    b = shingles([b"%d" % i for i in range(60, 460)], index)
    s = near_dedup.signatures([a, b, np.concatenate([a, a])], 2048)
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs((s[0] == s[1]).mean() - true) < 0.05
    assert (s[0] == s[2]).mean() > 0.95  # doubling every weight changes nothing


def test_components_follow_long_chains(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    assert {r.id: r.root for r in links.components(chain).collect()} == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_repeated_paragraphs(spark):
    rng = random.Random(2)
    lines = [" ".join(f"p{rng.randrange(5000)}" for _ in range(60)) for _ in range(8)]
    near = edited(rng, lines[0], 1)
    texts = ["\n".join([lines[0], lines[1], "short line"]), "\n".join([lines[2], near]), f"{lines[3]}\nshort line", None, "", lines[4],
             f"{lines[4]}\n{lines[4].upper()}"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, body int")
    got = {(r.doc_id, r.paragraph, r.copies, r.kept) for r in paragraph_dedup.repeated_paragraphs(docs).collect()}
    assert got == {(0, 0, 2, True), (1, 1, 2, False), (5, 0, 3, True), (6, 0, 3, False), (6, 1, 3, False)}
    assert paragraph_dedup.repeated_paragraphs(docs.limit(0)).count() == 0
    bands, rows = paragraph_dedup.tune_bands()
    assert 1 - (1 - 0.8**rows) ** bands > 0.999 and bands * rows <= 64


def test_passages_repeat_inside_longer_lines_and_across_line_breaks(spark):
    rng = random.Random(8)

    def some(n):
        return [f"p{rng.randrange(10**6)}" for _ in range(n)]

    shared = some(50)
    wrapped = "\n".join(" ".join(shared[i:i + 9]) for i in range(0, 50, 9))
    texts = [" ".join(some(300) + shared + some(200)), " ".join(some(90) + shared + some(400)), f"{' '.join(some(70))}\n{wrapped}", " ".join(some(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = paragraph_dedup.repeated_paragraphs(docs).collect()
    assert {r.doc_id for r in got} == {0, 1, 2} and all(r.copies == 3 and r.kept == (r.doc_id == 0) for r in got)
    for doc_id, start in enumerate((300, 90, 70)):
        assert all(start <= r.first_word and r.first_word + r.n_words <= start + 50 for r in got if r.doc_id == doc_id)


def test_picked_runs_leave_no_gap():
    rng = np.random.default_rng(3)
    for hashes in (rng.integers(0, 2**63, 5000), np.zeros(5000, np.int64), np.tile(rng.integers(0, 2**63, 7), 700)):
        at = paragraph_dedup.picked_runs(hashes.astype(np.uint64), 20)
        assert at[0] < 20 and len(at) < 700 and np.diff(at).max() <= 27


def test_sample_documents_lose_no_class(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    want = brute_classes(dict(docs.select("doc_id", "text").collect()))
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == want


def test_copies_that_repeat_a_phrase_more_often_are_found(spark):
    texts = []
    for k in range(5):
        base = " ".join(f"w{k}x{i}" for i in range(300))
        texts += [f"{base} {'la ' * 6}", f"{base} {'la ' * 3000}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {i: i - i % 2 for i in range(10)}


def test_pairs_among_texts_of_one_template_are_found(spark):
    """Made-up letters on one template: 0.75 similar to each other, but 0.83 within a pair."""
    rng = random.Random(11)
    template = [f"t{i}" for i in range(600)]
    texts = []
    for _ in range(150):
        own = [f"o{rng.randrange(10**9)}" for _ in range(96)]
        texts += [" ".join(template + own), " ".join(template + own[:32] + [f"o{rng.randrange(10**9)}" for _ in range(64)])]
    want = brute_classes(dict(enumerate(texts)))
    assert len(set(want.values())) == 150
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == want


def test_variants_of_one_text_are_not_all_compared(spark, monkeypatch):
    """Made-up variants that share their few changes with many others, but are too different to be duplicates."""
    rng = random.Random(4)
    base = [f"t{i}" for i in range(300)]
    texts = []
    for _ in range(150):
        ws = base.copy()
        for at in rng.sample(range(0, 300, 6), 14):
            ws[at] = f"new{rng.randrange(3)}"
        texts += [" ".join(ws), " ".join([*ws[:-1], "end"])]
    rows = [(1, i, i, t) for i, t in enumerate(texts)]
    members = spark.createDataFrame(rows, "bucket bigint, id bigint, root bigint, text string")
    compared, whole = [], links.similar_pairs

    def counted(pairs, *others):
        compared.append(pairs.count())
        return whole(pairs, *others)

    monkeypatch.setattr(links, "similar_pairs", counted)
    got = {tuple(r) for r in links.rare_shingle_links(members, 0.8, lambda a, b: links.shingle_jaccard(a, b) >= 0.8).collect()}
    sets = [shingle_set(t) for t in texts]
    want = {(i, j) for i in range(300) for j in range(i + 1, 300) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert got == want and len(want) >= 150
    assert sum(compared) < 2 * len(want)


def test_rows_standing_elsewhere(spark):
    rows = [(k, i) for k in range(400) for i in range(1 + (k % 5 == 0))] + [(7000, i) for i in range(3000)] + [(8000, 1)] * 9
    got = {tuple(r) for r in links.standing_elsewhere(spark.createDataFrame(rows, "key bigint, id bigint").repartition(7)).collect()}
    want = {(k, i) for k, i in rows if k == 7000 or k < 400 and k % 5 == 0}
    assert want <= got <= set(rows) and len(got - want) <= 16
