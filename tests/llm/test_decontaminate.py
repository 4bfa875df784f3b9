import re

import pytest
from tests.conftest import data_root
from visitlens.llm import decontaminate, jobs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(text, items, size=10):
    """Marks words by comparing every window at every place."""
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for item, body in items:
        ws = WORD.findall(lower(body))
        for window in ([ws[i:i + size] for i in range(max(1, len(ws) - size + 1))] if ws else []):
            for at in range(len(words) - len(window) + 1):
                if words[at] == window[0] and words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_marks_the_same_words_as_comparing_every_window(spark, block_bytes):
    """Texts and items are made up for the test."""
    items = [(1, " ".join(f"w{i}" for i in range(14))), (20, "Ab, cd"), (3, None), (4, "?!"), (5, "a a"), (6, "é É")]
    texts = ["x " + " ".join(f"W{i}" for i in range(2, 14)) + ". Y", "ab-CD ab cd abcd", None, "", "a a a b a a", "É é É, é É",
             " ".join(f"w{i}" for i in range(9)), "w1 " * 3000 + "ab cd", "-- ab cd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "hits int, text string")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    column = decontaminate.benchmark_hits(docs, bench, block_bytes=block_bytes)
    for number, h in docs.select("hits", column.alias("h")).collect():
        assert (h.n_words, h.n_hit, h["items"]) == brute(texts[number], items), texts[number]
        cut = b" ".join((texts[number] or "").encode()[s.start:s.end] for s in h.spans).decode()
        assert len(WORD.findall(lower(cut))) == h.n_hit
    assert decontaminate.drop_contaminated(docs, bench).count() == sum(not brute(t, items)[1] for t in texts)
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(texts)


def test_sample_documents(spark):
    folder = f"{data_root()}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = jobs.benchmark_contamination(spark, folder).collect()
    assert len(rows) == len(texts)
    assert all((r.n_words, r.n_hit, r.n_items) == (*(b := brute(texts[r.doc_id], items))[:2], len(b[2])) for r in rows)
