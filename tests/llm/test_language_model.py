import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from visitlens.llm import jobs, language_model


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def brute(rows, held):
    """Plain counts of words and pairs, with unquantised pair counts."""
    train = [tokens(t) for i, t in rows if not held(i)]
    words, pairs = Counter(w for t in train for w in t), Counter(p for t in train for p in zip(["\n", *t], t, strict=False))
    n, v, once = sum(words.values()), len(words), sum(c == 1 for c in words.values())
    unseen = (once + 1) / (n + 2)
    out = {}
    for i, t in rows:
        ts, k = tokens(t), language_model.STRENGTH
        own = [(1 - unseen) * words[w] / n if w in words else unseen for w in ts]
        out[i] = (len(ts), sum(w in words for w in ts), n, sum(math.log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ts),
                  sum(math.log10((pairs[p] + k * q) / (words[p[0]] + k)) for p, q in zip(zip(["\n", *ts], ts, strict=False), own, strict=False)))
    return out


def check(got, want):
    assert len(got) == len(want)
    for r in got:
        w = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == w[:3]
        assert math.isclose(r.base_score, w[3], rel_tol=1e-9) and math.isclose(r.score, w[4], rel_tol=2e-2, abs_tol=0.05)


def test_equals_plain_counting(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet")
    want = brute([tuple(r) for r in docs.select("doc_id", "text").collect()], lambda i: zlib.crc32(str(i).encode()) % 10 == 0)
    got = jobs.document_likelihoods(spark, f"{data_root()}/sf0.001").collect()
    check(got, want)
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    split = language_model.score_documents(docs, jobs.id_fold("doc_id", 10) == 0, shard_tokens=20_000)
    check(split.collect(), want)


def test_odd_rows(spark):
    rows = [(1, "a b\x0bA"), (2, None), (3, ""), (4, "a b a"), (5, "x\x00y é " * 30_000), (5, "a"), (None, "a")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, score int")
    got = language_model.score_documents(docs, F.col("doc_id") == 1).collect()
    assert sorted((r.doc_id, r.n_tokens) for r in got) == [(1, 4), (2, 1), (3, 1), (4, 4), (5, 2), (5, 60_001)]
    assert language_model.score_documents(docs.limit(0), F.lit(False)).count() == 0


def test_elias_fano_finds_successors():
    values = np.unique(np.random.default_rng(3).integers(0, 2**63, 3000, dtype=np.uint64))
    ef = language_model.EliasFano(values)
    assert (ef.access(np.arange(len(values))) == values).all()
    x = np.concatenate([values[::7], values[::5] + np.uint64(1), np.array([0, 2**64 - 1], np.uint64)])
    got = ef.successor(x, np.zeros(len(x), np.int64), np.full(len(x), len(values)))
    assert (got == np.searchsorted(values, x)).all()
