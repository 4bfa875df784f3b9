import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from visitlens.llm import token_shards

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_wavelet_matrix_answers_like_a_plain_array():
    ids = np.random.default_rng(1).integers(0, 700, 5000)
    m = token_shards.WaveletMatrix.build(ids)
    assert (m.ids() == ids).all()
    assert [m.access(i) for i in range(0, 5000, 97)] == ids[::97].tolist()
    assert m.count(ids[5]) == (ids == ids[5]).sum() and m.count(ids[5], 1000) == (ids[:1000] == ids[5]).sum()
    where = np.flatnonzero(ids == ids[9])
    assert [m.locate(ids[9], k) for k in range(len(where))] == where.tolist() and m.locate(ids[9], len(where)) == -1
    assert m.count(100_000) == 0 and token_shards.WaveletMatrix.build(ids[:0]).ids().tolist() == []


def test_files_hold_the_tokenizers_own_ids(spark):
    """Ids of odd texts, made up for the test, equal those of encoding each text whole."""
    texts = ["It's  the\tend\n", None, "", " é é ́x ΑΣ Σ", "a<|startoftext|>b <|endoftext|>", "1234 don't\x1cstop　now",
             "x" * 30_000, "the end " * 5000, "So. it, it.. a., B.b e\u0301. é, it's. <|ENDOFTEXT|> ok", "ABC, ß. İ", "It's  the\tend\n"]
    rows = [(i * 3 - 4, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, path string").repartition(3)
    files = token_shards.write_token_shards(docs, FILE, shard_bytes_target=20_000)
    got = [tuple(r) for r in token_shards.read_token_shards(files).orderBy("start").collect()]
    plain, at, want = Tokenizer.from_file(FILE), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert got == want


def test_an_empty_table_gives_no_files(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert token_shards.read_token_shards(token_shards.write_token_shards(docs, FILE)).count() == 0
