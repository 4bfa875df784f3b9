import itertools
import math
import os
from collections import Counter

import numpy as np

from visitlens.llm import sampled_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pieces():
    with open(FILE, "rb") as f:
        return sampled_pieces.Pieces(f.read())


def all_paths(lattice):
    """Every path through a lattice of one word, with its probability."""
    out, todo = {}, [(0, (), 1.0)]
    while todo:
        at, path, p = todo.pop()
        if at == lattice.end[0]:
            out[path] = p
            continue
        todo += [(int(lattice.to[e]), (*path, e), p * lattice.chance[e]) for e in range(lattice.first[at], lattice.first[at + 1])]
    return out


def test_samples_follow_the_path_probabilities_without_replacement():
    known = pieces()
    lattice = sampled_pieces.Lattice(["▁them"], known)
    paths = all_paths(lattice)
    assert math.isclose(sum(paths.values()), 1)
    ids = {tuple(sampled_pieces._ids(lattice, known, np.array(p)).tolist()): q for p, q in paths.items()}
    n, first, both = 6000, Counter(), Counter()
    for drawn in sampled_pieces.sample_batch([(i, "them") for i in range(n)], known, 2):
        a, b = (tuple(s["ids"].tolist()) for s in drawn)
        assert a != b
        first[a] += 1
        both[a] += 1
        both[b] += 1
    for path, p in ids.items():
        assert abs(first[path] / n - p) < 0.03
        joint = p + sum(q * p / (1 - q) for other, q in ids.items() if other != path)
        assert abs(both[path] / n - joint) < 0.03
    few = sampled_pieces.sample_batch([(1, "them")], known, len(ids) + 5)[0]
    assert {tuple(s["ids"].tolist()) for s in few} == set(ids) and all(s["log_inclusion"] == 0 for s in few)
    assert all(math.isclose(s["log_prob"], math.log(ids[tuple(s["ids"].tolist())]), rel_tol=1e-9) for s in few)


def test_every_sample_decodes_to_its_text(spark):
    """Texts made up for the test."""
    texts = ["Hello  world\n and\ttabs ", None, "", " ", "▁ literal▁mark", "héllo ﬁ ① 😀", "x" * 30_000, "the cat sat " * 9000, "a", "a"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id bigint, text string, samples int")
    known = pieces()
    rows = sampled_pieces.sample_segmentations(docs, FILE, k=3).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        want = (texts[r.doc_id] or "") if r.doc_id is not None else "no id"
        assert all((known.decode(s.ids) if s.ids else "") == want and s.log_inclusion <= 0 for s in r.samples)
        assert all(a.ids != b.ids for a, b in itertools.combinations(r.samples, 2))
    again = {r.doc_id: r.samples for r in sampled_pieces.sample_segmentations(docs.repartition(5), FILE, k=3).collect()}
    assert again == {r.doc_id: r.samples for r in rows}
    assert sampled_pieces.sample_segmentations(docs.limit(0), FILE).count() == 0
