import hashlib

import pytest
from pyspark.sql import functions as F
from visitlens.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves):
    """Root of ``leaves`` and, for each, its siblings level by level."""
    nodes, below, proofs = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        up, covers = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for i in range(len(run)):
                for leaf in below[at + i]:
                    proofs[leaf] += run[:i] + run[i + 1:]
            up.append(h(*run))
            covers.append(sum(below[at:at + 16], []))
        nodes, below = up, covers
    return nodes[0], proofs


def brute_manifest(rows):
    digests = {i: h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, text))) for i, source, text in rows}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    ids = {s: sorted(r[0] for r in rows if r[1] == s) for s in sources}
    trees = {s: brute_tree([digests[i] for i in ids[s]]) for s in sources}
    root, proofs = brute_tree([trees[s][0] for s in sources])
    return {i: (digests[i], trees[s][0], root, h(*trees[s][1][n], *proofs[k])) for k, s in enumerate(sources) for n, i in enumerate(ids[s])}


@pytest.mark.parametrize("block", [16, 4096])
def test_manifest_equals_plain_trees(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    sizes = {"big": 700, None: 17, "": 1, "é": 16, "z": 257, "one": 1} | {f"s{k:02}": 2 for k in range(30)}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7919 % 100_003, source, None if n % 50 == 0 else "" if n % 50 == 1 else f"Text é {n}"))
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id bigint, source string, text string, place int, digest int")
    digest = merkle.row_digest(*(F.col(c) for c in ("doc_id", "source", "text")))
    forged = F.when(F.col("doc_id") % 2 == 0, F.lit("0" * 64)).otherwise(digest)
    got = merkle.manifest(docs, digest, "doc_id", "source", forged).select(
        "*", merkle.siblings_digest(F.col("witness")).alias("proof"), merkle.fold(F.col("claimed"), F.col("witness")).alias("folded")).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == brute_manifest(rows) and len(got) == len(rows)
    assert all((r.folded == r.root) == (r.id % 2 != 0) for r in got)


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(5, "a", "x"), (5, "a", "x"), (None, "a", None)], "doc_id bigint, source string, text string")
    digest = merkle.row_digest(F.col("doc_id"), F.col("text"))
    got = merkle.manifest(docs, digest, "doc_id", "source").withColumn("folded", merkle.fold(F.col("leaf"), F.col("witness"))).collect()
    assert len(got) == 3 and all(r.folded == r.root == r.subroot for r in got)
    one = merkle.manifest(docs.where("doc_id is null"), digest, "doc_id", "source").first()
    assert one.leaf == one.subroot == one.root and one.witness == []
    assert merkle.manifest(docs.limit(0), digest, "doc_id", "source").count() == 0
