"""Finds passages of benchmark items inside documents.

An item's normalised words are cut into windows of ten (an item with fewer
words is one window).  One Aho-Corasick automaton holds all windows, so each
text is scanned once however many items there are, and hits are mapped back to
word positions and byte offsets of the original text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.llm.text import words

HITS = ("struct<n_words:bigint,n_hit:bigint,items:array<string>,"
        "spans:array<struct<start:bigint,end:bigint>>>")
BLOCK_BYTES = 32_000_000
"""Most benchmark text that one automaton holds; larger benchmarks are scanned in several blocks."""


def windows_of(text: str | None, size: int = 10) -> set[str]:
    """The distinct windows of one item, each with a blank around every word."""
    ws = [w.decode("latin-1") for w in words(text.encode() if text else None)]
    return {f" {' '.join(ws[i:i + size])} " for i in range(max(1, len(ws) - size + 1))} if ws else set()


def _automaton(items: list[tuple[str | None, str | None]], size: int):
    import ahocorasick

    owners: dict[str, set] = {}
    for item_id, text in items:
        for window in windows_of(text, size):
            owners.setdefault(window, set()).add(item_id)
    machine = ahocorasick.Automaton()
    for window, ids in owners.items():
        machine.add_word(window, (window.count(" ") - 1, ids))
    machine.make_automaton()
    return machine if owners else None


def _word_bytes(text: bytes) -> list[tuple[int, int]]:
    """Start and end byte of each word in the original text."""
    import re

    return [m.span() for m in re.finditer(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)]


def _scan(text: bytes | None, machine) -> dict:
    import numpy as np

    ws = words(text)
    found = {"n_words": len(ws), "n_hit": 0, "items": [], "spans": []}
    if not ws or machine is None:
        return found
    line = f" {b' '.join(ws).decode('latin-1')} "
    matches = list(machine.iter(line))
    if matches:
        blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        edge = np.zeros(len(ws) + 1, np.int64)
        ids: set = set()
        for at, (length, owners) in matches:
            last = int(np.searchsorted(blanks, at))
            edge[last - length] += 1
            edge[last] -= 1
            ids |= owners
        hit = np.cumsum(edge[:-1]) > 0
        turns = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
        where = _word_bytes(text)
        found |= {"n_hit": int(hit.sum()), "items": sorted(i for i in ids if i is not None),
                  "spans": [{"start": where[a][0], "end": where[b - 1][1]} for a, b in turns.reshape(-1, 2).tolist()]}
    return found


def _scanner(items: list[tuple[str | None, str | None]], size: int):
    kept: list = []

    @F.arrow_udf(HITS)
    def scan(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(_automaton(items, size))
        rows = [_scan(t, kept[0]) for t in texts.cast(pa.binary()).to_pylist()]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                          ("spans", pa.list_(span))])
        return pa.array(rows, kind)

    return scan


def _merged(parts: list[Column]) -> Column:
    """Joins the hits of several benchmark blocks; n_hit is recounted from the united spans by the caller."""
    spans = F.array_sort(F.flatten(F.array(*[p["spans"] for p in parts])))
    return F.struct(parts[0]["n_words"].alias("n_words"), F.lit(None).cast("bigint").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten(F.array(*[p["items"] for p in parts])))).alias("items"),
                    spans.alias("spans"))


@F.arrow_udf(T.LongType())
def _covered(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """How many words of each text lie inside its spans."""
    out = []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
        ranges = [(s["start"], s["end"]) for s in found]
        out.append(sum(any(a <= w[0] < b for a, b in ranges) for w in _word_bytes(text)) if ranges else 0)
    return pa.array(out, pa.int64())


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", size: int = 10, block_bytes: int = BLOCK_BYTES) -> Column:
    """A column for ``docs`` with the benchmark passages inside each text.

    The struct has n_words, n_hit (words inside a passage), items (sorted ids,
    as text, of items with a passage here) and spans (start and end byte in the
    original text).  Null and empty texts have no words; null and empty items
    match nothing; an item without an id marks words but is not listed.

    The benchmark's size is measured first.  It is the query set: blocks of at
    most ``block_bytes`` of it are sent to the workers, each block with its own
    automaton.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = -(-total // block_bytes) or 1
    hits = []
    for block in range(n_blocks):
        part = items if n_blocks == 1 else items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block)
        hits.append(_scanner([tuple(r) for r in part.collect()], size)(F.col(text_col)))
    if n_blocks == 1:
        return hits[0]
    merged = _merged(hits)
    return merged.withField("n_hit", _covered(F.coalesce(F.col(text_col), F.lit("")), merged["spans"]))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item; columns stay as they are."""
    return docs.where(benchmark_hits(docs, benchmark)["n_hit"] == 0)
