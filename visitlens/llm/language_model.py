"""A word bigram language model over a whole corpus, kept in Elias-Fano tries.

Documents are packed into chunks of a few million tokens.  Each chunk sends its
distinct words and word pairs, with their training counts, to the shards that
own them; a shard builds its part of the model from what all chunks sent, looks
their words and pairs up in it and answers.  So the model grows with the corpus,
no machine holds all of it, and only distinct pairs travel.

p(word | previous) = (pairs + STRENGTH * p(word)) / (previous + STRENGTH), with
p(word) from the word counts and one share, as large as that of words seen
once, for all unseen words together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.llm.text import GOLDEN, LOWER, WordIndex, mix
from visitlens.session import new_run_dir

STRENGTH = 500.0
"""Weight of the word's own probability against the pair counts."""
CHUNK_TOKENS = 2_000_000
END = b"\n"
"""Closes every text; no word can contain it."""
SPREAD = np.uint64(16)
"""The pairs of one previous word are spread over so many shards, for words like 'the'."""


class EliasFano:
    """A sorted sequence of 64-bit integers: whole low bytes, and the high parts in unary.

    All parts are flat arrays, so they can be used from a memory map as they are.
    """

    def __init__(self, values: np.ndarray):
        n = max(1, len(values))
        top = int(values[-1]) if len(values) else 0
        self.low_bytes = min(8, -(-max(0, top // n).bit_length() // 8))
        self.low = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.low_bytes])
        high = np.zeros(len(values), np.int64) if self.low_bytes == 8 else (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        bits = np.zeros((int(high[-1]) if len(high) else 0) + len(high) + 1, bool)
        bits[high + np.arange(len(high))] = True
        self.high = np.packbits(bits)
        self._ones: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.low)

    def access(self, i: np.ndarray) -> np.ndarray:
        if self._ones is None:
            self._ones = np.flatnonzero(np.unpackbits(self.high))
        out = np.zeros((len(i), 8), np.uint8)
        out[:, : self.low_bytes] = self.low[i]
        low = out.view("<u8").reshape(-1)
        return low if self.low_bytes == 8 else low | (self._ones[i] - i).astype(np.uint64) << np.uint64(8 * self.low_bytes)

    def successor(self, x: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """For each x, the first position in [start, stop) whose value is x or more, else stop."""
        start, end = start.copy(), stop.copy()
        go = np.flatnonzero(start < end)
        while len(go):
            middle = (start[go] + end[go]) >> 1
            less = self.access(middle) < x[go]
            start[go[less]] = middle[less] + 1
            end[go[~less]] = middle[~less]
            go = go[start[go] < end[go]]
        return start


class PairTrie:
    """Two levels: previous words, and under each the words that followed it with a quantised log count."""

    def __init__(self, previous: np.ndarray, word: np.ndarray, count: np.ndarray):
        order = np.lexsort((word, previous))
        previous, word, count = previous[order], word[order], count[order]
        new = np.ones(len(order), bool)
        new[1:] = (previous[1:] != previous[:-1]) | (word[1:] != word[:-1])
        at = np.flatnonzero(new)
        total = np.add.reduceat(count, at) if len(at) else count
        contexts, first = np.unique(previous[at], return_index=True)
        self.contexts = EliasFano(contexts)
        self.pointers = EliasFano(np.append(first, len(at)).astype(np.uint64))
        rank = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(first, len(at))))
        self.words = EliasFano(rank << np.uint64(32) | word[at].astype(np.uint64))
        self.codes = quantise(total)

    def find(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Quantised log counts of pairs; 0 for pairs that never occurred."""
        out = np.zeros(len(previous), np.uint8)
        if not len(self.contexts):
            return out
        c = self.contexts.successor(previous, np.zeros(len(previous), np.int64), np.full(len(previous), len(self.contexts)))
        known = np.flatnonzero(c < len(self.contexts))
        known = known[self.contexts.access(c[known]) == previous[known]]
        c = c[known]
        key = c.astype(np.uint64) << np.uint64(32) | word[known].astype(np.uint64)
        stop = self.pointers.access(c + 1).astype(np.int64)
        at = self.words.successor(key, self.pointers.access(c).astype(np.int64), stop)
        hit = np.flatnonzero(at < stop)
        hit = hit[self.words.access(at[hit]) == key[hit]]
        out[known[hit]] = self.codes[at[hit]]
        return out


def quantise(count: np.ndarray) -> np.ndarray:
    """Counts as 8-bit steps of a tenth of a power of two, from 1 for a count of 1."""
    return np.minimum(255, 1 + np.round(10 * np.log2(np.maximum(count, 1)))).astype(np.uint8)


def counts_of(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp2((codes.astype(float) - 1) / 10), 0.0)


def _pack(a: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, compressed."""
    import zstandard

    return zstandard.compress(a.view(np.uint8).reshape(len(a), -1).T.tobytes(), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


class Chunk:
    """Tokens of some documents as numbers into the chunk's own list of word hashes."""

    def __init__(self, row: dict, shards: int):
        self.ids, self.lengths, self.train = (np.frombuffer(row[k], t) for k, t in (("ids", np.int64), ("lengths", np.int64), ("train", bool)))
        self.tokens, self.words = _unpack(row["tokens"], np.int32), np.frombuffer(row["words"], np.uint64)
        self.trained = np.repeat(self.train, self.lengths)
        end = self.tokens[-1]
        self.before = np.concatenate([[end], self.tokens[:-1]])
        code = self.before.astype(np.int64) * len(self.words) + self.tokens
        self.pairs, self.pair_of = np.unique(code, return_inverse=True)
        self.left, self.right = self.words[self.pairs // len(self.words)], self.words[self.pairs % len(self.words)]
        self.word_shard = (mix(self.words) % np.uint64(shards)).astype(np.int32)
        self.pair_shard = (mix(self.left + self.right % SPREAD * GOLDEN) % np.uint64(shards)).astype(np.int32)

    def routes(self, level: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each shard, the words (level 0) or pairs (level 1) that it owns, always in the same order."""
        shard = self.pair_shard if level else self.word_shard
        order = np.lexsort((self.left, shard)) if level else np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order])) + 1
        for part in np.split(order, cuts):
            if len(part):
                yield int(shard[part[0]]), part


CHUNK = "chunk bigint, ids binary, lengths binary, train binary, tokens binary, words binary"
MESSAGE = "level int, shard int, chunk bigint, left binary, runs binary, right binary, counts binary"
REPLY = "chunk bigint, level int, shard int, answer binary, n_words bigint, n_tokens bigint, n_single bigint"
SCORE = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number, held, index = TaskContext.get().partitionId() << 24, [], WordIndex()

    def close() -> pa.RecordBatch:
        nonlocal number, index
        ids, train, codes = zip(*held, strict=True)
        row = {"chunk": number, "ids": np.array(ids, np.int64).tobytes(), "lengths": np.array([len(c) for c in codes], np.int64).tobytes(),
               "train": np.array(train, bool).tobytes(), "tokens": _pack(np.concatenate(codes)), "words": index.hashes().tobytes()}
        number, index = number + 1, WordIndex()
        held.clear()
        return pa.RecordBatch.from_pylist([row])

    size = 0
    for batch in batches:
        for doc_id, train, text in zip(batch["doc_id"].to_pylist(), batch["train"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
            held.append((doc_id, train, index.codes([*text.translate(LOWER).split(), END])))
            size += len(held[-1][2])
            if size >= CHUNK_TOKENS:
                yield close()
                size = 0
    if held:
        yield close()


def _answer(level: int, rows: list[dict]) -> list[dict]:
    """Builds a shard of one level from all messages and answers each of them."""
    counts = [_unpack(r["counts"], np.int32).astype(np.int64) for r in rows]
    left = [np.frombuffer(r["left"], np.uint64) for r in rows]
    none = {"n_words": 0, "n_tokens": 0, "n_single": 0}
    if level == 0:
        words, place = np.unique(np.concatenate(left), return_inverse=True)
        total = np.bincount(place, np.concatenate(counts), len(words)).astype(np.int64)
        answers = np.split(total[place], np.cumsum([len(x) for x in left])[:-1])
        sums = {"n_words": int((total > 0).sum()), "n_tokens": int(total.sum()), "n_single": int((total == 1).sum())}
        return [{"chunk": r["chunk"], "level": 0, "shard": r["shard"], "answer": _pack(a)} | (none if i else sums)
                for i, (r, a) in enumerate(zip(rows, answers, strict=True))]
    left = [np.repeat(x, _unpack(r["runs"], np.int32)) for x, r in zip(left, rows, strict=True)]
    right = [np.frombuffer(r["right"], np.uint32) for r in rows]
    seen = [c > 0 for c in counts]
    trie = PairTrie(*(np.concatenate([x[s] for x, s in zip(part, seen, strict=True)]) for part in (left, right, counts)))
    return [{"chunk": r["chunk"], "level": 1, "shard": r["shard"], "answer": _pack(trie.find(a, b))} | none
            for r, a, b in zip(rows, left, right, strict=True)]


def _score(chunk: Chunk, replies: dict[tuple[int, int], bytes], vocabulary: int, tokens: int, singles: int) -> pa.Table:
    count, code = np.zeros(len(chunk.words), np.int64), np.zeros(len(chunk.pairs), np.uint8)
    for level, out, kind in ((0, count, np.int64), (1, code, np.uint8)):
        for shard, part in chunk.routes(level):
            out[part] = _unpack(replies[level, shard], kind)
    unseen = (singles + 1) / (tokens + 2)
    own = np.where(count > 0, (1 - unseen) * count / max(1, tokens), unseen)
    p = (counts_of(code)[chunk.pair_of] + STRENGTH * own[chunk.tokens]) / (count[chunk.before] + STRENGTH)
    base = np.log10((count + 0.1) / (tokens + 0.1 * (vocabulary + 1)))[chunk.tokens]
    starts = np.cumsum(chunk.lengths) - chunk.lengths
    sums = [np.add.reduceat(x, starts) for x in ((count > 0)[chunk.tokens].astype(np.int64), base, np.log10(np.minimum(p, 1.0)))]
    return pa.table([pa.array(x) for x in (chunk.ids, ~chunk.train, chunk.lengths, *sums)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", shard_tokens: int = 6_000_000) -> DataFrame:
    """Trains on the rows that are not ``held_out`` and gives every text's log10 probability.

    Words are runs without white space, with A-Z lower-cased, and an end token
    closes each text.  Returns doc_id, held_out, n_tokens, n_known (tokens whose
    word occurs in training), train_tokens, base_score (from add-0.1 smoothed
    word counts alone) and score.  A null text counts as empty, a null
    ``held_out`` as false; rows without an id are left out.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       (~F.coalesce(held_out, F.lit(False))).alias("train")).where("doc_id is not null")
    rows.mapInArrow(_chunks, CHUNK).write.parquet(f"{folder}/chunks")
    chunks = spark.read.parquet(f"{folder}/chunks")
    size = chunks.agg(F.coalesce(F.sum(F.octet_length("lengths")), F.lit(0)), F.coalesce(F.sum(F.octet_length("tokens")), F.lit(0))).first()
    shards = int(max(size) // shard_tokens) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row, shards)
                counts = (np.bincount(chunk.tokens[chunk.trained], minlength=len(chunk.words)).astype(np.int32),
                          np.bincount(chunk.pair_of[chunk.trained], minlength=len(chunk.pairs)).astype(np.int32))
                for level in (0, 1):
                    for shard, part in chunk.routes(level):
                        left = chunk.left[part] if level else chunk.words[part]
                        message = {"level": level, "shard": shard, "chunk": row["chunk"], "counts": _pack(counts[level][part])}
                        if level:
                            starts = np.flatnonzero(np.concatenate([[True], left[1:] != left[:-1]]))
                            message |= {"runs": _pack(np.diff(np.append(starts, len(left))).astype(np.int32)),
                                        "right": (chunk.right[part] >> np.uint64(32)).astype(np.uint32).tobytes()}
                            left = left[starts]
                        message = {"runs": b"", "right": b""} | message | {"left": left.tobytes()}
                        yield pa.RecordBatch.from_pylist([message]).select(["level", "shard", "chunk", "left", "runs", "right", "counts"]).cast(
                            pa.schema([("level", pa.int32()), ("shard", pa.int32()), ("chunk", pa.int64()), *((k, pa.binary()) for k in ("left", "runs", "right", "counts"))]))

    def answer(table: pa.Table) -> pa.Table:
        messages = table.to_pylist()
        return pa.Table.from_pylist(_answer(messages[0]["level"], messages), pa.schema(
            [("chunk", pa.int64()), ("level", pa.int32()), ("shard", pa.int32()), ("answer", pa.binary()),
             ("n_words", pa.int64()), ("n_tokens", pa.int64()), ("n_single", pa.int64())]))

    chunks.mapInArrow(send, MESSAGE).groupBy("level", "shard").applyInArrow(answer, REPLY).write.parquet(f"{folder}/replies")
    replies = spark.read.parquet(f"{folder}/replies")
    totals = [int(x or 0) for x in replies.agg(*(F.sum(c) for c in ("n_words", "n_tokens", "n_single"))).first()]

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        answers = {(r["level"], r["shard"]): r["answer"] for r in right.to_pylist()}
        return _score(Chunk(left.to_pylist()[0], shards), answers, *totals)

    scored = chunks.groupBy("chunk").cogroup(replies.select("chunk", "level", "shard", "answer").groupBy("chunk")).applyInArrow(finish, SCORE)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(totals[1]).cast("bigint").alias("train_tokens"), "base_score", "score")
