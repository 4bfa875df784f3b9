"""Distinct random segmentations of texts into SentencePiece pieces, and back.

A text's segmentations form a lattice.  Its paths have the probability of their
pieces, and a perturbed best-first (A*) search lists them: every open part of
the lattice carries the largest Gumbel-perturbed log probability inside it, the
best part is taken up, its path completed at random, and what is left of the
part is split where it leaves that path.  The k paths found are a sample
without replacement, and the next value in the queue gives the probability with
which each was included.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.text import GOLDEN, mix

SPACE = "▁"
SAMPLES = "doc_id bigint, samples array<struct<ids:array<int>,log_prob:double,log_inclusion:double>>"
BATCH_CHARS = 1_500_000


class HashIndex:
    """Finds evenly spread 64-bit keys through their leading bits."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 3
        self.keys, self.shift = np.append(keys, np.uint64(2**64 - 1)), np.uint64(64 - bits)
        lead = keys >> self.shift
        self.first = np.searchsorted(lead, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)
        self.most = int(np.bincount(lead.astype(np.int64)).max())

    def find(self, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key would stand, and whether it is there; ``keys`` were given in order."""
        at = self.first[sought >> self.shift]
        for _ in range(self.most - 1):
            at += self.keys[at] < sought
        return at, self.keys[at] == sought


class Pieces:
    """A SentencePiece vocabulary with probabilities that fall with the rank of a piece (Zipf's law).

    Merge-based models store ranks, not probabilities; ``flatness`` shifts the ranks.
    """

    def __init__(self, model: bytes, flatness: float = 10.0):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        usable = [i for i, t in enumerate(self.texts) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)) and SPACE not in t[1:]]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(len(self.texts)) if sp.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        weight = 1 / (np.arange(len(usable)) + flatness)
        self.faint = float(np.log(weight[-1] / weight.sum()))
        score = np.log(weight / weight.sum())
        self.heads: list[tuple[HashIndex, np.ndarray, np.ndarray]] = []
        for n in range(1, max(len(self.texts[i]) for i in usable) + 1):
            heads = dict.fromkeys((self.texts[i][:n] for i in usable if len(self.texts[i]) >= n), -1)
            heads.update((self.texts[i], k) for k, i in enumerate(usable) if len(self.texts[i]) == n)
            at = np.fromiter(heads.values(), np.int64, len(heads))
            keys = self.keys(np.frombuffer("".join(heads).encode("utf-32-le"), np.uint32).astype(np.uint64), n)[::n]
            order = np.argsort(keys)
            self.heads.append((HashIndex(keys[order]), np.where(at < 0, -1, np.array(usable, np.int64)[at]).astype(np.int32)[order], score[at][order]))

    @staticmethod
    def keys(chars: np.ndarray, n: int) -> np.ndarray:
        """A hash of the n characters from each position on."""
        h = chars[: len(chars) - n + 1].copy()
        for k in range(1, n):
            h = h * GOLDEN + chars[k : len(chars) - n + 1 + k]
        return mix(h)

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of pieces."""
        out = bytearray()
        for i in ids:
            out += bytes([self.byte_of[i]]) if i in self.byte_of else self.texts[i].replace(SPACE, " ").encode()
        return out.decode()[1:]


class Lattice:
    """All pieces at all positions of distinct words, with the chance of each piece among those that start there."""

    def __init__(self, words: list[str], pieces: Pieces):
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        self.end = np.cumsum([len(w) for w in words])
        self.start = self.end - [len(w) for w in words]
        room = np.repeat(self.end, self.end - self.start) - np.arange(len(chars))
        inner = chars == ord(SPACE)  # a real blank only stands at the start of a word
        inner[self.start] = False
        found, alive = [], np.flatnonzero(~inner)
        rolled = np.zeros(len(alive), np.uint64)
        for n, (keys, ids, scores) in enumerate(pieces.heads, 1):
            room_left = room[alive] >= n
            alive = alive[room_left]
            rolled = rolled[room_left] * GOLDEN + chars[alive + n - 1]
            at, same = keys.find(mix(rolled))  # only where a piece begins this way can a longer one follow
            alive, rolled, at = alive[same], rolled[same], at[same]
            whole = ids[at] >= 0
            hit, at = alive[whole], at[whole]
            found.append((hit, n, ids[at], scores[at]))
            if n == 1:
                spelt = np.ones(len(chars), bool)
                spelt[hit] = False
                lone = np.flatnonzero(spelt)  # spelt in bytes
                cost = np.array([len(text[i].encode()) for i in lone]) * pieces.faint
                found.append((lone, 1, -1 - chars[lone].astype(np.int64), cost))
        degree = np.zeros(len(chars) + 1, np.int64)
        for hit, *_ in found:
            degree[hit + 1] += 1
        self.first = np.cumsum(degree)
        n_edges, free = int(self.first[-1]), self.first[:-1].copy()
        begin, self.to = np.empty(n_edges, np.int64), np.empty(n_edges, np.int64)
        self.piece, score = np.empty(n_edges, np.int64), np.empty(n_edges)
        for hit, n, ids, scores in found:  # edges in order of their start, then of their length
            at = free[hit]
            begin[at], self.to[at], self.piece[at], score[at] = hit, hit + n, ids, scores
            free[hit] += 1
        self.closes = np.zeros(len(chars) + 1, bool)
        self.closes[self.end] = True
        self.chance = np.empty(len(begin))
        total = np.zeros(len(chars) + 1)
        left = room[begin]
        last = self.to - begin == left
        back = np.argsort(left.astype(np.uint16) if room.max(initial=0) < 1 << 16 else left, kind="stable")  # from the ends of the words
        cuts = np.flatnonzero(np.diff(left[back], prepend=0, append=0))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            e = back[a:b]
            x = score[e] + np.where(last[e], 0.0, total[self.to[e]])
            first = np.flatnonzero(np.diff(begin[e], prepend=-1))
            top = np.maximum.reduceat(x, first)
            size = np.diff(np.append(first, b - a))
            weight = np.exp(x - np.repeat(top, size))
            sums = np.add.reduceat(weight, first)
            total[begin[e[first]]] = top + np.log(sums)
            self.chance[e] = weight / np.repeat(sums, size)
        self.mass = np.cumsum(self.chance)
        self.before = np.concatenate([[0.0], self.mass])[self.first]

    def walk(self, codes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One random path through each listed word: all edges in order, and the number of each word's edges."""
        at, go, steps = self.start[codes], np.argsort(codes, kind="stable"), []  # equal words together: their edges are close in memory
        while len(go):
            u = (mix(seeds[go] + np.uint64((len(steps) + 1) * int(GOLDEN) % 2**64)) >> np.uint64(11)) * 2.0**-53
            here = at[go]
            width = self.before[here + 1] - self.before[here]
            edge = np.clip(np.searchsorted(self.mass, self.before[here] + u * width, side="right"), self.first[here], self.first[here + 1] - 1)
            steps.append((go, edge))
            at[go] = self.to[edge]
            go = go[at[go] < self.end[codes[go]]]
        n = np.zeros(len(codes), np.int64)
        for who, _ in steps:
            n[who] += 1
        offset, out = np.cumsum(n) - n, np.empty(int(n.sum()), np.int64)
        for k, (who, edge) in enumerate(steps):
            out[offset[who] + k] = edge
        return out, n


class Search:
    """The k paths of one text with the largest perturbed log probability, one after the other."""

    def __init__(self, lattice: Lattice, codes: np.ndarray, seed: int, k: int):
        self.lattice, self.codes, self.rng = lattice, codes, np.random.default_rng(seed)
        self.queue: list[tuple[float, int, np.ndarray, frozenset]] = [(math.log(self.rng.exponential()), 0, np.zeros(0, np.int64), frozenset())]
        self.pushed, self.reach = 0, k

    def _leave(self, head: np.ndarray, barred: frozenset, edges: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Continues ``head`` by an edge that is not barred; later words follow ``edges``."""
        net, path = self.lattice, head.tolist()
        word = int(np.count_nonzero(net.closes[net.to[head]]))
        at = net.to[path[-1]] if path and not net.closes[net.to[path[-1]]] else net.start[self.codes[word]]
        while True:
            options = [e for e in range(net.first[at], net.first[at + 1]) if e not in barred]
            chance = np.cumsum(net.chance[options])
            path.append(options[min(int(np.searchsorted(chance, self.rng.random() * chance[-1], side="right")), len(options) - 1)])
            at, barred = net.to[path[-1]], frozenset()
            if at == net.end[self.codes[word]]:
                return np.concatenate([np.array(path, np.int64), edges[sizes[: word + 1].sum() :]])

    def next(self, edges: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float] | None:
        """The next path and its log probability, given a fresh random path to complete it with; None after the last."""
        if not self.queue:
            return None
        low, _, head, barred = heapq.heappop(self.queue)
        path = self._leave(head, barred, edges, sizes) if barred else edges
        chance = self.lattice.chance[path]
        sums = np.cumsum(np.log(chance))
        rest = 1 - chance[len(head) :]
        if barred:
            rest[0] -= self.lattice.chance[list(barred)].sum()
        at = np.flatnonzero(rest > 1e-12)
        before = np.concatenate([[0.0], sums[:-1]])[len(head) :][at]
        values = np.log(self.rng.exponential(size=len(at)) / rest[at]) - before
        # the parts of an opened part stay below its own value; the best of them are all that can be reached
        for k in np.argpartition(values, self.reach - 1)[: self.reach] if len(at) > self.reach else range(len(at)):
            t = len(head) + int(at[k])
            self.pushed += 1
            heapq.heappush(self.queue, (float(np.logaddexp(low, values[k])), self.pushed, path[:t], (barred if t == len(head) else frozenset()) | {int(path[t])}))
        self.reach -= 1
        return path, float(sums[-1])

    def log_inclusion(self, log_prob: float) -> float:
        """Log of the chance that a path is among those taken before the best one still in the queue."""
        x = min(700.0, log_prob + self.queue[0][0]) if self.queue else 700.0
        return x if x < -30 else math.log(-math.expm1(-math.exp(x)))


def _ids(lattice: Lattice, pieces: Pieces, path: np.ndarray) -> np.ndarray:
    ids = lattice.piece[path]
    parts, last = [], 0
    for i in np.flatnonzero(ids < 0).tolist():
        parts += [ids[last:i], [pieces.bytes[b] for b in chr(-1 - int(ids[i])).encode()]]
        last = i + 1
    return np.concatenate([*parts, ids[last:]]).astype(np.int32) if parts else ids.astype(np.int32)


def sample_batch(rows: list[tuple[int, str]], pieces: Pieces, k: int) -> list[list[dict]]:
    """Up to k distinct segmentations of each text, best perturbed value first."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    codes = [np.array([numbers[w] for w in t.split(" ")] if t else [], np.int64) for _, t in rows]
    if not numbers:
        return [[{"ids": np.zeros(0, np.int32), "log_prob": 0.0, "log_inclusion": 0.0}] for _ in rows]
    lattice = Lattice([SPACE + w for w in numbers], pieces)
    flat = np.concatenate(codes)
    lengths = np.array([len(c) for c in codes])
    keys = mix(np.array([i for i, _ in rows], np.int64).astype(np.uint64) + GOLDEN)
    within = (np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.uint64)
    searches = [Search(lattice, c, int(key), k) for c, key in zip(codes, keys, strict=True)]
    found: list[list] = [[] for _ in rows]
    for turn in range(k):
        edges, sizes = lattice.walk(flat, mix(np.repeat(keys, lengths) + within * GOLDEN) + np.uint64(turn))
        by_text = np.cumsum(lengths)[:-1]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], by_text, [len(flat)]])]
        for i, words in enumerate(np.split(sizes, by_text)):
            if len(words) and (one := searches[i].next(edges[ends[i] : ends[i + 1]], words)):
                found[i].append(one)
    return [[{"ids": _ids(lattice, pieces, p), "log_prob": x, "log_inclusion": s.log_inclusion(x)} for p, x in f]
            or [{"ids": np.zeros(0, np.int32), "log_prob": 0.0, "log_inclusion": 0.0}] for f, s in zip(found, searches, strict=True)]


def sample_segmentations(docs: DataFrame, model_file: str, k: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Samples up to ``k`` different segmentations of every text, without replacement.

    Returns doc_id and samples: the piece ids, the log probability and the
    log of the chance of being included, in the order drawn.  The draw depends only on the
    row's id and text.  A text with fewer segmentations gives them all; a null
    or empty one gives one sample without pieces.  ``decode`` of any sample is
    the text.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)

        def close(rows: list) -> pa.RecordBatch:
            drawn = sample_batch([(i or 0, t or "") for i, t in rows], pieces, k)
            each = [s for d in drawn for s in d]
            ids = pa.ListArray.from_arrays(np.cumsum([0, *(len(s["ids"]) for s in each)]).astype(np.int32), np.concatenate([s["ids"] for s in each]))
            one = pa.StructArray.from_arrays([ids, pa.array([s["log_prob"] for s in each]), pa.array([s["log_inclusion"] for s in each])],
                                             ["ids", "log_prob", "log_inclusion"])
            samples = pa.ListArray.from_arrays(np.cumsum([0, *map(len, drawn)]).astype(np.int32), one)
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), samples], ["doc_id", "samples"])

        held, size = [], 0
        for batch in batches:
            for row in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                held.append(row)
                size += len(row[1] or "")
                if size >= BATCH_CHARS or len(held) >= 5000:
                    yield close(held)
                    held, size = [], 0
        if held:
            yield close(held)

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(sample, SAMPLES)
