"""Token ids of a corpus as wavelet-matrix files.

A shard file holds the ids of consecutive documents as a wavelet matrix: one
plane of bits for each bit of the largest id, with block counts for rank.  The
planes replace the ids; access, counting and occurrence lookup work on the file
itself, which can be memory-mapped.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.text import LOWER, WordIndex
from visitlens.session import new_run_dir

MAGIC = b"WMTOKEN1"
BLOCK = 512
"""Bits between two stored rank counts."""
SHARD_BYTES = 40_000_000
"""Text that a shard file covers, about."""
SHARD_TOKENS = 1 << 24
"""A file is closed beyond this many ids, so that unevenly dealt text stays in bounded memory."""
NO_ID = -(1 << 63)
END_OF_WORD = (1 << 32) - 1
WORDS = 1_000_000
"""A Python worker keeps the ids of about so many distinct words from task to task (some 200 MB), then starts afresh."""


class WaveletMatrix:
    """Ids stored by bit-plane; all answers come from the planes and their rank counts."""

    def __init__(self, n: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.n, self.planes, self.ranks = n, planes, ranks
        self.zeros = [n - int(r[-1]) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        a = ids.astype(np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32)
        planes, ranks = [], []
        for k in reversed(range(int(a.max()).bit_length() if len(a) else 0)):
            one = (a >> a.dtype.type(k) & a.dtype.type(1)).astype(bool)
            packed = np.packbits(one, bitorder="little")
            padded = np.zeros(-(-len(a) // BLOCK) * BLOCK // 8, np.uint8)
            padded[: len(packed)] = packed
            counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1)
            planes.append(padded)
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32))
            a = np.concatenate([a[~one], a[one]])
        return cls(len(ids), planes, ranks)

    def _rank1(self, level: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        block = i // BLOCK
        rest = self.planes[level][block * BLOCK // 8 : -(-i // 8)]
        extra = int(np.unpackbits(rest, bitorder="little")[: i - block * BLOCK].sum()) if i % BLOCK else 0
        return int(self.ranks[level][block]) + extra

    def _bit(self, level: int, i: int) -> int:
        return self.planes[level][i >> 3] >> (i & 7) & 1

    def access(self, i: int) -> int:
        """The id at position i."""
        value = 0
        for level in range(len(self.planes)):
            bit, ones = int(self._bit(level, i)), self._rank1(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id among the first ``end`` positions."""
        start, end = 0, self.n if end is None else end
        if token >> len(self.planes):
            return 0
        for level in range(len(self.planes)):
            a, b = self._rank1(level, start), self._rank1(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return end - start

    def locate(self, token: int, k: int) -> int:
        """Position of the k-th occurrence (from 0) of an id, or -1."""
        if k >= self.count(token):
            return -1
        low, high = k, self.n - 1
        while low < high:
            middle = (low + high) // 2
            if self.count(token, middle + 1) > k:
                high = middle
            else:
                low = middle + 1
        return low

    def ids(self) -> np.ndarray:
        """All ids in order, undoing the planes from the last to the first."""
        a = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            one = np.unpackbits(plane, count=self.n, bitorder="little").astype(bool)
            up = np.empty_like(a)
            up[~one] = a[:zeros]
            up[one] = a[zeros:] | a.dtype.type(1 << k)
            a = up
        return a


def shard_bytes(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The file: a header, document ids and lengths, then each plane with its rank counts."""
    m = WaveletMatrix.build(ids)
    head = np.array([len(doc_ids), len(ids), len(m.planes)], np.int64)
    parts = [MAGIC, head, doc_ids.astype(np.int64), lengths.astype(np.int64)]
    for plane, ranks in zip(m.planes, m.ranks, strict=True):
        parts += [plane, ranks, np.zeros(len(ranks) % 2, np.uint32)]
    return b"".join(p if isinstance(p, bytes) else p.tobytes() for p in parts)


def open_shard(data) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, their lengths and the matrix, as views of ``data`` (bytes or a memory map)."""
    if bytes(data[:8]) != MAGIC:
        raise ValueError("not a token shard")
    n_docs, n, n_planes = np.frombuffer(data, np.int64, 3, 8).tolist()
    at, planes, ranks = 32 + 16 * n_docs, [], []
    blocks = -(-n // BLOCK)
    for _ in range(n_planes):
        planes.append(np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at))
        at += blocks * BLOCK // 8
        ranks.append(np.frombuffer(data, np.uint32, blocks + 1, at))
        at += 4 * (blocks + 1 + (blocks + 1) % 2)
    return np.frombuffer(data, np.int64, n_docs, 32), np.frombuffer(data, np.int64, n_docs, 32 + 8 * n_docs), WaveletMatrix(n, planes, ranks)


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies name printable bytes by themselves and number the others from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(shown)))}


class CachedEncoder:
    """Encodes texts word by word, each distinct word once.

    Valid for byte-level tokenizers that lower-case, drop white space and never
    join a run of letters to a mark after it.  A lower-case Latin word goes
    straight to the tokenizer's merge rules; all else takes the full tokenizer.
    """

    LATIN = re.compile("[a-zß-öø-ÿ]+")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import AddedToken, Tokenizer

        self.full = Tokenizer.from_str(definition)
        self.merges = self.full.model  # without normaliser and splitting
        self.full.add_special_tokens([AddedToken("\n", normalized=False, special=True)])  # words hold no line break, so it can mark their ends
        self.mark = self.full.token_to_id("\n")
        self.letters = _byte_letters()
        self.index, self.flat = WordIndex(), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order in which the words are encoded, their numbers of ids in that order, and the ids."""
        latin, other = ([], []), ([], [])
        for i, w in enumerate(words):
            if w.isalpha() and w.islower():
                at, text = latin, w.decode()
            elif self.LATIN.fullmatch(text := w.decode()):
                at, text = latin, w.decode("latin-1").translate(self.letters)
            else:
                at = other
            at[0].append(i)
            at[1].append(text)
        merged = []
        for text in latin[1]:
            merged += [token.id for token in self.merges.tokenize(text)]
            merged.append(END_OF_WORD)
        flat = [np.array(merged, np.uint32)]
        lines = ["\n".join(other[1][i : i + 1000]) + "\n" for i in range(0, len(other[1]), 1000)]
        for e in self.full.encode_batch_fast(lines, add_special_tokens=False):
            ids = np.array(e.ids, np.int64)
            flat.append(np.where(ids == self.mark, END_OF_WORD, ids).astype(np.uint32))
        ids = np.concatenate(flat)
        ends = np.flatnonzero(ids == END_OF_WORD)
        return np.array(latin[0] + other[0], np.int64), np.diff(ends, prepend=-1) - 1, ids[ids != END_OF_WORD]

    def _gather(self, codes: np.ndarray) -> np.ndarray:
        """The ids of numbered words, one after the other."""
        size = self.sizes[codes]
        stop = np.cumsum(size)
        return self.flat[np.repeat(self.starts[codes] - stop + size, size) + np.arange(int(stop[-1]) if len(stop) else 0)]

    def _learn(self) -> None:
        new = self.index.take_new()
        marked = [i for i, w in enumerate(new) if w[-1] in b".," and w[:-1].isalpha()]
        pairs = np.array([(self.index[new[i][:-1]], self.index[new[i][-1:]]) for i in marked], np.int64).reshape(-1, 2)
        new += self.index.take_new()
        first = len(self.sizes)
        plain = np.setdiff1d(np.arange(len(new)), marked)
        order, size, ids = self._encode_words([new[i] for i in plain])
        self.sizes, self.starts = (np.concatenate([a, np.zeros(len(new), np.int64)]) for a in (self.sizes, self.starts))
        self._add(first + plain[order], size, ids)
        self._add(first + np.array(marked, np.int64), self.sizes[pairs].sum(axis=1), self._gather(pairs.ravel()))

    def _add(self, numbers: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        self.sizes[numbers] = size
        self.starts[numbers] = len(self.flat) + np.cumsum(size) - size
        self.flat = np.concatenate([self.flat, ids])

    def encode(self, texts: list[bytes | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and the number of ids of each text."""
        codes = []
        for t in texts:  # special tokens are matched before lower-casing
            codes.append(self.index.codes((t if b"<|" in t else t.translate(LOWER)).split() if t else []))
        self._learn()
        out, lengths = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for i, c in enumerate(codes):
            out += [self._gather(c), np.array([end_id], np.uint32)]
            lengths[i] = len(out[-2]) + 1
        return np.concatenate(out), lengths


_encoders: dict[str, CachedEncoder] = {}


def worker_encoder(definition: str) -> CachedEncoder:
    """This Python worker's encoder, with the words that earlier tasks have taught it."""
    if definition not in _encoders or len(_encoders[definition].index) > WORDS:
        _encoders.clear()
        _encoders[definition] = CachedEncoder(definition)
    return _encoders[definition]


def write_token_shards(docs: DataFrame, tokenizer_json: str, end_id: int = 1,
                       id_col: str = "doc_id", text_col: str = "text", shard_bytes_target: int = SHARD_BYTES) -> DataFrame:
    """Encodes every text and writes the ids in ascending id order as shard files in the shared work folder.

    Returns the list of files in that order: path, n_docs, n_tokens and base
    (the ids in all files before).  A null text counts as empty and a document
    without an id comes first.  File names are unique to a task attempt and only
    those of finished tasks are listed, so a lost executor leaves no gaps.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "tokens")
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ordered = rows.repartitionByRange(size // shard_bytes_target + 1, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs
        from pyspark import TaskContext

        store, folder = fs.FileSystem.from_uri(f"{run}/shards")
        store.create_dir(folder)
        part = TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        number = 0

        def close() -> pa.RecordBatch:
            nonlocal number
            keys, lengths, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            path = f"{folder}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.wm"
            with store.open_output_stream(path) as f:
                f.write(shard_bytes(keys, lengths, ids))
            number += 1
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path.removeprefix(folder)],
                                               "n_docs": [len(keys)], "n_tokens": [len(ids)]})

        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for at in range(0, len(batch), 500):
                keys = batch["doc_id"].slice(at, 500).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                ids, lengths = worker_encoder(definition).encode(texts.slice(at, 500).to_pylist(), end_id)
                held.append((keys, lengths, ids))
                if sum(len(x[2]) for x in held) >= SHARD_TOKENS:
                    yield close()
        if held:
            yield close()

    files = ordered.mapInArrow(write, "part bigint, number bigint, path string, n_docs bigint, n_tokens bigint")
    files.write.parquet(f"{run}/files")
    files = spark.read.parquet(f"{run}/files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(F.concat(F.lit(f"{run}/shards"), "path").alias("path"), "n_docs", "n_tokens",
                        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))


def read_token_shards(files: DataFrame) -> DataFrame:
    """Reads shard files back: doc_id, start (ids before the document), n_tokens and ids_crc32 per document.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as f:
                    keys, lengths, matrix = open_shard(f.read())
                ends = np.cumsum(lengths)
                data = memoryview(matrix.ids().astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, mask=keys == NO_ID), pa.array(row["base"] + ends - lengths), pa.array(lengths),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "base").repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
