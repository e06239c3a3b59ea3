"""Byte-level BPE: texts to token ids and back, with numpy matrices instead of one merge loop per word.

A split pattern cuts each text into pieces. Equal pieces are encoded once per batch. The others are put
into matrices of pieces of similar length; in each round every row merges its leftmost pair of the lowest
rank, its cells move up, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import KnownWords, distinct_words, gathered, mix, slices

#: Cuts a text into contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rank of a pair that never merges.
NEVER = np.int32(2**31 - 1)


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.mask = np.uint64(2 ** max(4, int(len(merged) * 3).bit_length()) - 1)
        self.keys = np.full(int(self.mask) + 1, -1, np.int64)
        self.values = np.full(int(self.mask) + 1, NEVER, np.int32)
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = mix(keys.astype(np.uint64)) & self.mask
        todo = np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slot[todo]] == -1]
            self.keys[slot[free]] = keys[free]
            todo = todo[self.keys[slot[todo]] != keys[todo]]
            slot[todo] = slot[todo] + np.uint64(1) & self.mask
        self.values[self.find(keys)] = merged

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or of the empty place where its search ends."""
        slot = mix(keys.astype(np.uint64)) & self.mask
        todo = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(todo):
            slot[todo] = slot[todo] + np.uint64(1) & self.mask
            found = self.keys[slot[todo]]
            todo = todo[(found != keys[todo]) & (found != -1)]
        return slot

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        return self.values[self.find(keys)].reshape(left.shape)


class ByteBPE:
    """Encoder and decoder for one table of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        cuts = [(ranks.get(t[:i], -1), ranks.get(t[i:], -1), r) for t, r in ranks.items() for i in range(1, len(t))]
        cuts = np.array([c for c in cuts if c[0] >= 0 and c[1] >= 0] or np.zeros((0, 3)), np.int64).reshape(-1, 3)
        self.pairs = PairTable(*cuts.T)
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for t, r in ranks.items():
            tokens[r] = t
        self.token_at = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.known = KnownWords(self.encode_chunks)

    def merge(self, rows: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge padded rows of token ids to the end; returns the rows and their new lengths."""
        done, size = rows.copy(), length.copy()
        live, rank = np.arange(len(rows)), np.full(rows.shape, NEVER, np.int32)
        if rows.shape[1] > 1:
            rank[:, :-1] = self.pairs.ranks(rows[:, :-1], rows[:, 1:])
        rank[np.arange(rows.shape[1]) >= length[:, None] - 1] = NEVER
        rows, length = rows.copy(), length.copy()
        while len(live):
            at = rank.argmin(1)  # the leftmost of the lowest
            each = np.arange(len(live))
            best = rank[each, at]
            if (over := best == NEVER).any():
                done[live[over], : rows.shape[1]] = rows[over]
                size[live[over]] = length[over]
                keep = ~over
                width = int(length[keep].max(initial=0))
                live, rows, rank, length, at, best = live[keep], rows[keep, :width], rank[keep, :width], length[keep], at[keep], best[keep]
                each = np.arange(len(live))
                if not len(live):
                    break
            rows[each, at] = best
            if len(live) == 1:
                i = int(at[0])
                rows[0, i + 1 : -1], rank[0, i + 1 : -1] = rows[0, i + 2 :].copy(), rank[0, i + 2 :].copy()
            else:
                later = np.arange(rows.shape[1] - 1) > at[:, None]
                rows[:, :-1] = np.where(later, rows[:, 1:], rows[:, :-1])
                rank[:, :-1] = np.where(later, rank[:, 1:], rank[:, :-1])
            length -= 1
            rank[each, length - 1] = NEVER
            for i, there in ((at, at + 1 < length), (at - 1, at > 0)):
                r, i = each[there], i[there]
                rank[r, i] = self.pairs.ranks(rows[r, i], rows[r, i + 1])
        return done, size

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of chunks, which are written as in :meth:`encode`, and the offset of each chunk."""
        number: dict[str, int] = {}
        pieces_of, counts = [], []
        for chunk in chunks:
            if chunk[:2] == "  ":
                pieces = [chunk[2:]]
            else:
                pieces = self.split(chunk[1:] if chunk[:1] == " " else f" {chunk}")
            pieces_of += [number.setdefault(p, len(number)) for p in pieces]
            counts.append(len(pieces))
        ids, at = self.encode_pieces([p.encode() for p in number])
        piece = np.array(pieces_of, np.int64)
        length = at[piece + 1] - at[piece]
        ends = np.concatenate(([0], np.cumsum(length)))[np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))]
        return gathered(ids, at[piece], length), ends

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces after each other, and the offset of each piece."""
        length = np.array([len(p) for p in pieces], np.int64)
        at = np.concatenate(([0], np.cumsum(length)))
        data = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        order = np.argsort(length, kind="stable")
        by_length = length[order]
        sizes, done, start = np.zeros(len(pieces), np.int64), [], 0
        while start < len(order):
            limit = int(by_length[start]) * 5 // 4 + 1
            end = min(int(np.searchsorted(by_length, limit)), start + max(1, 2_000_000 // limit))
            some, width = order[start:end], int(by_length[end - 1])
            cells = at[some][:, None] + np.arange(width)
            rows = np.where(np.arange(width) < length[some][:, None], data[np.minimum(cells, len(data) - 1)], 0)
            rows, sizes[some] = self.merge(rows, length[some])
            done.append((some, rows))
            start = end
        to = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.zeros(to[-1], np.int32)
        for some, rows in done:
            inside = np.arange(rows.shape[1]) < sizes[some][:, None]
            ids[(to[some][:, None] + np.arange(rows.shape[1]))[inside]] = rows[inside]
        return ids, to

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after each other, and the offset of each text; null counts as empty.

        A text is looked up by the chunks between its spaces, which is faster than by pieces. This is
        right where no other white space touches a space, as the pattern then always cuts there. Other
        texts are cut by the pattern first. Keys of :attr:`known`: a chunk that follows a space as it
        is, the first chunk of a text after one space, a piece of the pattern after two.
        """
        texts = texts.fill_null("")
        words, index, at = distinct_words(pc.split_pattern(texts, " "))
        touching = np.fromiter((not w or w[0].isspace() or w[-1].isspace() for w in words), bool, len(words))
        heads = [f" {words[i]}" for i in index[at[:-1]]]
        bad = touching[index]
        bad[at[:-1]] = [len(h) > 1 and h[-1].isspace() for h in heads]
        odd = np.flatnonzero(np.add.reduceat(bad, at[:-1], dtype=np.int64)) if len(texts) else np.zeros(0, np.int64)
        pieces = {int(i): [f"  {p}" for p in self.split(texts[int(i)].as_py())] for i in odd}
        more = list(dict.fromkeys([*heads, *(p for x in pieces.values() for p in x)]))
        number = self.known.numbers(words + more)
        place = dict(zip(more, number[len(words) :].tolist(), strict=True))
        numbers = number[index]
        numbers[at[:-1]] = [place[h] for h in heads]
        if pieces:
            rows = np.split(numbers, at[1:-1])
            for i, x in pieces.items():
                rows[i] = np.array([place[p] for p in x], np.int64)
            numbers, at = np.concatenate(rows), np.cumsum([0, *map(len, rows)])
        return self.known.ids_of(numbers, at)

    def decode(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all rows of ids after each other, and the offset of each row."""
        length = self.token_at[ids + 1] - self.token_at[ids]
        ends = np.concatenate(([0], np.cumsum(length)))
        return gathered(self.token_bytes, self.token_at[ids], length), ends[at]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def on_workers(spark: SparkSession, ranks: dict[bytes, int], pattern: str) -> Callable[[], ByteBPE]:
    """A function that gives each Python worker its one encoder.

    The ranks (a megabyte) are broadcast. A worker keeps the broadcast dictionary from task to task,
    and so also the encoder that its first task puts there.
    """
    sent = spark.sparkContext.broadcast({"ranks": ranks})

    def get() -> ByteBPE:
        if "encoder" not in sent.value:
            sent.value["encoder"] = ByteBPE(sent.value["ranks"], pattern)
        return sent.value["encoder"]

    return get


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the column ``ids`` (array of int) with the token ids of ``text``.

    A null or empty text has no ids. Special tokens in a text are ordinary text. A column that is
    already called ``ids`` is replaced.
    """
    return with_column(df, text, ids, "array<int>", on_workers(df.sparkSession, ranks, pattern), encoded)


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", to: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the column ``to`` (binary) with the bytes that ``ids`` stand for; null ids give no bytes."""
    return with_column(df, ids, to, "binary", on_workers(df.sparkSession, ranks, pattern), decoded)


def encoded(bpe: ByteBPE, column: pa.Array) -> pa.Array:
    ids, at = bpe.encode(column)
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))


def decoded(bpe: ByteBPE, column: pa.Array) -> pa.Array:
    length = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    data, at = bpe.decode(column.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(length, dtype=np.int64))))
    return pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data.tobytes())])


def with_column(df: DataFrame, source: str, to: str, kind: str, get: Callable[[], ByteBPE], work: Callable) -> DataFrame:
    df = df.drop(to) if to != source else df

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = get()
        for batch in batches:
            for part in slices(batch, source):
                yield pa.RecordBatch.from_arrays([*part.columns, work(bpe, part.column(source))], [*part.schema.names, to])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(run, f"{schema}, `{to}` {kind}")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report both as digests beside the number of tokens."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    both = decode(encode(docs, ranks).drop("text"), ranks)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
