"""Packing of tokenised documents into training sequences of several context sizes.

Documents are cut at multiples of the longest window; what remains of each is routed to the tier of the
smallest window that holds it. Tiers are packed from the longest down, and gaps in longer windows are
filled with pieces of shorter tiers. Windows of shorter tiers count only when they are exactly full, so that
they need no padding; pieces of others go back and are packed into the longest windows. The sequences are
then dealt to step groups of about equal token counts.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import KnownWords, gathered, slices, stored

#: Context sizes, shortest first.
TIERS = (256, 512, 1024, 2048)
#: Id that ends each document.
END_ID = 1
#: Pieces that one task packs at a time.
GROUP_PIECES = 60_000
#: Tokens of one training step, for the step groups.
STEP_TOKENS = 2048 * 256
#: Words of letters that Python, Arrow and the tokenizer lower alike, with at most one of the marks after them.
LETTERS, MARKS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f", ".,!?;:|"
#: New words that are encoded as one text.
TOGETHER = 1_000


class WordTokenizer:
    """A tokenizer that lowers case, drops white space and cuts letters from marks, with the ids of known words at hand."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.letters = re.compile(f"[{LETTERS}]+").fullmatch
        self.known = KnownWords(self.encode_new, 400_000)

    def encode_new(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words and their offsets. Words of letters stay apart in a text, so many are encoded at once."""
        plain = np.fromiter(map(bool, map(self.letters, words)), bool, len(words))
        together, alone = [w for w, p in zip(words, plain, strict=True) if p], [w for w, p in zip(words, plain, strict=True) if not p]
        ids, length = [], np.zeros(len(words), np.int64)
        counts = []
        for text in self.tokenizer.encode_batch([" ".join(together[i : i + TOGETHER]) for i in range(0, len(together), TOGETHER)], add_special_tokens=False):
            ids.append(np.array(text.ids, np.int32))
            counts.append(np.bincount(text.word_ids))
        length[plain] = np.concatenate(counts) if counts else 0
        single = [x.ids for x in self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
        length[~plain] = [len(x) for x in single]
        ids.append(np.fromiter(chain.from_iterable(single), np.int32))
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))  # the order that the words were encoded in
        start = np.zeros(len(words), np.int64)
        start[order] = np.cumsum(length[order]) - length[order]
        return gathered(np.concatenate(ids), start, length), np.concatenate(([0], np.cumsum(length)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after each other, and the offset of each text; null counts as empty.

        A mark after a word of letters is encoded apart and letters are lowered first, so a word is encoded once, however
        it is written and whatever follows it.
        """
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        at = lists.offsets.to_numpy().astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        words, index = coded.dictionary, coded.indices.to_numpy()
        plain = pc.match_substring_regex(words, f"^[{LETTERS}]+[{MARKS}]?$")
        marked = pc.and_(plain, pc.match_substring_regex(words, f"[{MARKS}]$"))
        stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(words, MARKS)), words)
        marks = pc.utf8_slice_codeunits(words.filter(marked), -1)
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        numbers = self.known.numbers([w or " " for w in parts.dictionary.to_numpy(zero_copy_only=False).tolist()])[parts.indices.to_numpy()]  # "" stands around white space at a text's ends
        marked = marked.to_numpy(zero_copy_only=False)
        mark = np.zeros(len(words), np.int64)
        mark[marked] = numbers[len(words) :]
        ends = np.cumsum(1 + marked[index])
        sequence = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
        sequence[ends - 1 - marked[index]] = numbers[index]
        sequence[ends[marked[index]] - 1] = mark[index[marked[index]]]
        return self.known.ids_of(sequence, np.concatenate(([0], ends))[at - at[0]])


def tokenized_pieces(docs: DataFrame, tokenizer: str, window: int = TIERS[-1], end_id: int = END_ID, keep_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut each at multiples of ``window``.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space. Every document ends with
    ``end_id``, so one with a null or empty text has one piece of one token. Returns ``doc_id``,
    ``start``, ``length``, ``ids_crc32`` and ``doc_tokens``, and with ``keep_ids`` the ``ids`` themselves
    as little-endian 32-bit integers. Repeated rows are separate documents; other columns are left out.
    """
    sent = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer})  # a worker keeps it from task to task, with its tokenizer
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids binary" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "words" not in sent.value:
            sent.value["words"] = WordTokenizer(sent.value["definition"])
        words = sent.value["words"]
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for part in slices(batch, "text"):
                rows, (tokens, at) = [], words.encode(part.column("text"))
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    ids = np.append(tokens[at[i] : at[i + 1]], end_id).astype("<u4")
                    for start in range(0, len(ids), window):
                        raw = ids[start : start + window].tobytes()
                        rows.append((doc_id, start, len(raw) // 4, zlib.crc32(raw), len(ids), raw)[: len(names)])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def fill(free: list[list[int]], size: int, first: int) -> list[int]:
    """Take a piece of length ``first`` and then again and again the longest that fits into ``size``."""
    window, gap, length = [], size, first
    while length:
        window.append(free[length].pop())
        if not free[length]:
            free[0][0] &= ~(1 << length)
        gap -= length
        length = (free[0][0] & ((2 << gap) - 1)).bit_length() - 1 if gap else 0
        length = max(length, 0)
    return window


def plan(lengths: np.ndarray, tiers: tuple[int, ...] = TIERS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window number, offset and context size of each piece."""
    longest = tiers[-1]
    free: list[list[int]] = [[0], *([] for _ in range(longest))]  # pieces by length; at 0 the bits of lengths that are left
    for i, n in enumerate(lengths.tolist()):
        free[n].append(i)
        free[0][0] |= 1 << n
    windows: list[tuple[int, list[int]]] = []
    for low, size in reversed(list(zip((0, *tiers), tiers, strict=False))):
        back = []
        for first in range(size, low, -1):
            while free[first]:
                window = fill(free, size, first)
                if size == longest or sum(int(lengths[i]) for i in window) == size:
                    windows.append((size, window))
                else:
                    back += window
        for i in back:
            n = int(lengths[i])
            free[n].append(i)
            free[0][0] |= 1 << n
        if size != longest:  # what found no exact place in this tier fills the longest windows
            for first in range(size, low, -1):
                while free[first]:
                    windows.append((longest, fill(free, longest, first)))
    number, offset, context = (np.zeros(len(lengths), np.int64) for _ in range(3))
    for k, (size, window) in enumerate(windows):
        at = 0
        for i in window:
            number[i], offset[i], context[i] = k, at, size
            at += int(lengths[i])
    return number, offset, context


def pack(pieces: DataFrame, tiers: tuple[int, ...] = TIERS, group_pieces: int = GROUP_PIECES, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Give every piece its place: adds ``sequence_id``, ``offset``, ``context`` and ``step_group``.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to the longest tier); other columns are kept, but for
    those with the names of the new ones. It is read twice, so pass a stored table. Pieces are dealt at
    random to groups of about ``group_pieces``, each packed by one task, so that no task grows with the
    data. No pieces give no rows.
    """
    pieces = pieces.drop("sequence_id", "offset", "context", "step_group")
    groups = max(1, round(pieces.count() / group_pieces))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "length"], kind="stable", ignore_index=True)
        number, offset, context = plan(group["length"].to_numpy(), tiers)
        own = int(group.pop("_group").iloc[0])
        tokens = np.bincount(number, group["length"])
        steps = max(1, round(tokens.sum() / step_tokens))
        turn = np.arange(len(tokens)) % (2 * steps)  # dealt to and fro, longest first
        step = np.zeros(len(tokens), np.int64)
        step[np.argsort(-tokens, kind="stable")] = np.minimum(turn, 2 * steps - 1 - turn)
        return group.assign(sequence_id=(own << 32) + number, offset=offset, context=context, step_group=(own << 32) + step[number])

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(run, f"{schema}, sequence_id long, offset long, context long, step_group long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Places of all pieces of ``docs``, without the ids (see :func:`tokenized_pieces` and :func:`pack`)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack(stored(tokenized_pieces(docs, file.read(), keep_ids=False)))


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document of the ``documents`` table."""
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group"]
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_dir).select(columns)
