"""Byte-level BPE encoding and decoding as streaming state machines.

Merges can reach only a bounded distance to the right.  ``MergeTransducer``
computes that distance from the merge list, so it can emit a token as soon as
no later byte can change it, and keeps only a short window of a piece in
memory.  Decoding turns ids into bytes and bytes into text step by step.

A null text counts as empty and has no tokens.  Rows are encoded one by one, so
repeated rows give repeated results and an empty table gives an empty one.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.piece_table import PieceTable
from marquee.llm.texts import map_batches, read_table

NO_RANK = 1 << 60
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs between white space, each with the one space before it; merges never cross their ends.
RUNS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The byte-level split pattern of the public vocabulary, for one run.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class MergeTransducer:
    """Encodes a stream of bytes with a merge list in constant memory."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], window: int = 1024):
        self.byte_ids = [vocabulary[c] for _, c in sorted(byte_characters().items())]
        self.rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self.ranks = {(a, b): k for k, (a, b, _) in reversed(list(enumerate(self.rules)))}
        self.sizes = {i: len(token) for token, i in vocabulary.items()}
        self.window = window
        self._lookahead: int | None = None

    @property
    def lookahead(self) -> int:
        """Bytes after the end of a token that can still change it.

        A merge of ``(left, right)`` depends on ``right`` and on whatever may
        take ``right``, or a part at its right edge, away before: a merge of
        lower rank that has this part on its left.  Such merges depend on bytes
        further right in the same way, with ever lower ranks, so one pass in
        the order of ranks finds the longest reach.
        """
        if self._lookahead is None:
            made = {}  # token: (its rank, its right part)
            by_left: dict[int, tuple[list[int], list[int]]] = {}  # left part: ranks, longest reach so far
            longest = 1
            for k, (left, right, merged) in enumerate(self.rules):
                further, part, before = 0, right, k
                while True:
                    ranks, reaches = by_left.get(part, ((), ()))
                    if i := bisect_left(ranks, before):
                        further = max(further, reaches[i - 1])
                    if part not in made:
                        break
                    before, part = made[part]
                reach = self.sizes[right] + further
                ranks, reaches = by_left.setdefault(left, ([], []))
                ranks.append(k)
                reaches.append(max(reach, reaches[-1] if reaches else 0))
                made.setdefault(merged, (k, right))
                longest = max(longest, reach)
            self._lookahead = longest
        return self._lookahead

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merge of lowest rank, leftmost first, until none is left."""
        rank_of, rules = self.ranks.get, self.rules
        ranks = [rank_of(pair, NO_RANK) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < NO_RANK:
            i = ranks.index(rank)
            ids[i : i + 2] = [rules[rank][2]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((ids[i - 1], ids[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank_of((ids[i], ids[i + 1]), NO_RANK)
        return ids

    def encode(self, piece: bytes) -> Iterator[int]:
        """Tokens of one piece, each emitted once it is stable."""
        byte_ids = self.byte_ids
        if len(piece) <= self.window:
            yield from self.merge([byte_ids[b] for b in piece])
            return
        start, size = 0, self.window + self.lookahead
        while start < len(piece):
            end = min(start + size, len(piece))
            stable = end - self.lookahead if end < len(piece) else end
            for token in self.merge([byte_ids[b] for b in piece[start:end]]):
                if start + self.sizes[token] > stable:
                    break
                start += self.sizes[token]
                yield token


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.transducer = MergeTransducer(vocabulary, merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.table = PieceTable(self._encode_runs)
        of_byte = {c: b for b, c in byte_characters().items()}
        tokens = {i: bytes(of_byte[c] for c in token) for token, i in vocabulary.items()}
        tokens |= {i: text.encode() for text, i in self.special.items()}
        spelled = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self.ends = np.cumsum([len(x) for x in spelled])
        self.lengths = np.diff(self.ends, prepend=0)

    def _encode_runs(self, runs: list[str]) -> Iterator[list[int]]:
        known: dict[str, list[int]] = {}  # runs often differ only in the punctuation after a word
        for run in runs:
            if run in self.special:
                yield [self.special[run]]
                continue
            ids = []
            for piece in PIECES.findall(run):
                if piece not in known:
                    known[piece] = list(self.transducer.encode(piece.encode()))
                ids += known[piece]
            yield ids

    def runs(self, text: str) -> list[str]:
        if not any(s in text for s in self.special):
            return RUNS.findall(text)
        parts = self.split_special.split(text)
        return [r for i, part in enumerate(parts) for r in ([part] if i % 2 else RUNS.findall(part))]

    def encode_batch(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        runs = [self.runs(text or "") for text in texts]
        ids, counts = self.table.encode([r for part in runs for r in part])
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, runs)])]
        return (ids[a:b] for a, b in zip(ends, ends[1:]))

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> str:
        """The text of the ids; bytes that are no UTF-8 become U+FFFD.  The
        state between steps is the unfinished character alone."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        parts = []
        for i in range(0, len(ids), step):
            part = ids[i : i + step]
            counts = self.lengths[part]
            ends = np.cumsum(counts)
            at = np.repeat(self.ends[part] - ends, counts) + np.arange(ends[-1])
            parts.append(machine.decode(self.bytes[at].tobytes()))
        return "".join([*parts, machine.decode(b"", True)])


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def round_trip(docs: DataFrame, tokenizer_path: str, group_chars: int = 1 << 19) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (32-bit little-endian) and ``decoded``
    text of every row of ``docs``."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            first, chars = 0, 0
            for last, text in enumerate(texts, 1):
                chars += len(text or "")
                if chars >= group_chars or last == len(texts):
                    ids = list(bpe.encode_batch(texts[first:last]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(first, last - first),
                            pa.array([len(x) for x in ids], pa.int64()),
                            pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                            pa.array([bpe.decode(x) for x in ids], pa.string()),
                        ],
                        ["doc_id", "n_tokens", "ids", "decoded"],
                    )
                    first, chars = last, 0

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, convert, "doc_id long, n_tokens long, ids binary, decoded string")


def default_tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of the ids
    and of the decoded text, by which copies of a corpus can be compared."""
    path = tokenizer_path or default_tokenizer("byte_bpe_50k.json")
    coded = round_trip(read_table(spark, root, "documents"), path)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
