"""Token-id files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are numbered anew by how often the corpus uses them, so most fit in one
byte.  A file is a row of blocks, each with the documents' ids and lengths, then
control bytes (two bits an id: its bytes less one, four ids a byte), then the
bytes of the ranks, lowest first.  Reading looks all lengths up in a table of
control bytes and gathers whole blocks with numpy.

A null text counts as empty: its document holds the end id alone.  Rows of the
same ``doc_id`` stand side by side.  Without rows there is no file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.config import run_folder
from marquee.llm.bpe import default_tokenizer
from marquee.llm.piece_table import HashedPieceTable
from marquee.llm.shared_files import create, open_input
from marquee.llm.texts import fold_table, map_batches, read_table, text_blocks

MAGIC = b"token-ids 1\n"
#: Words between spaces and line feeds, which tokenizers that drop white space never join.
WORDS = fold_table({0x20, 0x0A}, lower=False)
#: The same without regard to ASCII case, for tokenizers that take lower case.
ANY_CASE = fold_table({0x20, 0x0A})
#: Full stops and commas after a letter are pieces of their own.
LETTER, STOP = np.zeros((2, 256), bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
STOP[[ord("."), ord(",")]] = True
#: Bytes of each of the four ids of a control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and data bytes of ``ranks``."""
    lengths = 1 + (ranks >= 1 << 8) + (ranks >= 1 << 16).astype(np.int64) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    ends = np.cumsum(lengths)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(4):
        more = lengths > k
        data[(ends - lengths)[more] + k] = ranks[more] >> (8 * k) & 255
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(data + bytes(3), np.uint8)
    ranks = data[starts].astype(np.uint32)
    for k in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > k, data[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return ranks


class WordEncoder:
    """Encodes many words with a vocabulary that marks the ends of words.

    Words of letters alone are encoded many at a time, as one text, and told
    apart by the mark, since a call costs more than a word.  Where there are not
    as many marks as words, each word is encoded alone.
    """

    def __init__(self, path: str, mark: str = "</w>", together: int = 64):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.together = Tokenizer.from_file(path), together
        self.ends = np.zeros(vocabulary_size(self.tokenizer), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token.endswith(mark)]] = True
        if not self.ends.any():
            raise ValueError("this vocabulary does not mark where words end")

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, words: list[str]) -> list[list[int]]:
        plain = [w for w in words if w.isalpha()]
        groups = [plain[i : i + self.together] for i in range(0, len(plain), self.together)]
        runs, alone = {}, [w for w in words if not w.isalpha()]
        for group, ids in zip(groups, self._encode([" ".join(group) for group in groups])):
            ends = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(ends) == len(group):
                runs |= {word: ids[a:b] for word, a, b in zip(group, [0, *ends], ends)}
            else:  # normalising made a combining mark, which parts a word
                alone += group
        runs |= zip(alone, self._encode(alone))
        return [runs[w] for w in words]


def vocabulary_size(tokenizer) -> int:
    return max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1


@lru_cache(maxsize=2)
def _table(path: str) -> HashedPieceTable:
    return HashedPieceTable(WordEncoder(path))


def encode_column(texts: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of texts: its first and last row, the ids of all its
    documents, and how many each document has, ``end_id`` included."""
    table = _table(path)
    for block in text_blocks(texts):
        # Special tokens start with "<|"; they alone are told apart by case.
        exact = b"<|" in block.data.tobytes()
        words = block.words(WORDS if exact else ANY_CASE, (LETTER, STOP))
        text_of = lambda i: block.data[words.starts[i] : words.ends[i]].tobytes().decode()
        ids, counts = table.encode(words.hashes, text_of)
        ends = np.concatenate([[0], np.cumsum(counts)])[words.offsets]
        yield block.first, block.last, np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


def count_ids(docs: DataFrame, path: str, end_id: int, n_ids: int) -> np.ndarray:
    """How often the corpus uses each id; one row per id leaves each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_ids, np.int64)
        for batch in batches:
            for _, _, ids, _ in encode_column(batch.column(0), path, end_id):
                total += np.bincount(ids, minlength=n_ids)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(n_ids, np.int64)
    found = map_batches(docs.select("text"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for row in found.collect():  # a row for each id of the vocabulary at most
        counts[row["id"]] = row["n"]
    return counts


def write_files(docs: DataFrame, folder: str, path: str, end_id: int) -> DataFrame:
    """Write ``docs`` in the order of ``doc_id``; the list of files (``part`` in
    that order, ``file``, ``n_tokens``), stored in ``folder`` too."""
    from tokenizers import Tokenizer

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    n_ids = vocabulary_size(Tokenizer.from_file(path))
    by_rank = np.argsort(-count_ids(docs, path, end_id, n_ids), kind="stable").astype("<u4")
    address, file = create(folder, ".ranks")
    with file:
        file.write(by_rank.tobytes())
    ranks = np.argsort(by_rank).astype(np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, n_tokens = None, None, 0
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, last, ids, counts in encode_column(batch.column("text"), path, end_id):
                if out is None:
                    name, out = create(folder, ".tokens")
                    out.write(MAGIC)
                control, data = pack(ranks[ids])
                out.write(np.array([last - first, len(ids), len(data)], "<i8").tobytes())
                out.write(doc_ids[first:last].astype("<i8").tobytes() + counts.astype("<i8").tobytes())
                out.write(control)
                out.write(data)
                n_tokens += len(ids)
        if out is not None:
            out.close()
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "ranks": address, "n_tokens": n_tokens}])

    # The second key splits the rows of one doc_id evenly and keeps them in one order.
    order = ["doc_id", F.xxhash64("text")]
    files = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    files = map_batches(files, write, "part long, file string, ranks string, n_tokens long")
    files.write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids`` (32-bit little-endian) of every document in ``files``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_input(row["ranks"]) as file:
                by_rank = np.frombuffer(file.read(), "<u4")
            with open_input(row["file"]) as file:
                if file.read(len(MAGIC)) != MAGIC:
                    raise ValueError(f"{row['file']} is no token-id file")
                start = row["start"]
                while head := file.read(24):
                    n_docs, n_ids, n_data = np.frombuffer(head, "<i8").tolist()
                    doc_ids = np.frombuffer(file.read(8 * n_docs), "<i8")
                    ends = np.cumsum(np.frombuffer(file.read(8 * n_docs), "<i8"))
                    ids = by_rank[unpack(file.read(-(-n_ids // 4)), file.read(n_data), n_ids)]
                    starts = np.concatenate([[0], ends[:-1]])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids),
                            pa.array(start + starts),
                            pa.array(ends - starts),
                            pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    start += n_ids

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file alone
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    placed = placed.repartition(max(1, files.count()))
    return map_batches(placed, read, "doc_id long, start long, n_tokens long, ids binary")


def store_documents(spark: SparkSession, root: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token-id files and describe each document as read
    back from them; the checksum covers its ids."""
    path = tokenizer_path or default_tokenizer("word_bpe_49k.json")
    files = write_files(read_table(spark, root, "documents"), run_folder(spark, "token-files"), path, end_id)
    return read_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
