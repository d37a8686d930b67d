"""Text tables and vectorised word hashing shared by the operators.

Inside tasks, texts are handled as UTF-8 bytes in Arrow buffers.  Words are
found and hashed for a whole block of documents at once, so no Python object
is made per word.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def map_batches(rows: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``rows.mapInArrow`` with this package importable in local Python workers
    from wherever the driver took it; on a cluster it is installed or shipped."""
    environment = rows.sparkSession.sparkContext.environment
    here, paths = str(Path(__file__).parents[2]), environment.get("PYTHONPATH", "").split(os.pathsep)
    if here not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, here]))
    return rows.mapInArrow(function, schema)


def fold_table(separators: set[int], lower: bool = True) -> np.ndarray:
    """Value of each byte inside a word, 0 for bytes that separate words."""
    table = np.arange(1, 257, dtype=np.uint16)
    if lower:
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    table[list(separators)] = 0
    return table


SPACES = {0x20, *range(0x09, 0x0E)}
#: Words between ASCII white space, A-Z in lower case.
SPACED_WORDS = fold_table(SPACES)
#: Words of ASCII letters, digits and all characters outside ASCII, A-Z in lower case.
PLAIN_WORDS = fold_table({*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)} - set(range(0x41, 0x5B)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class TextBlock:
    """Consecutive documents: rows ``first`` to ``last`` of the batch, their
    bytes, and where each starts (one offset more than documents)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self, fold: np.ndarray, cut: tuple[np.ndarray, np.ndarray] | None = None) -> "WordBlock":
        return hash_words(self.data, self.offsets, fold, cut)


@dataclass
class WordBlock:
    """Hashes of the words of a block, where each word lies in the bytes, and
    the position of each document's first word (one more than documents)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Split a string column into blocks of about ``block_bytes``; a null text
    counts as empty, and a longer text is a block of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for key, base in (("up", int(_BASE)), ("down", pow(int(_BASE), -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[key] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def hash_words(
    data: np.ndarray, offsets: np.ndarray, fold: np.ndarray, cut: tuple[np.ndarray, np.ndarray] | None = None
) -> WordBlock:
    """Find the words of every document and hash each from its bytes alone.
    ``cut`` marks bytes (one table for each side) between which words end too."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return WordBlock(np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64))
    up, down = _power_tables(n)
    folded = fold[data]
    inside = folded > 0
    goes_on = np.zeros(n + 1, bool)
    goes_on[1:n] = inside[1:] & inside[:-1]
    if cut:
        goes_on[1:n] &= ~(cut[0][data[:-1]] & cut[1][data[1:]])
    goes_on[offsets] = False
    starts = np.flatnonzero(inside & ~goes_on[:n])
    ends = np.flatnonzero(inside & ~goes_on[1:]) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(folded * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return WordBlock(hashes, starts, ends, np.searchsorted(starts, offsets))
