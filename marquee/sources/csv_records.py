"""Cutting CSV files into records in parallel, line breaks in quoted fields included.

Spark cuts a large file into pieces between lines, but whether a line begins a
record depends on the quotes before it.  So each piece is first read for both
cases, beginning inside a quoted field and outside; what it leaves behind in either
case then settles all pieces in the order of the file.  This takes a row for each
piece.  A record that goes on into the next piece is completed from there.

Lines end in a line feed, with or without a carriage return.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.store import materialize

# Fields after a comma, each complete, and then perhaps one whose quote stays open.
_REST = r'(?:,(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+))*+(,".*)?'
_OUTSIDE = re.compile(_REST, re.DOTALL)
_INSIDE = re.compile(rf'(?:[^"]|"")*+(?:(")[^,]*+{_REST})?', re.DOTALL)


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of ``line``, given that at its start."""
    if '"' not in line:
        return inside
    if not inside:
        return _OUTSIDE.match("," + line)[1] is not None
    match = _INSIDE.match(line)
    return match[1] is None or match[2] is not None


def _by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[str]]]:
    """The lines of each piece, with the values of its other columns."""
    def rows():
        for batch in batches:
            if not batch.num_rows:
                continue
            file, at = (batch.column(c).to_numpy() for c in ("file", "at"))
            cuts = np.flatnonzero(np.append(True, (file[1:] != file[:-1]) | (at[1:] != at[:-1]))).tolist()
            for start, stop in zip(cuts, [*cuts[1:], batch.num_rows]):
                key = tuple(batch.column(c)[start].as_py() for c in batch.schema.names if c != "value")
                yield key, batch.column("value").slice(start, stop - start).to_pylist()

    parts = rows()
    following = next(parts, None)
    while following:
        key = following[0]

        def lines():
            nonlocal following
            while following and following[0] == key:
                yield from following[1]
                following = next(parts, None)

        piece = lines()
        yield key, piece
        for _ in piece:  # what the reader left
            pass


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, at), lines in _by_piece(batches):
        ends = [False, True]
        for line in lines:
            if '"' in line:
                ends = [ends_inside(line, end) for end in ends]
        yield pa.RecordBatch.from_pylist([{"file": file, "at": at, "after_outside": ends[0], "after_inside": ends[1]}])


def _starts(pieces: pd.DataFrame) -> pd.DataFrame:
    pieces, inside = pieces.sort_values("at"), [False]
    for after in zip(pieces["after_outside"], pieces["after_inside"]):
        inside.append(bool(after[inside[-1]]))
    return pieces[["file", "at"]].assign(inside=inside[:-1])


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each piece that belong to a record begun before it."""
    for (file, at, inside), lines in _by_piece(batches):
        head = []
        for line in lines:
            head.append(line)
            inside = ends_inside(line, inside)
            if not inside:
                break
        yield pa.RecordBatch.from_pylist([{"file": file, "at": at, "head": "\n".join(head), "closed": not inside}])


def _rests(pieces: pd.DataFrame) -> pd.DataFrame:
    """What follows the last record of each piece, from the heads of later ones."""
    pieces, rests, rest = pieces.sort_values("at"), [], None
    for head, closed in zip(pieces["head"][::-1], pieces["closed"][::-1]):
        rests.append(rest)
        rest = None if head is None else head if closed or rest is None else f"{head}\n{rest}"
    return pieces[["file", "at", "inside"]].assign(rest=rests[::-1])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (_, at, across_lines, inside, rest), lines in _by_piece(batches):
        records, held, skipping, header = [], [], inside, at == 0
        for line in lines:
            inside = across_lines and ends_inside(line, inside)
            if not skipping:
                held.append(line)
            if not inside:
                record = "\n".join(held).removesuffix("\r")
                if record and not header:
                    records.append(record)
                header = header and not record
                held, skipping = [], False
            if len(records) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["record"])
                records = []
        if held and not header:
            records.append("\n".join(held if rest is None else [*held, rest]).removesuffix("\r"))
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["record"])


def read_records(spark: SparkSession, path: str, quoting: bool = True, line_breaks: bool = True) -> DataFrame:
    """The text of each ``record`` in the CSV file or folder ``path``, without blank
    ones and each file's header."""
    lines = spark.read.option("lineSep", "\n").text(path)
    place = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at")]
    across_lines = quoting and line_breaks
    lines = lines.select(*place, "value", F.lit(across_lines).alias("across_lines"))
    if across_lines:
        lines = lines.join(F.broadcast(_find_starts(lines.select("file", "at", "value"))), ["file", "at"])
    else:
        lines = lines.withColumns({"inside": F.lit(False), "rest": F.lit(None).cast("string")})
    return lines.mapInArrow(_records, "record string")


def _find_starts(lines: DataFrame) -> DataFrame:
    """A row for each piece, so always small: whether it begins ``inside`` a record,
    and the ``rest`` of its last one."""
    ends = lines.mapInArrow(_ends, "file long, at long, after_outside boolean, after_inside boolean")
    starts = materialize(ends.groupBy("file").applyInPandas(_starts, "file long, at long, inside boolean"), "csv-pieces")
    inside = starts.where("inside")
    if inside.isEmpty():
        return starts.withColumn("rest", F.lit(None).cast("string"))
    heads = lines.join(F.broadcast(inside), ["file", "at"]).select("file", "at", "inside", "value")
    heads = starts.join(heads.mapInArrow(_heads, "file long, at long, head string, closed boolean"), ["file", "at"], "left")
    return materialize(heads.groupBy("file").applyInPandas(_rests, "file long, at long, inside boolean, rest string"), "csv-rests")
