"""Removes passages that stand earlier in the corpus, wherever they begin.

A window of consecutive words is a repeat if the same words stand earlier: in a
document of smaller ``doc_id``, or before it in the same one.  All words covered by
repeats are removed.

* Consecutive windows that share their least 8-gram, by hash, form a segment, so
  equal windows always lie in segments of the same 8-gram.  Segments whose 8-gram
  occurs once in the corpus hold no repeats, and of equal segments the first alone
  is looked into.
* The others are dealt out by their 8-gram.  Each task builds compressed full-text
  indexes of its segments and searches them backwards for all their windows; the
  first place of each window follows from its range in the index.
* Where very many different segments share an 8-gram, as around a line that every
  page has, they are dealt out window by window, by the outer words too.

Words and windows are compared by 64-bit hashes.  Null and empty texts have no
words.  A null ``doc_id`` counts as the smallest.  Rows of one ``doc_id`` and text
are one document, and all keep the same words; different texts of one ``doc_id``
follow each other in the order of a hash.  A document takes part as a whole, and a
task needs memory for one document and one index at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import SPACES, fold_table, map_batches, mix, read_table, text_blocks
from marquee.llm.word_index import WordIndex
from marquee.sources.store import materialize

#: Words between ASCII white space, as written.
WORDS = fold_table(SPACES, lower=False)
GRAM = 8
#: More different segments of one 8-gram than this are dealt out by window.
CROWDED = 4096
#: Words in one index, unless a single group has more.
INDEX_WORDS = 1 << 18


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    sums = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n if len(sums) else 0):
        sums += hashes[k : k + len(sums)] * np.uint64(pow(0xC2B2AE3D27D4EB4F, k + 1, 1 << 64))
    return mix(sums)


def find_segments(docs: DataFrame, length: int) -> DataFrame:
    """The segments of all documents: ``gram``, ``digest`` of the words, first
    window ``start``, number of windows ``n``, and whether they may repeat inside."""
    most = length - GRAM + 1  # windows that one occurrence of an n-gram can have

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = block.words(WORDS)
                windows, grams = rolling(words.hashes, length), rolling(words.hashes, GRAM)
                owner = np.repeat(np.arange(block.last - block.first), np.diff(words.offsets))
                inside = owner[: len(windows)] == owner[length - 1 :]
                if not inside.any():
                    continue
                least = grams[: len(windows)].copy()
                again = np.zeros(len(grams) + 1, np.int64)
                for k in range(1, most):
                    np.minimum(least, grams[k : k + len(windows)], out=least)
                    again[k + 1 :] |= grams[k:] == grams[:-k]
                again = np.cumsum(again)
                new = inside.copy()
                new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
                # Long runs of equal n-grams, as in a repeated word, are cut.
                at = np.arange(len(windows))
                new |= inside & ((at - np.maximum.accumulate(np.where(new, at, 0))) % most == 0)
                starts = np.flatnonzero(new)
                stops = np.minimum(np.append(starts[1:], len(windows)), words.offsets[owner[starts] + 1] - length + 1)
                n = stops - starts
                digests = mix(windows[starts] * np.uint64(3) + windows[stops - 1] + n.astype(np.uint64))
                rows = pa.array(block.first + owner[starts])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(least[starts].view(np.int64)), pa.array(digests.view(np.int64)),
                        batch.column("doc").take(rows), batch.column("version").take(rows),
                        pa.array(starts - words.offsets[owner[starts]]), pa.array(n.astype(np.int32)),
                        pa.array(again[stops + most - 1] > again[starts]),
                    ],
                    ["gram", "digest", "doc", "version", "start", "n", "inner"],
                )

    return map_batches(docs, run, "gram long, digest long, doc long, version long, start long, n int, inner boolean")


def fetch_words(wanted: DataFrame, length: int) -> DataFrame:
    """The ``words`` (hashes) of the segments that each text is ``wanted`` for, to be
    grouped by ``key``; those of crowded n-grams window by window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words = block.words(WORDS)
                lists = batch.column("segments").slice(block.first, block.last - block.first)
                rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                start, n, gram, crowded = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
                size = np.where(crowded, 1, n)
                copies = np.where(crowded, n, 1)
                rows, start, size, gram, crowded = (np.repeat(x, copies) for x in (rows, start, size, gram, crowded))
                start = start + np.arange(len(start)) - np.repeat(np.cumsum(copies) - copies, copies)
                first = words.offsets[rows] + start
                last = first + size + length - 2
                outer = mix(words.hashes[first] * np.uint64(5) + words.hashes[last]) * crowded
                taken = pa.array(block.first + rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array((gram.view(np.uint64) + outer).view(np.int64)), pa.array(crowded),
                        pa.array([words.hashes[a : b + 1].tobytes() for a, b in zip(first, last)], pa.binary()),
                        batch.column("doc").take(taken), batch.column("version").take(taken), pa.array(start),
                    ],
                    ["key", "crowded", "words", "doc", "version", "start"],
                )

    return map_batches(wanted, run, "key long, crowded boolean, words binary, doc long, version long, start long")


def search_segments(segments: DataFrame, length: int) -> DataFrame:
    """For each segment, the windows (as bits of ``firsts``) that do not stand earlier."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        words = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint64)
        sizes = pc.binary_length(rows.column("words")).to_numpy().astype(np.int64) // 8
        index = WordIndex(words, sizes)
        owner, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        offset = np.arange(len(words)) - first[owner]
        at = np.flatnonzero(offset <= sizes[owner] - length)  # the first word of every window
        owner, offset = owner[at], offset[at]
        doc, version, start = (rows.column(c).to_numpy() for c in ("doc", "version", "start"))
        ages = np.empty(len(at), np.int64)
        ages[np.lexsort((start[owner] + offset, version[owner], doc[owner]))] = np.arange(len(at))
        by_suffix = np.full(len(index.text) + 1, len(at))
        by_suffix[index.places[at]] = ages
        by_suffix[:-1] = by_suffix[index.order]
        which, low, high = index.find_repeats(index.places[at], length)
        firsts = np.ones(len(at), bool)
        if len(which):
            # Windows have equal ranges or separate ones.
            ranges, range_of = np.unique(low, return_index=True)
            ends = np.stack([ranges, high[range_of]], axis=1).ravel()
            oldest = np.minimum.reduceat(by_suffix, ends)[::2]
            firsts[which] = ages[which] == oldest[np.searchsorted(ranges, low)]
        bits = np.bincount(owner, firsts * 2.0**offset, len(sizes)).astype(np.int64)
        columns = [rows.column(c).combine_chunks() for c in ("doc", "version", "start")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(bits)], ["doc", "version", "start", "firsts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_words, last = [], 0, None
        for batch in batches:
            keys = batch.column("key").to_numpy()
            sizes = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column("words")).to_numpy()) // 8])
            done = 0
            for cut in np.flatnonzero(np.append(keys[:1] != last, keys[1:] != keys[:-1])).tolist():
                if n_words + sizes[cut] - sizes[done] >= INDEX_WORDS:  # a group ends here
                    yield search(pa.Table.from_batches([*held, batch.slice(done, cut - done)]))
                    held, n_words, done = [], 0, cut
            held.append(batch.slice(done))
            n_words += int(sizes[-1] - sizes[done])
            last = keys[-1] if len(keys) else last
        if n_words:
            yield search(pa.Table.from_batches(held))

    dealt = segments.repartition("key").sortWithinPartitions("key")
    return map_batches(dealt, run, "doc long, version long, start long, firsts long")


def remove_windows(marked: DataFrame, length: int) -> DataFrame:
    """Take all windows in ``marks`` but those marked as first out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, n_docs = block.words(WORDS), block.last - block.first
                lists = batch.column("marks").slice(block.first, n_docs)
                rows = np.repeat(np.arange(n_docs), pc.fill_null(lists.value_lengths(), 0).to_numpy(zero_copy_only=False))
                start, n, firsts = (lists.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
                at = words.offsets[rows] + start
                repeated = np.zeros(len(words.hashes) + 1, bool)
                for bit in range(int(n.max(initial=0))):
                    repeated[at[n > bit] + bit] = True
                for bit in range(int(firsts.max(initial=0)).bit_length()):
                    repeated[at[firsts >> bit & 1 == 1] + bit] = False
                # A word is covered if one of the windows that begin at it or just before is repeated.
                begun = np.concatenate([[0], np.cumsum(repeated[:-1])])
                place = np.arange(len(words.hashes))
                kept = begun[1:] == begun[np.maximum(place + 1 - length, 0)]
                n_kept = np.concatenate([[0], np.cumsum(kept)])
                owner = np.repeat(np.arange(n_docs), np.diff(words.offsets))
                more = kept & (n_kept[words.offsets[owner + 1]] > n_kept[1:])  # a space follows
                data, inside = np.append(block.data, np.uint8(0x20)), np.zeros(len(block.data) + 2, np.int64)
                data[words.ends[more]] = 0x20
                inside[words.starts[kept]] += 1
                inside[(words.ends + more)[kept]] -= 1
                inside = np.cumsum(inside)[:-1] > 0
                offsets = np.concatenate([[0], np.cumsum(inside)])[block.offsets]
                text = pa.LargeStringArray.from_buffers(n_docs, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside].tobytes()))
                n_words = np.diff(words.offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, n_docs), pa.array(n_words),
                        pa.array(n_words - np.diff(n_kept[words.offsets])), text.cast(pa.string()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return map_batches(marked, run, "doc_id long, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by one
    space, of every row.  A window has ``length`` words, from 9 to 50."""
    if not GRAM < length <= 50:
        raise ValueError("length must be from 9 to 50")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumns({"doc": F.coalesce("doc_id", F.lit(-(2**63))), "version": F.xxhash64("text")})
    document = ["doc", "version"]

    segments = materialize(find_segments(docs.select(*document, "text"), length), "segments")
    differ = (F.min("digest") != F.max("digest")) | F.max("inner")
    grams = segments.groupBy("gram").agg(F.count("*").alias("n_segments"), differ.alias("differ"))
    grams = materialize(grams.where("n_segments > 1 or differ").select("gram", "differ"), "grams")
    segments = materialize(segments.join(grams, "gram"), "shared-segments")

    origin = F.min(F.struct(*document, "start")).alias("origin")
    distinct = segments.groupBy("gram", "digest", "n", "differ").agg(origin).select("gram", "n", "differ", "origin.*")
    distinct = materialize(distinct, "distinct-segments")
    crowded = distinct.groupBy("gram").agg(F.count("*").alias("n_distinct")).where(F.col("n_distinct") > CROWDED)
    crowded = materialize(crowded.select("gram", F.lit(True).alias("crowded")), "crowded")
    wanted = distinct.where("differ").join(crowded, "gram", "left")
    segment = F.struct("start", "n", "gram", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    wanted = wanted.groupBy(*document).agg(F.collect_list(segment).alias("segments"))
    texts = docs.select(*document, "text").join(wanted, document)
    found = materialize(fetch_words(texts, length), "segment-words")
    windows = found.where("crowded").groupBy("key", "words").agg(origin).select("key", "words", "origin.*")
    found = found.where("not crowded").select(windows.columns).unionByName(windows)
    firsts = search_segments(found, length).unionByName(
        distinct.where("not differ").selectExpr(*document, "start", "shiftleft(1L, n) - 1 as firsts")
    )

    marks = segments.select(*document, F.struct("start", "n", F.lit(0).cast("long").alias("firsts")).alias("mark"))
    firsts = firsts.select(*document, F.struct("start", F.lit(0).alias("n"), "firsts").alias("mark"))
    marks = materialize(marks.unionByName(firsts).groupBy(*document).agg(F.collect_list("mark").alias("marks")), "marks")
    return remove_windows(docs.join(marks, document, "left").select("doc_id", "text", "marks"), length)


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    cleaned = remove_repeats(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
