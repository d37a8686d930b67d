"""How far the sources of a language differ in their use of words.

Every source has a smoothed share of each term of its language.  The divergence of
a source from another, or from its whole language, is the sum over the terms of
the squared difference of shares, relative to the other's share.  Shares are whole
billionths and all sums are exact.

All sources are compared with each other in a cube of tasks.  A task owns a cell:
two blocks of sources and one block of terms.  It gets copies of the two slices of
the counts, sums the divergences of all its pairs over its terms, and these partial
sums are added up along the terms.  No task grows with the corpus.

Null texts, languages and sources count as empty ones.  A source without terms
still takes part, with equal shares for all terms; in a language where no term is
frequent enough, all divergences are 0.  Repeated rows count as documents of their
own.  An empty table has no sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import TextBlock, fold_table, map_batches, read_table, text_blocks
from marquee.operators.ranking import sorted_index, top_k
from marquee.sources.store import materialize

SCALE = 1_000_000_000
#: Pairs of source and term that a task holds before it passes them on.
MOST_PAIRS = 1 << 20
#: Words of ASCII letters and all characters outside ASCII, A-Z in lower case.
LETTERS = fold_table({*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)})


def _terms_of(block: TextBlock, group_of: np.ndarray) -> tuple[np.ndarray, pa.Array, tuple[np.ndarray, ...]]:
    """The hashes and texts of the terms of a block; and source, term (its place
    there), occurrences and documents for each pair of these."""
    words = block.words(LETTERS)
    hashes, first, term = np.unique(words.hashes, return_index=True, return_inverse=True)
    size = max(1, len(hashes))
    doc = np.repeat(np.arange(block.first, block.last), np.diff(words.offsets))
    in_doc, n = np.unique(doc * size + term, return_counts=True)
    keys, at = np.unique(group_of[in_doc // size] * size + in_doc % size, return_inverse=True)
    # The text of each term is gathered from its first place.
    sizes = (words.ends - words.starts)[first]
    ends = np.cumsum(sizes)
    taken = np.repeat(words.starts[first] - ends + sizes, sizes) + np.arange(sizes.sum())
    data = (LETTERS[block.data[taken]] - 1).astype(np.uint8).tobytes()
    offsets = np.concatenate([[0], ends]).astype(np.int32).tobytes()
    texts = pa.StringArray.from_buffers(len(hashes), pa.py_buffer(offsets), pa.py_buffer(data))
    return hashes, texts, (keys // size, keys % size, np.bincount(at, n, len(keys)), np.bincount(at, minlength=len(keys)))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source has each term, and in how many documents, for some
    blocks together."""

    def add_up(found: list, langs: pa.DictionaryArray, sources: pa.DictionaryArray) -> pa.RecordBatch:
        hashes, first, place = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_inverse=True)
        before = np.cumsum([0, *(len(f[0]) for f in found)])
        term = place[np.concatenate([f[2][1] + k for f, k in zip(found, before)])]
        group, n, n_docs = (np.concatenate([f[2][k] for f in found]) for k in (0, 2, 3))
        keys, at = np.unique(group * max(1, len(hashes)) + term, return_inverse=True)
        group, term = np.divmod(keys, max(1, len(hashes)))
        columns = [c.dictionary.take(pa.array(k)) for c, k in zip((langs, sources), np.divmod(group, len(sources.dictionary)))]
        columns.append(pa.concat_arrays([f[1] for f in found]).take(pa.array(first)).take(pa.array(term)))
        columns += [pa.array(np.bincount(at, x, len(keys)).astype(np.int64)) for x in (n, n_docs)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "n_docs"])

    for batch in batches:
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        codes = [c.indices.to_numpy(zero_copy_only=False).astype(np.int64) for c in (langs, sources)]
        group_of, found = codes[0] * len(sources.dictionary) + codes[1], []
        for block in text_blocks(batch.column("text")):
            found.append(_terms_of(block, group_of))
            if sum(len(f[2][0]) for f in found) > MOST_PAIRS:
                yield add_up(found, langs, sources)
                found = []
        if found:
            yield add_up(found, langs, sources)


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share, in billionths, of a term that occurs ``n`` times."""
    exact = lambda c: c.cast("decimal(19,0)")
    whole = F.call_function("div", exact(n + 1) * F.lit(SCALE).cast("decimal(10,0)"), exact(total + n_terms))
    return 1 + F.when(n_terms > 0, whole).otherwise(0)


def difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def compare_cell(cell: pd.DataFrame, block_size: int) -> pd.DataFrame:
    """Partial divergences of each source of one block from each of the other.

    A row without a ``term`` gives a source's share of terms that it lacks; the
    others give its shares of the terms that it has."""
    default = cell["term"].isna()
    heads = cell[default].sort_values("number")
    numbers = heads["number"].to_numpy()
    shares = np.repeat(heads["p"].to_numpy()[:, None], int(heads["n_terms"].iloc[0]), axis=1)
    held = cell[~default]
    shares[np.searchsorted(numbers, held["number"]), held["term"].to_numpy(np.int64)] = held["p"]
    sides = [numbers // block_size == cell[c].iloc[0] for c in ("low", "high")]
    parts = []
    for one, other in [sides] if (sides[0] == sides[1]).all() else [sides, sides[::-1]]:
        for number, p in zip(numbers[one], shares[one]):
            value = ((p - shares[other]) ** 2 // shares[other]).sum(axis=1)
            parts.append(pd.DataFrame({"number": number, "other": numbers[other], "value": value}))
    parts = pd.concat(parts)
    parts = parts[parts["number"] != parts["other"]]
    return parts.assign(lang=cell["lang"].iloc[0])[["lang", "number", "other", "value"]]


def audit_sources(
    docs: DataFrame, least_docs: int = 3, top_terms: int = 200, cell_sources: int = 32, cell_terms: int = 4096
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` has the divergence from every other source of the language; part
    ``term`` the terms that set the source apart most from its language, of those
    that it uses more.  Terms count if ``least_docs`` documents of the language
    hold them.  A cell has blocks of ``cell_sources`` sources and ``cell_terms`` terms."""
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = map_batches(docs, _count_terms, "lang string, source string, term string, n long, n_docs long")
    counts = materialize(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "term-counts")

    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("n_docs").alias("n_docs"))
    terms = materialize(sorted_index(terms.where(F.col("n_docs") >= least_docs).drop("n_docs"), ["lang", "term"], "at"), "terms")
    langs = terms.groupBy("lang").agg(F.min("at").alias("first"), F.count("*").alias("n_terms"), F.sum("in_lang").alias("lang_total"))
    langs = materialize(langs, "langs")
    counts = materialize(counts.drop("n_docs").join(terms, ["lang", "term"]), "kept-counts")

    sources = docs.select("lang", "source").distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = sources.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    sources = materialize(sorted_index(sources, ["lang", "source"], "source_at"), "sources")
    first = sources.groupBy("lang").agg(F.min("source_at").alias("first_source"), F.count("*").alias("n_sources"))
    sources = materialize(sources.join(first, "lang").withColumn("number", F.col("source_at") - F.col("first_source")), "numbered")

    columns = [F.col(c) for c in ("total", "n_terms")]
    held = counts.join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), *columns))
    by_term = held.withColumn("q", share(F.col("in_lang"), F.col("lang_total"), F.col("n_terms"))).where("p > q")
    by_term = by_term.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), difference(F.col("p"), F.col("q")).alias("value"))

    place = F.col("at") - F.col("first")
    slices = held.select("lang", "number", "n_sources", F.floor(place / cell_terms).alias("block"), (place % cell_terms).alias("term"), "p", F.lit(0).alias("n_terms"))
    blocks = F.sequence(F.lit(0), F.floor(F.greatest(F.col("n_terms") - 1, F.lit(0)) / cell_terms))
    heads = sources.select("lang", "number", "n_sources", F.explode(blocks).alias("block"), share(F.lit(0), *columns).alias("p"), "n_terms")
    size = F.least(F.col("n_terms") - F.col("block") * cell_terms, F.lit(cell_terms)).cast("int")
    slices = slices.unionByName(heads.withColumn("n_terms", size).withColumn("term", F.lit(None).cast("long")))
    own = F.floor(F.col("number") / cell_sources)
    partners = F.sequence(F.lit(0), F.floor((F.col("n_sources") - 1) / cell_sources))
    cells = slices.withColumn("own", own).withColumn("partner", F.explode(partners))
    cells = cells.withColumns({"low": F.least("own", "partner"), "high": F.greatest("own", "partner")})
    cells = cells.select("lang", "low", "high", "block", "number", "term", "p", "n_terms").groupBy("lang", "low", "high", "block")
    pairs = cells.applyInPandas(lambda cell: compare_cell(cell, cell_sources), "lang string, number long, other long, value long")
    pairs = pairs.groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "number", "source")
    others = names.select("lang", F.col("number").alias("other"), F.col("source").alias("item"))
    pairs = pairs.join(names, ["lang", "number"]).join(others, ["lang", "other"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order, by = [F.desc("value"), F.col("item")], ["lang", "source"]
    ranked = top_k(by_term, top_terms, order, by).unionByName(top_k(pairs, 2**31 - 1, order, by))
    return ranked.select("lang", "source", "part", "item", "value", F.col("rank").cast("int"))


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """The divergences between the sources of all documents."""
    return audit_sources(read_table(spark, root, "documents"))
