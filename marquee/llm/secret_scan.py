"""Credentials left in texts, with false findings removed by a random forest.

Candidates are access keys of a published form, the user and password in an
address, whatever is assigned to a name such as ``password``, and in the rest of
the text long runs of code-like characters that hold a digit.  The forest judges each by its length, the changes between kinds of characters, how much of
it dictionary words cover, marks of paths and addresses, and the words around
it.  It learns from labelled findings; where none are given, those are taken
that a published format or their own form settles, such as access keys of known
services on one side and mail addresses, network addresses and plain numbers on
the other.

Null and empty texts hold no candidates.  A candidate that a text repeats is
reported at each place; repeated rows get equal results.  Without findings of
both kinds to learn from, only those that a published format settles are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import map_batches, read_table
from marquee.sources.store import materialize

RUN = re.compile(r"(?<![A-Za-z0-9+/_.@:-])(?=[A-Za-z+/_.@:-]*[0-9])[A-Za-z0-9+/_.@:-]{12,}={0,2}")
WORD = re.compile(r"[^\W\d_]+")
#: Published forms of access keys.
SECRET_FORMS = [
    r"AKIA[0-9A-Z]{16}",
    r"gh[pousr]_[A-Za-z0-9]{36}",
    r"xox[abprs]-[A-Za-z0-9-]{10,}",
    r"AIza[A-Za-z0-9_-]{35}",
    r"[sr]k_live_[A-Za-z0-9]{16,}",
]
#: Names that values are assigned to when they are secret.
SECRET_NAMES = ["password", "passwd", "token", "secret", "apikey", "api_key"]
#: Such a name and what stands between it and its value.
ASSIGNED = rf"(?:{'|'.join(SECRET_NAMES)})\\?[\"']?[ \t]*(?:=>|[=:]+)[ \t]*"
#: What settles where a secret starts and ends; the first group that matched is the secret.
MARKED = [
    re.compile(f"({'|'.join(SECRET_FORMS)})"),
    re.compile(r"://([^\s/@:\"'<>]*:[^\s/\"'<>]+)@"),
    re.compile(rf"(?i:{ASSIGNED})(?:\\?\"([^\"\n]+?)\\?\"|'([^'\n]+)'|([^\s\"']*[^\s\"'.,;:)\]}}>]))"),
]
#: Forms that settle that a candidate is no secret: mail and network addresses, numbers, dates, links.
PLAIN_FORMS = [r"[^@]+@[^@]+\.[a-z]+\.?", r"[0-9.:/-]+", r"https?://.*", r"[a-z]+(?:[./-][a-z]+)+[0-9.]*"]
AROUND = 24  # characters looked at on either side
WORD_CLASSES = 32


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates of ``text`` start and end, in order."""
    marked = []
    for start, end in sorted(m.span(m.lastindex) for form in MARKED for m in form.finditer(text)):
        if marked and start < marked[-1][1]:
            marked[-1] = marked[-1][0], max(end, marked[-1][1])
        else:
            marked.append((start, end))
    # Runs are looked for in what is left, where a blank stands for each of these and the @ after it.
    parts, at = [], 0
    for start, end in marked:
        end += text.startswith("@", end)
        parts += [text[at:start], " " * (end - start)]
        at = end
    return sorted([*marked, *(m.span() for m in RUN.finditer("".join([*parts, text[at:]])))])


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``candidate`` and the text ``before`` and ``after``
    it, for every candidate in ``docs``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "candidate", "before", "after"]
        for batch in batches:
            rows = [
                (doc_id, start, text[start:end], text[max(0, start - AROUND) : start], text[end : end + AROUND])
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                for start, end in candidate_spans(text or "")
            ]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, find, "doc_id long, start long, candidate string, before string, after string")


def in_address() -> Column:
    """Whether a candidate is the user and password of an address."""
    return F.col("before").endswith("://") & F.col("after").startswith("@")


def certain() -> Column:
    """Whether a published form or its place in an address makes a candidate a secret."""
    return F.col("candidate").rlike("|".join(SECRET_FORMS)) | in_address()


def settled_label() -> Column:
    """1 for candidates that are certainly secrets, 0 for those certainly none."""
    whole = lambda forms: F.col("candidate").rlike(f"^(?:{'|'.join(forms)})$")
    assigned = F.lower("before").rlike(rf"{ASSIGNED}(?:\\?[\"'])?$")
    # Words assigned without quotes may be prose, as in "the secret: patience".
    word = F.col("candidate").rlike(r"\s") | (F.col("candidate").rlike(r"^\p{L}+$") & ~F.col("before").rlike("[\"']$"))
    return F.when(certain() | (assigned & ~word), 1).when(~assigned & whole(PLAIN_FORMS), 0)


def _kind(candidate: str) -> np.ndarray:
    codes = np.frombuffer(candidate.encode(), np.uint8)
    return np.select([(codes >= 48) & (codes < 58), (codes >= 65) & (codes < 91), (codes >= 97) & (codes < 123)], [0, 1, 2], 3)


def describe(candidate: str, before: str, after: str, dictionary: frozenset[str]) -> np.ndarray:
    """The numbers that the forest judges a candidate by."""
    kinds, n = _kind(candidate), len(candidate)
    changes = np.bincount(4 * kinds[:-1] + kinds[1:], minlength=16) / max(n - 1, 1)
    covered = sum(len(w) for w in WORD.findall(candidate) if w.lower() in dictionary) / n
    hexadecimal = sum(c in "0123456789abcdefABCDEF" for c in candidate) / n
    path = [candidate.count(c) for c in "/.@:-_"]
    words = np.zeros(WORD_CLASSES)
    for word in WORD.findall(before.lower())[-2:] + WORD.findall(after.lower())[:1]:
        words[sum(word.encode()) % WORD_CLASSES] = 1
    assigned = before.rstrip("\"' ").endswith(("=", ":"))
    return np.concatenate([[n, len(set(candidate)) / n, covered, hexadecimal, assigned], path, changes, words])


def with_features(findings: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    @F.udf("array<double>")
    def features(candidate, before, after):
        return describe(candidate, before, after, dictionary).tolist()

    return findings.withColumn("features", array_to_vector(features("candidate", "before", "after")))


def training_sample(labelled: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` distinct findings of each label, in the order of a
    hash, and as many of all published forms together, an equal share of each."""
    columns = ["candidate", "before", "after", "label"]
    distinct = materialize(labelled.select(columns).distinct(), "distinct-findings")
    first = lambda rows, n: rows.orderBy(F.xxhash64("candidate", "before", "after"), *columns).limit(n)
    sample = first(distinct.where("label = 0"), per_class).union(first(distinct.where("label = 1"), per_class))
    for form in SECRET_FORMS:
        of_form = distinct.where((F.col("label") == 1) & F.col("candidate").rlike(form))
        sample = sample.union(first(of_form, per_class // len(SECRET_FORMS)))
    return materialize(sample.distinct(), "findings")


def fit(labelled: DataFrame, per_class: int = 4000, n_words: int = 2000):
    """A forest and its dictionary, learnt from ``candidate``, ``before``,
    ``after`` and ``label``.  None without both labels."""
    sample = training_sample(labelled, per_class)
    rows = sample.collect()  # at most 3 * per_class short rows
    if len({row["label"] for row in rows}) < 2:
        return None
    words = Counter(w for row in rows for w in {*WORD.findall(row["before"].lower())[1:], *WORD.findall(row["after"].lower())[:-1]})
    dictionary = frozenset(w for w, n in words.most_common(n_words) if len(w) > 3)
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=5)
    training = with_features(sample, dictionary).select("features", F.col("label").cast("double").alias("label"))
    return forest.fit(training), dictionary


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, least_score: float = 0.5) -> DataFrame:
    """``doc_id``, ``start``, ``candidate`` and ``score`` of every secret in
    ``docs``; what is certainly one scores 1 whatever the forest says."""
    candidates = materialize(find_candidates(docs), "candidates")
    if labelled is None:
        labelled = candidates.withColumn("label", settled_label()).where("label is not null")
    learnt = fit(labelled)
    if learnt is None:
        scored = candidates.withColumn("score", F.coalesce(settled_label(), F.lit(0)).cast("double"))
    else:
        forest, dictionary = learnt
        judged = forest.transform(with_features(candidates, dictionary))
        scored = judged.withColumn("score", F.when(certain(), 1.0).otherwise(vector_to_array("probability")[1]))
    return scored.where(F.col("score") >= least_score).select("doc_id", "start", "candidate", "score")


def redact(docs: DataFrame, secrets: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark`` and ``n_chars`` as long as
    the text; all other rows stay as they are."""
    name = "found"
    while name in map(str.lower, docs.columns):
        name += "_"
    found = secrets.groupBy("doc_id").agg(F.collect_set(F.struct("start", F.col("candidate").alias("s"))).alias(name))
    joined = docs.join(materialize(found, "secrets"), "doc_id", "left")

    def blank(text: Column, secret: Column) -> Column:
        start, length = secret["start"].cast("int"), F.length(secret["s"])
        after = F.substr(text, start + length + 1)
        # Texts that share a doc_id have their secrets at different places.
        there = F.substr(text, start + 1, length) == secret["s"]
        return F.when(there, F.concat(F.substr(text, F.lit(1), start), F.lit(mark), after)).otherwise(text)

    # Each at its own place, as a short password may be part of ordinary words; last ones first, which keeps the places.
    text = F.aggregate(F.reverse(F.array_sort(name)), F.col("text"), blank)
    # Long ones go wherever else they stand, such as inside a link; longer ones first, since one may be part of another.
    long = F.array_distinct(F.filter(name, lambda f: (F.length(f["s"]) >= 12) & f["s"].rlike("[0-9]"))["s"])
    long = F.reverse(F.array_sort(F.transform(long, lambda s: F.struct(F.length(s).alias("n"), s.alias("s")))))
    text = F.aggregate(long, text, lambda text, s: F.replace(text, s["s"], F.lit(mark)))
    changed = {"text": F.when(F.col(name).isNull(), F.col("text")).otherwise(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.length(text).cast("long"))
    return joined.withColumns(changed).select(docs.columns)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every secret in the documents: where it starts, its length and a digest
    that tells equal secrets apart without showing them."""
    found = find_secrets(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", "start", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("secret_sha256"), "score"
    )
