"""Divergences between sources against a plain version with Python's integers."""

import random
import re
from collections import Counter, defaultdict

from marquee.llm import divergence

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((t or "", l or "", s or "") for t, l, s, *_ in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text)]
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    for (lang, source), mine in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        whole = sum((c for (l, _), c in counts.items() if l == lang), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept))
        f = lambda c, o, t: (share(c, t) - share(o, t)) ** 2 // share(o, t)
        pairs = [(-sum(f(mine, o, t) for t in kept), s) for (l, s), o in counts.items() if l == lang and s != source]
        terms = [(-f(mine, whole, t), t) for t in kept if mine[t] and share(mine, t) > share(whole, t)]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            for rank, (value, item) in enumerate(found, 1):
                yield lang, source, part, item, -value, rank


def test_equal_to_the_plain_version(spark):
    random.seed(7)
    words = ["Über", "über", "the", "The", "a1b", "x", "l'eau", "ß", "数", *(a + b for a in "abcdef" for b in "xyz")]
    texts = [None, "", "12 !", *(" ".join(random.choices(words, k=random.randint(1, 40))) for _ in range(60))]
    rows = [(t, random.choice(["en", "de", None]), random.choice(["s1", "s2", "S3", "é", "", None, "s10"]), "item") for t in texts]
    rows += [("rare words only", "fr", "s1", "x"), ("other ones", "fr", "s2", "x"), (None, "it", "s1", "x"), *rows[-2:]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, item string").repartition(3)
    got = sorted(map(tuple, divergence.audit_sources(docs, cell_sources=2, cell_terms=8).collect()))  # several cells along each edge
    assert got == sorted(expected(rows))
    assert divergence.audit_sources(docs.where("lang = 'none'")).count() == 0
