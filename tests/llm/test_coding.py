"""Encoders against the tokenizers library, and exact round trips."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.config import run_folder
from marquee.llm import bpe, token_files

# Made up for the test: white space of all kinds, special tokens, long runs and mixed scripts.
ODD_TEXTS = [
    None, "", "a\x1cb \x1d c", "<|endoftext|>x <|endoftext|><|endoft <|ENDOFTEXT|>", "  a   b\n\n c \n d\t\te", " ",
    "　 x  y\x85\x85a", "don't I'LL we'll 's. No, 12a½x², \"end.\")", "=-" * 3000, " " * 3000 + "x", "日本語" * 500, "é ́x",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "clash") for i, text in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[4], "again"), (3, ODD_TEXTS[4], "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_transducer_equals_the_library_on_random_streams():
    path = bpe.default_tokenizer("byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), bpe.ByteBpe(path)
    parts = ["the", "ing", "tion", "-", "--", "=", "an", "th", "e", " ", "\n", "é", "Ã", "Â"]
    random.seed(3)
    texts = ["".join(random.choices(parts, k=random.choice([5, 40, 2500]))) for _ in range(150)]
    for text, ids in zip(texts, own.encode_batch(texts)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids, step=7) == text


def test_round_trip_table(docs):
    library = Tokenizer.from_file(bpe.default_tokenizer("byte_bpe_50k.json"))
    coded = bpe.round_trip(docs, bpe.default_tokenizer("byte_bpe_50k.json")).collect()
    texts = sorted(r["text"] or "" for r in docs.collect())
    assert sorted(r["decoded"] for r in coded) == texts
    for row in coded:
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(row["decoded"], add_special_tokens=False).ids


def test_pack_and_unpack_every_width():
    ranks = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        assert token_files.unpack(*token_files.pack(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_token_files_keep_order_and_ids(spark, docs):
    path = bpe.default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_files(docs, run_folder(spark, "test-tokens"), path, end_id=2)
    read = sorted(token_files.read_files(files).collect(), key=lambda r: r["start"])
    wanted = [(r["doc_id"], [*library.encode(r["text"] or "", add_special_tokens=False).ids, 2]) for r in docs.collect()]
    assert sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in read) == sorted(wanted)
    assert [r["doc_id"] for r in read] == sorted(r["doc_id"] for r in read)
    assert [r["start"] for r in read] == [sum(x["n_tokens"] for x in read[:i]) for i in range(len(read))]


def test_words_that_normalising_parts():
    path = bpe.default_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    words = ["before", "İstanbul", "\u0958\u0932\u092e", "\u0958\u0932", "\ufb2a\u05dc", "x1", "after", *(f"word{c}" for c in "abcdefgh" * 9)]
    assert token_files.WordEncoder(path)(words) == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_no_documents(spark, docs):
    none = docs.where("doc_id < 0")
    assert bpe.round_trip(none, bpe.default_tokenizer("byte_bpe_50k.json")).count() == 0
    files = token_files.write_files(none, run_folder(spark, "test-tokens"), bpe.default_tokenizer("word_bpe_49k.json"), 2)
    assert token_files.read_files(files).count() == 0
