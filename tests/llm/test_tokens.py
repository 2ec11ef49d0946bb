"""Token counts equal those of encoding each whole text at once."""

import os
import random

import pyarrow as pa
import pytest

from reelcart.llm import tokens
from reelcart.llm.tables import read_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Parts of texts made up for the test: odd white space, broken special tokens, other scripts.
PARTS = ["a", "B", "é", " ", "  ", "\n", "\t", " ", "　", "'s", "'", "1", "<|endoftext|>", "<|endof", "!?",
         "漢字", "😀", "\x1c", "\x85", "word ", " the", "\r\n", "\x00", "|"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.load_tokenizer(FILE)


def whole(tokenizer, texts):
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_short_texts(tokenizer):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 50))) for _ in range(3000)] + [None, ""]
    assert tokens.count_tokens(pa.array(texts), tokens.PieceCounter(tokenizer)).tolist() == whole(tokenizer, texts)


def test_chunks_splice_to_the_whole_count(tokenizer):
    draw = random.Random(4)
    for i in range(400):
        text = "".join(draw.choices(PARTS, k=draw.randint(50, 300)))
        if i % 4 == 0:  # a run without any boundary, longer than a chunk
            text = text[:40] + draw.choice("a !") * 300 + text
        got = tokens.count_long_text(tokenizer, text, chunk=draw.choice([20, 40, 90]), overlap=draw.choice([4, 8, 16]))
        assert got == whole(tokenizer, [text])[0]


def test_table(spark, tables, tokenizer):
    documents = read_texts(spark, tables, "documents")
    rows = {r.doc_id: r for r in tokens.token_counts(documents, FILE).collect()}
    texts = {r.doc_id: r.text for r in documents.select("doc_id", "text").collect()}
    assert {k: r.n_tokens for k, r in rows.items()} == dict(zip(texts, whole(tokenizer, texts.values())))
    assert all(r.n_bytes == len((texts[k] or "").encode()) and r.over_limit == (r.n_tokens > 512) for k, r in rows.items())


def test_long_and_empty(spark):
    text = "some words, and more " * 8000
    rows = spark.createDataFrame([(1, text, 0), (2, None, 0)], "doc_id int, text string, n_tokens int")
    assert [r.n_tokens for r in tokens.token_counts(rows, FILE).orderBy("doc_id").collect()] == whole(tokens.load_tokenizer(FILE), [text, ""])
    assert tokens.token_counts(rows.limit(0), FILE).count() == 0
