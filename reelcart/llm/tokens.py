"""Exact token counts of whole texts, with long texts encoded in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcart.llm.tables import read_texts
from reelcart.llm.text import SPACED, prefix_hashes, span_hashes, text_slices

#: Texts of more bytes than this are encoded in chunks of this many characters.
CHUNK = 1 << 16
#: Characters that neighbouring chunks share at first; doubled until their tokens align.
OVERLAP = 256
#: Counts of word pieces that a Python worker remembers (16 bytes each) before it starts afresh.
REMEMBERED_PIECES = 6_000_000

#: First bytes of the UTF-8 characters that may be white space outside ASCII.
MAYBE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def load_tokenizer(path: str):
    """A tokenizer of the ``tokenizers`` library that encodes whole texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def word_starts(encoding) -> dict[int, int]:
    """Where in the text each pre-tokenized word starts, and the index of its first token."""
    words, offsets = encoding.word_ids, encoding.offsets
    return {offsets[i][0]: i for i in range(len(words)) if not i or words[i] != words[i - 1]}


def count_long_text(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text that is encoded in overlapping chunks, as if it were encoded whole.

    Splitting into words looks only forward. So where a word starts in the
    left chunk (which itself starts at a true word start) and also in the right
    chunk, both go on alike from there, and the chunks are spliced at that
    place. The end of the left chunk is left out, because cut words and cut
    special tokens may look different there. If no such place exists, the
    overlap is doubled, in the end up to the whole left chunk, which then grows.
    """
    margin = 2 + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    encode = lambda low, high: tokenizer.encode(text[low:high], add_special_tokens=False)
    total, low, high, counted_from = 0, 0, min(chunk, len(text)), 0
    left = encode(low, high)
    while high < len(text):
        places, shared = word_starts(left), overlap
        while True:
            begin = high - shared
            if begin <= low:
                high = min(high + chunk, len(text))
                left = encode(low, high)
                break
            end = min(begin + max(chunk, 2 * shared), len(text))
            right = encode(begin, end)
            common = [p + begin for p in word_starts(right)
                      if p and p + begin < high - margin and places.get(p + begin - low, -1) > counted_from]
            if common:
                total += places[common[0] - low] - counted_from
                counted_from = word_starts(right)[common[0] - begin]
                left, low, high = right, begin, end
                break
            shared *= 2
    return total + len(left) - counted_from


def piece_starts(data: np.ndarray, offsets: np.ndarray, special: bytes = b"") -> np.ndarray:
    """Places where texts fall into pieces that are tokenized independently of each other.

    A byte-level tokenizer attaches a space to the word behind it, so a word
    always ends where ASCII white space follows a character that is not white
    space itself. A word also ends between an ASCII letter and ASCII
    punctuation, unless that character occurs in a ``special`` token.
    """
    punctuation = np.zeros(256, dtype=bool)
    punctuation[[c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c not in special]] = True
    letter = np.zeros(256, dtype=bool)
    letter[[c for c in range(0x41, 0x7B) if chr(c).isalpha()]] = True
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[1:-1] = ~SPACED[data[1:]] & (data[:-1] > 0x20)
    for lead in MAYBE_SPACE_LEADS:
        at = np.flatnonzero(data == lead)
        for length in (2, 3):
            cut[np.minimum(at + length, len(data))] = False
    cut[1:-1] |= letter[data[:-1]] & punctuation[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class PieceCounter:
    """Token counts of pieces of text; those seen before, which are most, are looked up by their hash."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.special = "".join(t.content for t in tokenizer.get_added_tokens_decoder().values()).encode()
        self.keys = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int32)

    def lookup(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        ends = np.append(starts[1:], len(data))
        names, where, back = np.unique(
            span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, names)
        found = np.zeros(len(names), dtype=bool)
        inside = at < len(self.keys)
        found[inside] = self.keys[at[inside]] == names[inside]
        counts = np.zeros(len(names), np.int32)
        counts[found] = self.counts[at[found]]
        raw, new = data.tobytes(), np.flatnonzero(~found)
        pieces = [raw[low:high].decode() for low, high in zip(starts[where[new]].tolist(), ends[where[new]].tolist())]
        counts[new] = [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        if len(self.keys) > REMEMBERED_PIECES:
            self.keys, self.counts = names, counts
        else:
            self.keys = np.insert(self.keys, at[new], names[new])
            self.counts = np.insert(self.counts, at[new], counts[new])
        return counts[back]


def count_tokens(texts: pa.Array, counter: PieceCounter) -> np.ndarray:
    """Tokens of each text; those of more than ``CHUNK`` bytes are encoded in overlapping chunks."""
    out = np.zeros(len(texts), dtype=np.int64)
    long = pc.fill_null(pc.greater(pc.binary_length(texts), CHUNK), False)
    for row, data, offsets in text_slices(pc.if_else(long, "", texts)):
        starts = piece_starts(data, offsets, counter.special)
        total = np.append(0, np.cumsum(counter.lookup(data, starts)))
        out[row: row + len(offsets) - 1] = np.diff(total[np.searchsorted(starts, offsets)])
    for row in np.flatnonzero(long.to_numpy(zero_copy_only=False)):
        out[row] = count_long_text(counter.tokenizer, texts[row].as_py())
    return out


@lru_cache(maxsize=2)
def piece_counter(tokenizer_file: str) -> PieceCounter:
    """One counter per Python worker, kept from task to task."""
    return PieceCounter(load_tokenizer(tokenizer_file))


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``doc_id, text``.

    Counts are those of the whole text in the ``tokenizers`` library with its
    defaults for special strings, without added begin or end tokens. NULL
    counts as empty: 0 bytes and 0 tokens. Other columns are ignored, repeated
    rows are counted each, and an empty table gives an empty result. The file
    must be a byte-level BPE tokenizer without normalizer, and readable at the
    same path on every executor.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(tokenizer_file)
        for batch in batches:
            doc_id, text, n_bytes = batch.columns
            n_tokens = pa.array(count_tokens(text, counter))
            yield pa.RecordBatch.from_arrays([doc_id, n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = documents.select("doc_id", "text", n_bytes).mapInArrow(
        count, f"doc_id {key}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each document under the byte-level vocabulary in the folder ``TOKENIZER_DIR``."""
    return token_counts(read_texts(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
