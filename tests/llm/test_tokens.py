"""Encoding and packing against the tokenizers' own libraries, on small made-up texts."""

import hashlib
import os
import unicodedata
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialtone.llm.bpe import encode_documents
from dialtone.llm.encoders import BYTE_LEVEL_PATTERN, ByteLevelEncoder, WordVocabularyEncoder, pa, read_ranks
from dialtone.llm.packing import best_fit_decreasing, fewest_bins, pack_documents

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
TEXTS = ["", None, " a", "a ", "  a  b \n c\td", "don't WE'LL 12345 ½²", "ΣΑΣ ΟΔΟΣ. İ ß é", "a" * 999, " " * 99, "日本語 テスト", "<|endoftext|>"]


def library():
    return tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def test_ids_and_round_trip(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoding = library()
    for r in encode_documents(docs, RANKS).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == encoding.encode_ordinary(text) and r.decoded == text and r.n_tokens == len(r.ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, r.ids)).encode()).hexdigest()


BYTE_LEVEL, LIBRARY = ByteLevelEncoder(read_ranks(RANKS)), library()
WORD_LEVEL, WORD_LIBRARY = WordVocabularyEncoder(WORDS), Tokenizer.from_file(WORDS)
WORD_LIBRARY.encode_special_tokens = True


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8", exclude_categories=["Cs"]) | st.sampled_from(" \n\t'aAeé1.")), max_size=4))
def test_any_texts_encode_as_by_the_libraries(texts):
    for encoder, expected in (
        (BYTE_LEVEL, LIBRARY.encode_ordinary),
        (WORD_LEVEL, lambda x: WORD_LIBRARY.encode(x, add_special_tokens=False).ids),
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(map(expected, texts))


def test_characters_that_python_does_not_know():
    texts = [f"a{chr(i)}B {chr(i)} é" for i in range(0x110000) if unicodedata.category(chr(i)) == "Cn"][::60]
    texts += [f"x{chr(i)}Y" for i in (0x1C89, 0x1C8A, 0xA7CB, 0xA7DC, 0x105C0, 0x10D50, 0x16D40, 0x1E5D0)]
    ids, offsets = WORD_LEVEL.encode(pa.array(texts))
    expected = WORD_LIBRARY.encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [x.ids for x in expected]


def test_packed_documents_are_whole(spark):
    texts = [*TEXTS, "many words here " * 40]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, WORDS, capacity=50).collect()
    for i, text in enumerate(texts):
        ids = np.array([*WORD_LIBRARY.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length) for r in own] == [(a, min(50, len(ids) - a)) for a in range(0, len(ids), 50)]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[a : a + 50].tobytes()) for a in range(0, len(ids), 50)]
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        ends = np.cumsum([0, *(n for _, n in own)])
        assert [a for a, _ in own] == ends[:-1].tolist() and ends[-1] <= 50


@given(st.lists(st.integers(1, 20), max_size=40))
def test_the_bound_is_never_above_a_packing(lengths):
    lengths = np.array(lengths, dtype=np.int64)
    bins, _ = best_fit_decreasing(lengths, 20)
    used = len(set(bins.tolist()))
    assert -(-lengths.sum() // 20) <= fewest_bins(lengths, 20) <= used


def test_the_bound_sees_more_than_the_sum():
    # No two of these fit together.
    assert fewest_bins(np.array([11] * 6), 20) == 6
    assert fewest_bins(np.array([7] * 6), 20) == 3
