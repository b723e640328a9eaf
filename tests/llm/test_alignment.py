"""Token alignment against the tokenizers' own libraries and a plain merge, on made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dialtone.llm.alignment import Aligner, PairEncoder, align_documents, common, merge_path, pa
from dialtone.llm.encoders import byte_characters

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
FIRST, SECOND = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
FIRST.encode_special_tokens = True
SPELL = {shown: b for b, shown in byte_characters().items()}
ALIGNER = Aligner(PairEncoder(BYTE_LEVEL, PIECES))


def plain(text):
    """Groups of first and second ids; none if the text can't be spelled."""
    if not text:
        return []
    whole = (" " + text).encode()
    first = FIRST.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(SPELL[c] for c in token)) for i, token in zip(first.ids, first.tokens)]
    b = []
    for i in SECOND.encode(text):
        piece = SECOND.id_to_piece(i)
        b.append((i, bytes([int(piece[1:-1], 16)]) if SECOND.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
        return []
    groups, size = [([], [])], [0, 0]
    a, b = a[::-1], b[::-1]
    while a or b:
        side = 0 if size[0] <= size[1] else 1
        i, token = (a, b)[side].pop()
        groups[-1][side].append(i)
        size[side] += len(token)
        if size[0] == size[1] and (a or b):
            groups.append(([], []))
    return groups


def digest(groups):
    written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    return hashlib.sha256(written.encode()).hexdigest() if groups else ""


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from("  \n\t\x1f\0'aAeé1.▁")), max_size=4))
def test_any_texts_align_as_by_the_libraries(texts):
    (n_a, n_b, n_groups), digests, _, _ = ALIGNER.align(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        groups = plain(text)
        assert (n_a[i], n_b[i]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (n_groups[i], digests[i]) == (len(groups), digest(groups))


@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)), st.integers(1, 9))
def test_pieces_of_a_merge(a, b, work):
    a, b = (np.array(sorted(x), dtype=np.int64) for x in (a, b))
    i, j = merge_path(a, b, work)
    assert (np.diff(i) + np.diff(j) <= work + 1).all()
    at_a, at_b = common(a, b, work)
    assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_counts_over_the_corpus(spark):
    texts = ["the cat", "the dog and the cat", "", None, "a▁b", "unbelievable  spaces ", "word " * 40_000, "the cat"]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string")
    links = {i: [(a[-1], b[-1]) for a, b in plain(text)] for i, text in enumerate(texts)}
    count = Counter(link for own in links.values() for link in own)
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(highest.get(b, 0), n)
    found = {r.doc_id: r for r in align_documents(docs, BYTE_LEVEL, PIECES).collect()}
    assert len(found) == len(texts)
    for i, own in links.items():
        r = found[i]
        assert (r.n_links, r.n_groups, r.groups_sha256) == (len(own), len(own), digest(plain(texts[i])))
        assert r.count_sum == sum(count[link] for link in own)
        assert r.n_best == sum(count[link] == highest[link[1]] for link in own)
    assert align_documents(docs.limit(0), BYTE_LEVEL, PIECES).collect() == []
