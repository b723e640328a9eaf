"""Removed passages against a search through all windows, on made-up texts."""

import hashlib
import random

import pytest

from dialtone.llm.passages import remove_repeated_passages


def plain(texts, size):
    """Kept words of each of ``(id, text)``."""
    words = [(i, (text or "").split()) for i, text in texts]
    first = {}
    for i, own in words:
        for k in range(len(own) - size + 1):
            window = tuple(own[k : k + size])
            first[window] = min(i, first.get(window, i))
    for i, own in words:
        gone = {
            k + j for k in range(len(own) - size + 1) if first[tuple(own[k : k + size])] < i for j in range(size)
        }
        yield i, own, [w for k, w in enumerate(own) if k not in gone]


@pytest.mark.parametrize("size, anchor", [(13, 5), (4, 2), (3, 3)])
def test_equals_a_search_through_all_windows(spark, size, anchor):
    rng = random.Random(size)
    vocabulary = ["a", "A", "b", "cc", "the", "é"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randrange(1, 60))] for _ in range(25)]
    texts = []
    for i in range(300):
        parts = [rng.choice([rng.choice(passages), [f"w{rng.randrange(99)}"], ["a"] * rng.randrange(30)]) for _ in range(5)]
        texts.append((i, rng.choice([" ", "\n", " \t"]).join(w for part in parts for w in part)))
    texts += [(300 + i, text) for i, text in rng.choices(texts, k=50)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(7)
    found = sorted(remove_repeated_passages(docs, size, anchor).collect())
    expected = sorted(
        (i, len(own), len(own) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest(), " ".join(kept))
        for i, own, kept in plain(texts, size)
    )
    assert [tuple(r) for r in found] == expected
    assert any(r.n_removed for r in found) and any(not r.n_removed for r in found)


def test_odd_rows(odd_docs, no_docs):
    found = {(r.doc_id, r.n_words): r.n_removed for r in remove_repeated_passages(odd_docs, 5, 2).collect()}
    # The same text under another id goes; the same id or none takes nothing from its like.
    assert found[1, 7] == 0 and found[6, 7] == 7 and found[None, 5] == 0
    assert found[2, 0] == found[3, 0] == found[4, 0] == 0 and found[5, 50_001] == 0
    assert remove_repeated_passages(odd_docs).count() == odd_docs.count()
    assert remove_repeated_passages(no_docs).collect() == []
