"""Every operator on odd rows and on an empty table."""

import os

import numpy as np
import pytest

from dialtone.llm import bpe, exact_dedup, line_dedup, near_dedup, ngram_lm, packing, pii, secrets, toxicity


def classifier():
    return toxicity.Classifier(np.array([5]), np.array([1.0]), -8.0)


def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


# Each with whether it returns the documents' own columns, and the rows it returns of the ten.
OPERATORS = {
    "exact": (exact_dedup.exact_duplicates, False, 10),
    "lines": (line_dedup.remove_repeated_lines, True, 10),
    "near": (near_dedup.near_duplicates, False, 10),
    "near_removed": (near_dedup.remove_near_duplicates, True, 7),
    "spans": (pii.personal_data_spans, False, 10),
    "masked": (pii.mask_personal_data, True, 10),
    "secrets": (secrets.find_secrets, False, 10),
    "packed": (packing.pack_documents, False, None),
    "language_model": (ngram_lm.score_documents, False, 10),
    "encoded": (lambda docs: bpe.encode_documents(docs, ranks()), False, 10),
    "toxicity": (lambda docs: toxicity.score(docs, classifier()), False, 10),
    "toxic_removed": (lambda docs: toxicity.remove_toxic(docs, classifier()), True, 10),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(odd_docs, no_docs, name):
    operator, same_columns, rows = OPERATORS[name]
    found = operator(odd_docs)
    if same_columns:
        assert found.columns == odd_docs.columns
    ids = [r.doc_id for r in found.collect()]
    assert set(ids) == {None, 1, 2, 3, 4, 5, 6} - ({6} if name == "near_removed" else set())
    assert rows is None or len(ids) == rows
    assert operator(no_docs).collect() == []
