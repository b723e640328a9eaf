"""Encoding texts with a byte-level byte-pair vocabulary, and decoding them again."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.llm.encoders import ByteLevelEncoder, gather, offsets_of, read_ranks, slices


class Spelling:
    """Turns token ids into bytes: the concatenation of what is written for each id."""

    def __init__(self, written: list[bytes]):
        self._bytes = np.frombuffer(b"".join(written), dtype=np.uint8)
        self._counts = np.fromiter(map(len, written), dtype=np.int64, count=len(written))
        self._starts = offsets_of(self._counts)[:-1]

    def spell(self, ids: np.ndarray) -> bytes:
        return gather(self._bytes, self._starts[ids], self._counts[ids]).tobytes()


def encode_documents(docs: DataFrame, ranks_file: str, with_ids: bool = True) -> DataFrame:
    """Token ids of every document and what they decode to.

    Returns ``doc_id, n_tokens, ids, decoded, ids_sha256, decoded_sha256``
    (digests of the decimal ids joined by commas, and of the decoded bytes);
    without ``with_ids``, the two large columns are left out.

    A null text counts as an empty one and has no tokens. Rows with the same id,
    or none, are encoded each. Other columns are ignored; an empty table gives
    an empty result.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_file)
        encoder = ByteLevelEncoder(ranks)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        text, decimals = Spelling(tokens), Spelling([b"%d," % i for i in range(len(tokens))])
        for batch in batches:
            for a, b in slices(batch.column(1), 8 << 20):
                part = batch.slice(a, b - a)
                ids, offsets = encoder.encode(part.column(1))
                own = [ids[i:j] for i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                decoded = list(map(text.spell, own))
                columns = [
                    part.column(0),
                    pa.array(np.diff(offsets)),
                    pa.array([hashlib.sha256(decimals.spell(x)[:-1]).hexdigest() for x in own], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string()),
                ]
                if with_ids:
                    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
                    columns += [lists, pa.array(decoded, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, schema)


def encode_documents_at(spark, folder: str) -> DataFrame:
    """A folder's ``documents`` encoded with the many-language vocabulary in ``TOKENIZER_DIR``; digests only."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks_file, with_ids=False)
