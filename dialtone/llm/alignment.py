"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizations cut a text's bytes into ranges. Wherever a token of each
ends at the same byte, a group of tokens is complete, and the two tokens that
end there are linked. Finding the common ends is a merge of two sorted lists,
which is cut into pieces of equal work along the merge path: however long a text
is, no piece holds more than a fixed number of tokens.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dialtone.llm.bpe import Spelling
from dialtone.llm.encoders import ChunkEncoder, byte_characters, offsets_of, slices
from dialtone.session import scratch_path

_SPACE = "▁"  # how the second vocabulary writes a space


class PairEncoder(ChunkEncoder):
    """Ids of a byte-level vocabulary (a ``tokenizers`` file) and of a ``sentencepiece`` model with byte fallback.

    Both split before a single space between two words, so texts are cut there
    and each distinct chunk is encoded once, by the libraries themselves. A
    chunk's first ids come first, then its second ones, counted on from ``size``;
    ``differs`` follows if the second tokens don't spell the chunk.
    """

    _WHITE = "[\\s\\x0b\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
    _MARK = "\x1f"
    _CUT = regex.compile(r"(?<=\S) (?=\S)")

    def __init__(self, byte_level: str, pieces: str):
        super().__init__()
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._first = Tokenizer.from_file(byte_level)
        self._first.encode_special_tokens = True
        self._second = SentencePieceProcessor(model_file=pieces)
        spell = {shown: bytes([b]) for b, shown in byte_characters().items()}
        self.size = self._first.get_vocab_size()
        first = [self._first.id_to_token(i) for i in range(self.size)]
        second = [self._second.id_to_piece(i) for i in range(self._second.get_piece_size())]
        self.bytes = [b"".join(spell.get(c, c.encode()) for c in token) for token in first]
        self._second_bytes = [
            bytes([int(token[3:5], 16)]) if self._second.is_byte(i) else token.replace(_SPACE, " ").encode()
            for i, token in enumerate(second)
        ]
        self.bytes += self._second_bytes
        self.differs = len(self.bytes)

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        odd = pc.match_substring_regex(texts, f" {self._WHITE}|{self._WHITE} | $|{self._MARK}")
        plain = pc.replace_substring(pc.if_else(odd, "", texts), " ", self._MARK + " ")
        cut = pc.split_pattern(plain, self._MARK)
        if pc.any(odd).as_py():
            marked = [self._CUT.sub("\0 ", x).split("\0") if "\0" not in x else [x] for x in texts.filter(odd).to_pylist()]
            both = pa.concat_arrays([cut, pa.array(marked, type=cut.type)])
            place = np.arange(len(texts))
            place[odd.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(marked))
            cut = both.take(pa.array(place))
        return cut.flatten(), pc.list_value_length(cut).to_numpy(zero_copy_only=False)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        first = [x.ids for x in self._first.encode_batch_fast(chunks, add_special_tokens=False)]
        # The model puts a space in front by itself.
        second = self._second.encode([x[1:] for x in chunks], num_threads=1)
        second = [own if self._spells(own, x) else [*own, self.differs - self.size] for own, x in zip(second, chunks)]
        both = [own for pair in zip(first, second) for own in pair]
        counts = np.fromiter(map(len, both), dtype=np.int64, count=len(both))
        ids = np.fromiter(chain.from_iterable(both), dtype=np.int64, count=counts.sum())
        return ids + np.repeat(np.tile([0, self.size], len(chunks)), counts), counts[::2] + counts[1::2]

    def _spells(self, second: list[int], chunk: str) -> bool:
        return b"".join(map(self._second_bytes.__getitem__, second)) == chunk.encode()


def merge_path(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two sorted lists without repeats so that every piece merges about ``work`` numbers.

    Each diagonal of the merge path is searched for the point where the merge
    crosses it; equal numbers stay in one piece.
    """
    diagonal = np.arange(0, len(a) + len(b), work)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        take = open_.copy()
        take[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low = np.where(take, middle + 1, low)
        high = np.where(open_ & ~take, middle, high)
    i, j = low, diagonal - low
    split = (i > 0) & (j < len(b))
    split[split] = a[i[split] - 1] == b[j[split]]
    return np.append(i, len(a)), np.append(j + split, len(b))


def common(a: np.ndarray, b: np.ndarray, work: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and in ``b`` of the numbers that both have, piece by piece along the merge path."""
    i, j = merge_path(a, b, work)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for i0, i1, j0, j1 in zip(i[:-1], i[1:], j[:-1], j[1:]):
        if i0 < i1 and j0 < j1:
            at = np.searchsorted(b[j0:j1], a[i0:i1])
            hit = np.flatnonzero(b[j0:j1][np.minimum(at, j1 - j0 - 1)] == a[i0:i1])
            found.append((i0 + hit, j0 + at[hit]))
    return tuple(map(np.concatenate, zip(*found)))


class Aligner:
    """Groups and links of the texts of a batch."""

    def __init__(self, encoder: PairEncoder):
        self._encoder = encoder
        self._lengths = np.array([*map(len, encoder.bytes), 0], dtype=np.int64)
        ends = ((0, encoder.size, b",", b"|"), (encoder.size, len(encoder.bytes), b",", b";"))
        # Each id followed by a comma, then each id as the last of its side of a group.
        self._written = Spelling(
            [b"%d%b" % (i - low, sign[last]) for last in (0, 1) for low, high, *sign in ends for i in range(low, high)]
        )

    def align(self, texts: pa.Array) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
        """Per text the numbers of first tokens, second tokens and groups, and the groups' digest; all links and their offsets."""
        encoder = self._encoder
        empty = pc.equal(pc.binary_length(texts.fill_null("")), 0).to_numpy(zero_copy_only=False)
        ids, offsets = encoder.encode(pc.binary_join_element_wise(" ", texts.fill_null(""), ""))
        differs = offsets_of(ids == encoder.differs)[offsets]
        dropped = empty | (np.diff(differs) > 0)
        ids = ids[~np.repeat(dropped, np.diff(offsets))].astype(np.int64)
        per_text = np.where(dropped, 0, np.diff(offsets))
        offsets = offsets_of(per_text)

        is_a = ids < encoder.size
        a, b = ids[is_a], ids[~is_a]
        a_offsets = offsets_of(is_a)[offsets]
        b_offsets = offsets - a_offsets
        a_last, b_last = common(np.cumsum(self._lengths[a]), np.cumsum(self._lengths[b]))
        links = a[a_last] * (encoder.differs - encoder.size) + b[b_last] - encoder.size
        link_offsets = np.searchsorted(a_last, a_offsets)

        # A group's first tokens are written before its second ones.
        a_counts, b_counts = np.diff(np.append(-1, a_last)), np.diff(np.append(-1, b_last))
        written = np.empty(len(ids), np.int64)
        written[np.arange(len(a)) + np.repeat(offsets_of(b_counts)[:-1], a_counts)] = a + self._marks(a_last, len(a))
        written[np.arange(len(b)) + np.repeat(offsets_of(a_counts)[1:], b_counts)] = b + self._marks(b_last, len(b))
        digests = [
            hashlib.sha256(self._written.spell(written[x:y])[:-1]).hexdigest() if y > x else ""
            for x, y in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        return [np.diff(a_offsets), np.diff(b_offsets), np.diff(link_offsets)], digests, links, link_offsets

    def _marks(self, last: np.ndarray, n: int) -> np.ndarray:
        marks = np.zeros(n, np.int64)
        marks[last] = self._encoder.differs
        return marks


_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and links,
    how many links are the most common in the corpus for their second token
    (``n_best``), how often the corpus has the document's links (``count_sum``, a
    sum over them), a digest of the groups, and ``links`` themselves as
    ``first id * size of the second vocabulary + second id``.

    A text that is null or empty, or that the second vocabulary can't spell, has
    no tokens. Rows with the same id, or none, are aligned each. Other columns are
    ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(PairEncoder(byte_level, pieces))
        for batch in batches:
            for start, end in slices(batch.column("text"), 1 << 19):
                part = batch.slice(start, end - start)
                counts, digests, links, offsets = aligner.align(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(links))
                columns = [part.column(0), part.column(1), *map(pa.array, counts), pa.array(digests, pa.string()), lists]
                yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in _ALIGNED.split(", ")])

    path = scratch_path(spark, "aligned")
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")
    )
    texts.mapInArrow(align, _ALIGNED).write.option("compression", "zstd").parquet(path)
    aligned = spark.read.schema(_ALIGNED).parquet(path)

    size = SentencePieceProcessor(model_file=pieces).get_piece_size()
    linked = aligned.select("row", F.explode("links").alias("link"))
    counts = linked.groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.col("link") % size))
    # Of two linked tokens one ends with the other, so there are no more kinds of links than the
    # vocabularies' tokens have bytes, whatever the corpus holds: they fit in every task.
    counts = F.broadcast(counts.withColumn("is_best", F.col("n") == highest))
    sums = linked.join(counts, "link").groupBy("row").agg(
        F.count_if("is_best").alias("n_best"), F.sum("n").alias("count_sum")
    )
    return aligned.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),  # every group ends with one
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
        "links",
    )


def align_documents_at(spark, folder: str) -> DataFrame:
    """A folder's ``documents`` with the vocabularies in ``TOKENIZER_DIR``; counts and digests only."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(spark.read.parquet(f"{folder}/documents.parquet"), *files).drop("links")
