"""Encoding whole texts into token ids of public byte-pair tokenizers, batch by batch.

A text is cut at single spaces into chunks whose tokens do not depend on their
surroundings; each distinct chunk of a batch is encoded once and kept for the
next batches, and the texts' ids are gathered from those.

Ids equal those of the tokenizers' own libraries.
"""

from __future__ import annotations

import base64
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from dialtone.llm.byte_pairs import MergeReplay

# Split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern of the lower-case word vocabulary.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i] : starts[i] + counts[i]]``, one after another."""
    ends = np.cumsum(counts)
    at = np.arange(ends[-1] if len(ends) else 0, dtype=np.int64)
    at += np.repeat(starts - ends + counts, counts)
    return values[at]


def offsets_of(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


class ChunkEncoder:
    """Token ids of texts; subclasses say how texts split into chunks and how new chunks are encoded."""

    # Kept chunks are dropped beyond this number, which bounds the memory of a task.
    max_kept = 150_000

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, dtype=np.uint32)
        self._counts = np.empty(0, dtype=np.int64)

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All chunks of the texts in order, and their number by text."""
        raise NotImplementedError

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in order, and their number by chunk."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and offsets: text i has ``ids[offsets[i]:offsets[i + 1]]``."""
        if len(self._known) > self.max_kept:
            self._forget()
        chunks, per_text = self.chunks(texts.fill_null(""))
        coded = chunks.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._known
        if new := [x for x in distinct if x not in known]:
            ids, counts = self.encode_chunks(new)
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self._ids = np.append(self._ids, ids.astype(np.uint32))
            self._counts = np.append(self._counts, counts)
        starts = offsets_of(self._counts)
        at = np.fromiter(map(known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        at = at[coded.indices.to_numpy(zero_copy_only=False)] if len(distinct) else at
        counts = self._counts[at]
        ends = offsets_of(counts)
        return gather(self._ids, starts[at], counts), ends[offsets_of(per_text)]


def slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most_bytes`` of text each (one row at least)."""
    sizes = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes)))
        yield start, end
        start = end


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Ids of the two tokens whose merge makes ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        _, i = min((ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class ByteLevelEncoder(ChunkEncoder):
    """Ids of a byte-level vocabulary given as ranks, by merge replay over each batch's distinct words."""

    # White space next to a space, or the mark used for cutting: such texts are cut by the split pattern itself.
    _ODD = "[\\s\\x0b\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
    _MARK = "\x1f"

    def __init__(self, ranks: dict[bytes, int], pattern: str = BYTE_LEVEL_PATTERN):
        super().__init__()
        merges = [(*_last_merge(token, ranks), rank) for token, rank in ranks.items() if len(token) > 1]
        self._replay = MergeReplay(*map(list, zip(*merges)))
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._words = regex.compile(pattern)

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        odd = pc.match_substring_regex(texts, f" {self._ODD}|{self._ODD} |{self._MARK}")
        plain = pc.if_else(odd, "", texts)
        cut = pc.split_pattern(pc.replace_substring(plain, " ", self._MARK + " "), self._MARK)
        if not pc.any(odd).as_py():
            return cut.flatten(), pc.list_value_length(cut).to_numpy(zero_copy_only=False)
        found = [self._words.findall(x.as_py()) for x in texts.filter(odd)]
        both = pa.concat_arrays([cut, pa.array(found, type=cut.type)])
        place = np.arange(len(texts))
        place[odd.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(found))
        both = both.take(pa.array(place))
        return both.flatten(), pc.list_value_length(both).to_numpy(zero_copy_only=False)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = list(map(self._words.findall, chunks))
        index: dict[str, int] = {}
        at = np.array([index.setdefault(w, len(index)) for found in words for w in found], dtype=np.int64)
        spelled = [w.encode() for w in index]
        lengths = np.fromiter(map(len, spelled), dtype=np.int64, count=len(spelled))
        ids, counts = self._replay.encode(self._bytes[np.frombuffer(b"".join(spelled), dtype=np.uint8)], lengths)
        per_chunk = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = offsets_of(counts[at])
        return gather(ids, offsets_of(counts)[at], counts[at]), np.diff(ends[offsets_of(per_chunk)])


@cache
def unassigned_characters() -> re.Pattern:
    """Matches characters that Python's Unicode tables don't know, and so can't compose, lower-case or split."""
    known = [unicodedata.category(chr(i)) != "Cn" for i in range(sys.maxunicode + 1)]
    edges = np.flatnonzero(np.diff(np.array([True, *known, True], dtype=np.int8)))
    return re.compile("[%s]" % "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in edges.reshape(-1, 2).tolist()))


class WordVocabularyEncoder(ChunkEncoder):
    """Ids of a lower-case vocabulary with word ends (a ``tokenizers`` JSON file), as that library gives them."""

    _END = b"\n"  # stands for the end of a word, which never holds one

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        spell = {shown: bytes([b]) for b, shown in byte_characters().items()}
        ranks = {}
        for token, rank in vocabulary.items():
            stem = token.removesuffix("</w>")
            ranks[b"".join(map(spell.__getitem__, stem)) + self._END * (stem != token)] = rank
        ranks[self._END] = max(vocabulary.values()) + 1
        self._encoding = tiktoken.Encoding(
            "words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={}
        )
        self._is_end = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._is_end[[rank for token, rank in ranks.items() if token.endswith(self._END)]] = True
        self._words = regex.compile(WORD_PATTERN)
        self._path, self._library = path, None

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        # Words never span white space, and the vocabulary has lower-case letters only.
        cut = pc.split_pattern(pc.ascii_lower(pc.replace_substring(texts, "\n", " ")), " ")
        return cut.flatten(), pc.list_value_length(cut).to_numpy(zero_copy_only=False)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [self._words.findall(lower_case(x)) for x in chunks]
        text = "".join([w + "\n" for found in words for w in found])
        ids = np.array(self._encoding.encode_ordinary(text), dtype=np.int64)
        word_ends = np.append(0, np.flatnonzero(self._is_end[ids]) + 1)
        per_chunk = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = word_ends[offsets_of(per_chunk)]
        if text.isascii():
            return ids, np.diff(ends)
        unknown = unassigned_characters()
        strange = {i: self._by_library(x) for i, x in enumerate(chunks) if not x.isascii() and unknown.search(x)}
        if not strange:
            return ids, np.diff(ends)
        parts = [strange.get(i, ids[a:b]) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:]))]
        return np.concatenate(parts), np.array(list(map(len, parts)))

    def _by_library(self, chunk: str) -> np.ndarray:
        if self._library is None:
            self._library = Tokenizer.from_file(self._path)
            self._library.encode_special_tokens = True
        return np.array(self._library.encode(chunk, add_special_tokens=False).ids, dtype=np.int64)


def lower_case(text: str) -> str:
    """Composed and lower-cased letter by letter, whatever letters stand around."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "\u03a3" in text else text.lower()


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Visible Latin-1 characters stand for themselves, the other bytes for those from U+0100 on.
    """
    visible = {b: chr(b) for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD}
    rest = (b for b in range(256) if b not in visible)
    return visible | {b: chr(0x100 + i) for i, b in enumerate(rest)}
