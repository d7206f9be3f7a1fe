"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

A text is encoded exactly as the ``tokenizers`` library encodes it.  Short
texts are encoded as they are.  A longer one is cut in halves until the pieces
are short; the pieces are encoded independently and then joined as a tree.  A
cut may fall inside a word, so at every join the text around it is encoded
again, in a window that grows until it agrees with both halves on some tokens
before and after the cut.  An encoding is right if all its neighbouring tokens
are, so the halves can be kept up to the tokens on which they agree.

The vocabulary must drop white space and case, and never build a token across
white space, as vocabularies with word-end marks do; others are refused when they
are loaded.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, LongType, StringType, StructField, StructType
from tokenizers import Encoding, Tokenizer

ID_TYPE = np.dtype("<u4")
LEAF_CHARS = 16_384
CACHED_WORDS = 1_000_000
CACHED_WORD_CHARS = 64
# A join tries this many characters on either side first, and asks for so many equal tokens in a row.
_REACH = 32
_AGREED = 4
# A stop or comma after a letter is a token of its own, unless more signs follow it.
_WORD_STOP = re.compile("(?<=[a-zß-öø-ÿ])[.,](?= )")
# Texts and new words are encoded in groups, which bounds the memory that a batch needs.
_GROUP_CHARS = 500_000
_GROUP_WORDS = 1_000
_GROUP_ROWS = 256
_BREAK = "\0"
_ARROW = {BinaryType: pa.binary(), LongType: pa.int64(), StringType: pa.string()}


def vocabulary_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary's path; without a folder, the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, and decodes them.

    Encodings of words are kept, since most words of a corpus occur again; the
    store is emptied when it holds ``CACHED_WORDS``, which bounds its memory.
    """

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.leaf_chars = leaf_chars
        self._words: dict[str, bytes] = {"": b""}
        self._break = np.frombuffer(self._library([_BREAK])[0], ID_TYPE)
        if len(self._break) != 1 or self._library(["a\n b"]) != [b"".join(self._library(["a", "b"]))]:
            raise ValueError(f"{path} keeps white space, so its texts can't be joined at it")
        if self._library(list(ascii_uppercase + "ÄÉ")) != self._library(list(ascii_lowercase + "äé")):
            raise ValueError(f"{path} tells capitals from small letters, which are encoded alike here")

    def _new_words(self, words: list[str]) -> dict[str, bytes]:
        """Encodings of words without spaces, many in one text with a sign between that none of them has."""
        out = {w: self._library([w])[0] for w in words if _BREAK in w}
        words = [w for w in words if w not in out]
        for at in range(0, len(words), _GROUP_WORDS):
            group = words[at : at + _GROUP_WORDS]
            ids = np.frombuffer(self._library([f" {_BREAK} ".join(group)])[0], ID_TYPE)
            cuts = np.flatnonzero(ids == self._break[0]).tolist()
            packed = ids.tobytes()
            out.update(
                (w, packed[4 * (a + 1) : 4 * b]) for w, a, b in zip(group, [-1, *cuts], [*cuts, len(ids)], strict=True)
            )
        return out

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype=ID_TYPE).tobytes() for x in found]

    @staticmethod
    def _spaced(text: str) -> str:
        """The text with fewer different words between its spaces, and the same encoding."""
        if "<|" not in text:
            try:
                text.encode("latin-1")  # among these characters, case and composition don't depend on each other
                text = text.lower()
            except UnicodeEncodeError:
                pass
        return _WORD_STOP.sub(r" \g<0>", text.replace("\n", " "))

    def _leaves(self, texts: list[str]) -> list[bytes]:
        """Encode short texts word by word, each new word once."""
        split = [self._spaced(x).split(" ") for x in texts]
        if len(self._words) > CACHED_WORDS:
            self._words = {"": b""}
        new = list(set().union(*split).difference(self._words))
        known = self._new_words(new)
        self._words.update((w, ids) for w, ids in known.items() if len(w) <= CACHED_WORD_CHARS)
        if any(len(w) > CACHED_WORD_CHARS for w in known):
            return [b"".join([known[w] if w in known else self._words[w] for w in words]) for words in split]
        return [b"".join(map(self._words.__getitem__, words)) for words in split]

    def _pieces(self, start: int, end: int) -> list[tuple[int, int]]:
        if end - start <= self.leaf_chars:
            return [(start, end)]
        middle = (start + end) // 2
        return self._pieces(start, middle) + self._pieces(middle, end)

    def _tree(self, text: str, start: int, end: int, leaves: Iterator[bytes]) -> bytes:
        if end - start <= self.leaf_chars:
            return next(leaves)
        middle = (start + end) // 2
        left = self._tree(text, start, middle, leaves)
        right = self._tree(text, middle, end, leaves)
        return self._join(text[start:end], middle - start, left, right)

    def _join(self, text: str, cut: int, left: bytes, right: bytes) -> bytes:
        """The encoding of ``text`` from those of its parts before and after ``cut``."""
        before_cut, after_cut = np.frombuffer(left, ID_TYPE), np.frombuffer(right, ID_TYPE)
        reach = _REACH
        while reach < max(cut, len(text) - cut):
            start, end = max(0, cut - reach), min(len(text), cut + reach)
            whole, before, behind = map(_tokens, self.tokenizer.encode_batch(
                [text[start:end], text[start:cut], text[cut:end]], add_special_tokens=False
            ))
            behind[:, 1:] += cut - start
            # What is no longer part of a half's own encoding was cut off by the window.
            kept = _equal_start(before[::-1, 0], before_cut[::-1])
            first = (0, 0) if not start else _agreement(before, whole, len(before) - kept, len(before))
            last = (len(behind), len(whole)) if end == len(text) else _agreement(behind, whole, 0, _equal_start(behind[:, 0], after_cut))
            if first and last and first[1] <= last[1]:
                middle = whole[first[1] : last[1], 0].astype(ID_TYPE)
                return left[: len(left) - ID_TYPE.itemsize * (len(before) - first[0])] + middle.tobytes() + right[ID_TYPE.itemsize * last[0] :]
            reach *= 2
        return self._library([text])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [self._pieces(0, len(x)) for x in texts]
        leaves = self._in_groups([x[a:b] for x, cuts in zip(texts, pieces, strict=True) for a, b in cuts])
        return [self._tree(x, 0, len(x), leaves) for x in texts]

    def _in_groups(self, texts: list[str]) -> Iterator[bytes]:
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= _GROUP_CHARS:
                yield from self._leaves(group)
                group, size = [], 0
        yield from self._leaves(group)

    def decode(self, ids: list[bytes]) -> list[str]:
        """Texts of the ids, special tokens included."""
        out: list[str] = []
        group: list[list[int]] = []
        size = 0
        for packed in ids:
            group.append(np.frombuffer(packed, ID_TYPE).tolist())
            size += len(group[-1])
            if size >= _GROUP_CHARS:
                out += self.tokenizer.decode_batch(group, skip_special_tokens=False)
                group, size = [], 0
        return out + self.tokenizer.decode_batch(group, skip_special_tokens=False)


def _tokens(found: Encoding) -> np.ndarray:
    """Rows of id, start and end."""
    return np.column_stack([np.array(found.ids, np.int64), np.array(found.offsets, np.int64).reshape(-1, 2)])


def _equal_start(some: np.ndarray, others: np.ndarray) -> int:
    """How many values at the start are equal."""
    n = min(len(some), len(others))
    differ = np.flatnonzero(some[:n] != others[:n])
    return int(differ[0]) if len(differ) else n


def _agreement(part: np.ndarray, whole: np.ndarray, low: int, high: int) -> tuple[int, int] | None:
    """Places in ``part``, from ``low`` to ``high``, and in ``whole`` with the same tokens in a row around them."""
    there = {tuple(token): i for i, token in enumerate(whole.tolist())}
    places = [there.get(tuple(token), -1) for token in part[low:high].tolist()]
    for i in range(len(places) - _AGREED + 1):
        if places[i] >= 0 and places[i : i + _AGREED] == list(range(places[i], places[i] + _AGREED)):
            middle = _AGREED // 2
            return low + i + middle, places[i] + middle
    return None


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, leaf_chars: int = LEAF_CHARS) -> TextEncoder:
    """One encoder for each vocabulary and Python process."""
    return TextEncoder(path, leaf_chars)


def _with_columns(docs: DataFrame, added: dict[str, DataType], work: Callable[[list], list[list]], source: str) -> DataFrame:
    """``docs`` with the columns ``added`` (names and types), which ``work`` makes of the column ``source``.

    A few hundred rows at a time go through ``work``, which bounds what a task holds besides its batch.
    """
    kept = docs.select(F.struct(*(c for c in docs.columns if c.lower() not in added)).alias("row"), F.col(source).alias("from"))
    schema = StructType([kept.schema["row"], *(StructField(name, kind) for name, kind in added.items())])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, batch.num_rows, _GROUP_ROWS):
                part = batch.slice(at, _GROUP_ROWS)
                made = work(part.column("from").to_pylist())
                arrays = [pa.array(x, _ARROW[type(kind)]) for x, kind in zip(made, added.values(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *arrays], schema.names)

    return kept.mapInArrow(batches, schema).select("row.*", *added)


def encode_documents(docs: DataFrame, vocabulary: str, decode: bool = False, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``docs`` with ``ids`` (binary, four little-endian bytes each) and ``n_tokens``.

    With ``decode`` there is also ``decoded``, the text that the ids stand for.
    A null text counts as empty.  Input columns of the added names are replaced.
    """

    def work(texts: list[str | None]) -> list[list]:
        encoder = text_encoder(vocabulary, leaf_chars)
        ids = encoder.encode([x or "" for x in texts])
        return [ids, [len(x) // ID_TYPE.itemsize for x in ids], *([encoder.decode(ids)] if decode else [])]

    added = {"ids": BinaryType(), "n_tokens": LongType()} | ({"decoded": StringType()} if decode else {})
    return _with_columns(docs, added, work, "text")


def decode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``decoded``, the text that its ``ids`` stand for; null ids give an empty text."""
    return _with_columns(
        docs, {"decoded": StringType()}, lambda ids: [text_encoder(vocabulary).decode([x or b"" for x in ids])], "ids"
    )
