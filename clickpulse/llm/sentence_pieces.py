"""SentencePiece encoding that knows which bytes of the original text each piece stands for.

A text is first normalised by the model's own rules.  They are compiled into a
map of characters: at every place the longest rule that fits is applied.  What
each normalised byte was made of is recorded on the way.  The pieces of the
normalised text are then projected through that record onto the original.

Pieces never continue across the mark for a space or across a line end, so what
lies between them is encoded once and kept for the next time it occurs.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

SPACE_MARK = "▁"
CACHED_WORDS = 1_000_000
CACHED_WORD_CHARS = 64
ID_TYPE = np.dtype("<i4")
_BYTE_PIECE = ModelProto.SentencePiece.BYTE
_OWN_PIECE = ModelProto.SentencePiece.USER_DEFINED
_SPACE_START = re.compile(f"(?<!{SPACE_MARK}){SPACE_MARK}")
# So much of a text is cut into words at once, and so many rows are encoded together.
_PART_CHARS = 1_000_000
_GROUP_ROWS = 256


class CharacterMap:
    """Replacement rules compiled into a double array: four bytes with its size, the array, and the new texts."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4 if size else 0).tolist()
        self._texts = compiled[4 + size :]
        leads = [bytes([b]) for b in range(1, 256) if size and self._step(self._base(0), b) is not None]
        self._leads = re.compile(b"[" + b"".join(map(re.escape, leads)) + b"]") if leads else None

    def _base(self, node: int) -> int:
        unit = self._units[node]
        return node ^ (unit >> 10 << ((unit & 512) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        """The node that ``byte`` leads to, if any."""
        node = base ^ byte
        return node if node < len(self._units) and self._units[node] & 0x800000FF == byte else None

    def longest(self, data: bytes, at: int) -> tuple[int, bytes]:
        """Length and new text of the longest rule that fits at ``at``; length 0 if none does."""
        base, length, value = self._base(0), 0, 0
        for end in range(at, len(data)):
            node = self._step(base, data[end])
            if node is None:
                break
            base = self._base(node)
            if self._units[node] & 256:
                length, value = end + 1 - at, self._units[base] & 0x7FFFFFFF
        return length, self._texts[value : self._texts.index(b"\0", value)] if length else b""

    def apply(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """The new text, and for each byte of it and its end the place in ``data`` that it comes from."""
        out: list[bytes] = []
        origin: list[np.ndarray] = []
        done = at = 0
        while self._leads and (lead := self._leads.search(data, at)):
            length, new = self.longest(data, lead.start())
            at = lead.start() + max(1, length)
            if length:
                out += data[done : lead.start()], new
                origin += np.arange(done, lead.start(), dtype=np.int32), np.full(len(new), lead.start(), np.int32)
                done = at
        return b"".join([*out, data[done:]]), np.concatenate([*origin, np.arange(done, len(data) + 1, dtype=np.int32)])


class PieceEncoder:
    """Encodes texts as the ``sentencepiece`` library does, with the bytes that each piece covers.

    Encodings of words are kept; the store is emptied when it holds
    ``CACHED_WORDS``.  Models must mark spaces at the start of words and know a
    piece for every byte; others are refused.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        plain = ModelProto.FromString(model)
        self._rules = ModelProto.FromString(model).normalizer_spec
        across = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}|.\n|\n.", re.DOTALL)
        if (
            plain.trainer_spec.treat_whitespace_as_suffix
            or not (self._rules.add_dummy_prefix and self._rules.escape_whitespaces)
            or sum(p.type == _BYTE_PIECE for p in plain.pieces) != 256
            or any(p.type == _OWN_PIECE or across.search(p.piece) for p in plain.pieces)
        ):
            raise ValueError("the model has pieces across spaces or lines, symbols of its own or no pieces for bytes")
        self._map = CharacterMap(self._rules.precompiled_charsmap)
        plain.normalizer_spec.Clear()
        for name in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(plain.normalizer_spec, name, False)
        self._plain = SentencePieceProcessor(model_proto=plain.SerializeToString())
        self._lengths = np.array([len(p.piece.encode()) for p in plain.pieces])
        self._bytes = np.array([int(p.piece[1:-1], 16) if p.type == _BYTE_PIECE else -1 for p in plain.pieces])
        self._words: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text with marks for spaces; for each byte of it and its end, the byte of ``text`` that it comes from."""
        data, origin = self._map.apply(text.encode())
        signs = np.frombuffer(data, np.uint8)
        if self._rules.remove_extra_whitespaces:
            spaces = signs == 32
            kept = ~(spaces & np.concatenate(([True], spaces[:-1])))
            signs, origin = signs[kept], origin[np.append(kept, True)]
            data = signs.tobytes()
        if not data:
            return "", origin[-1:]
        mark = SPACE_MARK.encode()
        widths = np.append(np.where(signs == 32, len(mark), 1), 1)
        widths[0] += len(mark)  # a mark is put before the text, too
        text, origin = (mark + data.replace(b" ", mark)).decode(), np.repeat(origin, widths)
        if self._rules.remove_extra_whitespaces:
            text = text.rstrip(SPACE_MARK)
            origin = origin[: len(text.encode()) + 1]
        return text, origin

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The words of a normalised text, a part at a time: each begins with a line end or is preceded by a mark."""
        start = 0
        while start < len(text):
            cut = _SPACE_START.search(text, start + _PART_CHARS)
            end = cut.start() if cut else len(text)
            part = text[start:end]
            if SPACE_MARK * 2 in part:
                yield [w for x in _SPACE_START.split(part)[1:] for w in _lines(x)]
            else:  # a line end gets a mark to cut at, which no word keeps
                yield part.replace("\n", SPACE_MARK + "\n").split(SPACE_MARK)[1:]
            start = end

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        new = list(words)
        found = self._plain.encode([w if w[:1] == "\n" else SPACE_MARK + w for w in new], num_threads=1)
        return {w: np.array(ids, ID_TYPE).tobytes() for w, ids in zip(new, found, strict=True)}

    def _ids(self, normalised: str) -> np.ndarray:
        out: list[bytes] = []
        for words in self._parts(normalised):
            if len(self._words) > CACHED_WORDS:
                self._words = {}
            new = self._encode_words(set(words).difference(self._words))
            long = {w: ids for w, ids in new.items() if len(w) > CACHED_WORD_CHARS}
            self._words.update((w, ids) for w, ids in new.items() if w not in long)
            known = self._words
            out += [long[w] if w in long else known[w] for w in words] if long else map(known.__getitem__, words)
        return np.frombuffer(b"".join(out), ID_TYPE)

    def _piece_lengths(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the normalised text that each piece covers; of the pieces for a character's bytes, the last covers it."""
        lengths, byte = self._lengths[ids], self._bytes[ids]
        if (byte >= 0).any():
            lengths[byte >= 0] = 0
            first = np.flatnonzero((byte >= 0) & (byte & 0xC0 != 0x80))
            size = 1 + sum((byte[first] >= least).astype(int) for least in (0xC0, 0xE0, 0xF0))
            lengths[first + size - 1] = size
        return lengths

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where the bytes that each of them stands for start and end in the text's UTF-8."""
        normalised, origin = self.normalise(text)
        ids = self._ids(normalised)
        ends = np.cumsum(self._piece_lengths(ids))
        return ids, origin[np.concatenate(([0], ends[:-1]))[: len(ids)]], origin[ends]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.library.decode([x.tolist() for x in ids], num_threads=1) if ids else []


def _lines(word: str) -> list[str]:
    """The word cut before each line end."""
    first, *others = word.split("\n")
    return [first, *("\n" + x for x in others)]


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """The model's path; without a folder, the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each model and Python process."""
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``ids``, ``starts``, ``ends`` and ``decoded``.

    ``starts`` and ``ends`` are places in the text's UTF-8 bytes, end exclusive,
    one of each for every id; ``decoded`` is the text that the ids stand for.  A
    null text counts as empty.  Input columns of those names are replaced.
    """
    added = ("ids", "starts", "ends", "decoded")
    kept = docs.select(F.struct(*(c for c in docs.columns if c.lower() not in added)).alias("row"), F.col("text").alias("from"))
    schema = StructType([kept.schema["row"], *(StructField(x, ArrayType(IntegerType())) for x in added[:3]), StructField("decoded", StringType())])

    def column(arrays: list[np.ndarray]) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, arrays)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays), pa.int32()))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in rows:
            for at in range(0, batch.num_rows, _GROUP_ROWS):
                part = batch.slice(at, _GROUP_ROWS)
                found = [encoder.encode(x or "") for x in part.column("from").to_pylist()]
                ids, starts, ends = zip(*found, strict=True)
                arrays = [column(x) for x in (ids, starts, ends)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *arrays, pa.array(encoder.decode(ids), pa.string())], schema.names)

    return kept.mapInArrow(batches, schema).select("row.*", *added)
