"""Exact byte-level BPE encoding and decoding of whole texts.

The vocabulary comes from a ``tokenizers`` JSON file with byte-level BPE. A text is split
into pieces by the usual byte-level pattern. Within a piece, an Aho-Corasick automaton
gives the longest token that starts at each byte. The encoder takes that token if BPE's
merges would keep it beside the token before it, tries shorter ones if not, and steps
back when none fits. The result equals applying all merges in order, in linear time.
Decoding copies each token's bytes out of one string through an offset table.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SEVERAL_SPACES = re.compile(r"(\s\s+\S*)")
# Runs and pieces whose ids each worker keeps at most, and the longest one worth keeping.
KEPT_RUNS, KEPT_LENGTH = 400_000, 64
# Slots of the table that keeps which tokens fit side by side.
PAIR_SLOTS = 1 << 20
PUNCTUATION = (".", ",", ";", ":", "!", "?", ")")
DECODE_TOKENS = 1 << 18
# Rows that are encoded and decoded before they go back to Spark.
SLICE_ROWS = 256


def byte_letters() -> list[str]:
    """The letter by which a byte-level vocabulary writes each byte: itself if printable."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Kept(dict):
    """Results of ``compute`` by text, kept for short texts."""

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute = compute

    def __missing__(self, text: str) -> bytes:
        result = self.compute(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT_RUNS:
                self.clear()
            self[text] = result
        return result


class TokenTexts:
    """Decoder of one vocabulary, given as the text of its JSON file: all tokens in one string."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        texts = {i: bytes(byte_of[c] for c in name) for name, i in parts["model"]["vocab"].items() if set(name) <= byte_of.keys()}
        texts |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        by_id = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.token_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.token_offsets = np.concatenate([[0], np.cumsum([len(t) for t in by_id])])

    def decode(self, packed: bytes) -> str:
        """Text of packed ids. Bytes that are not valid UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4")
        out = []
        for first in range(0, len(ids), DECODE_TOKENS):
            starts = self.token_offsets[ids[first : first + DECODE_TOKENS]]
            sizes = self.token_offsets[ids[first : first + DECODE_TOKENS] + 1] - starts
            shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
            out.append(self.token_bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(out).decode("utf-8", "replace")


class BytePairEncoder:
    """Encoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        before, model = parts["pre_tokenizer"], parts["model"]
        if parts["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"] or model["type"] != "BPE":
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        letters = byte_letters()
        byte_of = {letter: b for b, letter in enumerate(letters)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        names = letters + [a + b for a, b in merges]
        number = {name: i for i, name in enumerate(names)}
        # Tokens are numbered by age: single bytes, then merges in order.
        self.parts = [(i, i) for i in range(256)] + [(number[a], number[b]) for a, b in merges]
        self.merged = {pair: i for i, pair in enumerate(self.parts) if i >= 256}
        self.ids = np.array([model["vocab"][name] for name in names], np.uint32)
        self.names = [bytes(byte_of[c] for c in name).decode("latin-1") for name in names]
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that take in their surroundings are not supported")
        # The last pair of tokens looked up in each slot, and whether it fits.
        self.pairs = array("q", [-1]) * PAIR_SLOTS
        self.sizes = [len(name) for name in self.names]
        self.packed = [i.tobytes() for i in self.ids.astype("<u4")]
        self.pieces = Kept(self.encode_piece)
        self.runs = Kept(self._spaced_run)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for token, name in enumerate(self.names):
            found.add_word(name, token)
        found.make_automaton()
        return found

    @cached_property
    def shorter(self) -> list[int]:
        """For each token, the longest other token that begins it, or -1."""
        number = {name: i for i, name in enumerate(self.names)}
        return [
            next((number[name[:n]] for n in range(len(name) - 1, 0, -1) if name[:n] in number), -1)
            for name in self.names
        ]

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` side by side, from a table filled on demand.

        Both tokens are taken apart again, newest merge first. If at any moment the two
        parts that touch have a merge older than those undone so far, BPE would have
        merged across the border before it built these tokens.
        """
        a, b, newest = left, right, len(self.names)
        while True:
            across = self.merged.get((a, b))
            if across is not None and across < newest:
                fits = False
                break
            if a < 256 and b < 256:
                fits = True
                break
            # Of two equal merges, BPE does the left one first; so undo the right one first.
            if a > b:
                newest, a = a, self.parts[a][1]
            else:
                newest, b = b + 1, self.parts[b][0]
        pair = left * len(self.names) + right
        self.pairs[pair % PAIR_SLOTS] = 2 * pair + fits
        return fits

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one piece."""
        raw = piece.encode().decode("latin-1")
        sizes, shorter, pairs, n_tokens = self.sizes, self.shorter, self.pairs, len(self.names)
        longest = [0] * len(raw)
        for end, token in self.automaton.iter(raw):
            longest[end + 1 - sizes[token]] = token
        tokens: list[int] = []
        dead = set()
        at, token, last = 0, longest[0], -1
        while at < len(raw):
            end = at + sizes[token]
            if end not in dead:
                fit = last < 0
                if not fit:
                    pair = last * n_tokens + token
                    known = pairs[pair % PAIR_SLOTS]
                    fit = known & 1 if known >> 1 == pair else self.compatible(last, token)
                if fit:
                    tokens.append(token)
                    at, last = end, token
                    token = longest[at] if at < len(raw) else 0
                    continue
            token = shorter[token]
            while token < 0:
                dead.add(at)
                token = tokens.pop()
                at -= sizes[token]
                last = tokens[-1] if tokens else -1
                token = shorter[token]
        packed = self.packed
        return b"".join([packed[token] for token in tokens])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if not any(content in text for content in self.added):
            return self._encode_plain(text)
        parts = re.split(f"({'|'.join(map(re.escape, self.added))})", text)
        return b"".join(
            np.array([self.added[part]], "<u4").tobytes() if i % 2 else self._encode_plain(part)
            for i, part in enumerate(parts)
        )

    def _encode_plain(self, text: str) -> bytes:
        """Encode text without added tokens run by run.

        A piece always starts at a space between two other characters, and where several
        white spaces follow a word, so the runs between those points encode on their own.
        """
        packed = []
        for i, part in enumerate(SEVERAL_SPACES.split(text)):
            if i % 2:
                packed.append(self.encode_run(part))
            else:
                first, *others = part.split(" ")
                packed.append(self.encode_run(first))
                packed += map(self.runs.__getitem__, others)
        return b"".join(packed)

    def _spaced_run(self, run: str) -> bytes:
        """Encode a run with the space before it; a word and its punctuation need no pattern."""
        if run.isalpha():
            return self.encode_piece(" " + run)
        if run[-1:] in PUNCTUATION and run[:-1].isalpha():
            return self.runs[run[:-1]] + self.pieces[run[-1]]
        return self.encode_run(" " + run)

    def encode_run(self, run: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(run)))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


@lru_cache(maxsize=1)
def _token_texts(definition: str) -> TokenTexts:
    return TokenTexts(definition)


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file, whose size its number of tokens bounds, to the workers."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Ids of every whole text, packed as little-endian 32-bit integers. Null texts count as empty."""

    def pack(texts: pa.Array) -> pa.Array:
        encoder = _encoder(vocabulary.value)
        return pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())

    return F.arrow_udf(pack, "binary")(text)


def decode(packed: Column, vocabulary: Broadcast) -> Column:
    """Texts of packed ids; null ids count as none."""

    def unpack(values: pa.Array) -> pa.Array:
        texts = _token_texts(vocabulary.value)
        return pa.array([texts.decode(v.as_py() or b"") for v in values], pa.string())

    return F.arrow_udf(unpack, "string")(packed)


def encode_and_decode(documents: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``documents`` with the packed ids of ``text`` as ``ids``, and in ``text`` what they decode to.

    One worker does both for a few rows at a time, so that it holds neither a whole batch of
    results nor, beside a second worker, the vocabulary twice. Null texts count as empty.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, texts = _encoder(vocabulary.value), _token_texts(vocabulary.value)
        for batch in batches:
            for first in range(0, len(batch), SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                ids = [encoder.encode(text or "") for text in rows["text"].to_pylist()]
                decoded = pa.array(map(texts.decode, ids), pa.string())
                rows = rows.set_column(rows.schema.get_field_index("text"), "text", decoded)
                yield rows.append_column("ids", pa.array(ids, pa.binary()))

    return documents.mapInArrow(convert, T.StructType([*documents.schema.fields, T.StructField("ids", T.BinaryType())]))


def token_count(packed: Column) -> Column:
    """Number of tokens in packed ids."""
    return (F.octet_length(packed) / 4).cast("long")
