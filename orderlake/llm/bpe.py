"""Byte-level BPE token ids for whole texts, and texts for token ids.

The rank file of a public tokenizer (base64 token, rank) is turned into a
vocabulary and merge list for the ``tokenizers`` library, which writes every
byte as one printable character. Text arrives in Arrow batches; each text is
cut at spaces where the split pattern starts a word anyway; pieces not seen
before are cut into words by the pattern, and new words are encoded. Decoding joins
the tokens' bytes first and reads them as UTF-8 afterwards, so characters that
were split between tokens come back whole.

Defined results: null and empty texts give an empty list of ids; ids outside
the vocabulary raise an error when decoded; repeated rows give equal ids.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: How a text is cut into words, as the rank file's publisher states it.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces of text whose ids a task remembers; beyond it, it starts afresh.
REMEMBERED = 200_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file (default: in TOKENIZER_DIR)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable and not a space, else the next one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def word_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer of single words. Its merge list holds every way to build a
    token from two others, in rank order, so that the pair of lowest rank is
    always joined first."""
    chars = byte_characters()
    names = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        halves = [(token[:k], token[k:]) for k in range(1, len(token))]
        built = [(a, b) for a, b in halves if a in ranks and b in ranks]
        merges += [(names[a], names[b]) for a, b in sorted(built, key=lambda ab: (ranks[ab[0]], ranks[ab[1]]))]
    return Tokenizer(models.BPE(vocab={names[t]: r for t, r in ranks.items()}, merges=merges))


def chunks(text: str) -> list[str]:
    """The text cut before every space that a visible character follows. The
    split pattern starts a word at each of these places, so the chunks can be
    encoded apart."""
    if re.search(r" (\s|$)", text):
        return re.split(r"(?= \S)", text)
    first, *others = text.split(" ")
    return [first, *[" " + part for part in others]]


def text_encoder(tokenizer: Tokenizer) -> Callable[[str | None], bytes]:
    """A function from a text to its ids as little-endian unsigned 32-bit integers."""
    words_of = regex.compile(SPLIT_PATTERN).findall
    chars = dict(enumerate(byte_characters()))
    tokenize = tokenizer.model.tokenize
    known: dict[str, bytes] = {}

    def learn(word: str) -> bytes:
        ids = [token.id for token in tokenize(word.encode("utf-8", "replace").decode("latin-1").translate(chars))]
        return known.setdefault(word, array("I", ids).tobytes())

    def encode(text: str | None) -> bytes:
        if len(known) > REMEMBERED:
            known.clear()
        parts = chunks(text or "")
        for chunk in set(parts).difference(known):
            known[chunk] = b"".join([known.get(w) or learn(w) for w in words_of(chunk)])
        return b"".join(map(known.__getitem__, parts))

    return encode


def decode_ids(packed: Iterable[bytes | None], tokens: np.ndarray) -> list[bytes]:
    """The bytes of each list of packed ids, by the table of tokens' bytes."""
    return [b"".join(tokens[np.frombuffer(ids or b"", "<u4")]) for ids in packed]


class BytePairCodec:
    """Encodes and decodes text columns with one vocabulary. The vocabulary is
    broadcast once; its size is that of the tokenizer's file."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self._tokenizer = spark.sparkContext.broadcast(word_tokenizer(ranks).to_str())
        tokens = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = spark.sparkContext.broadcast(tokens)

    def encode(self, text: Column) -> Column:
        """The ids of each whole text, packed as little-endian unsigned 32-bit
        integers: four bytes a token, the form in which training reads them."""
        return self.round_trip(text)["ids"]

    def round_trip(self, text: Column) -> Column:
        """A struct of the packed ids and the bytes ``decoded`` from them. Both
        come from one Python function, so that each task has one worker."""
        tokenizer, tokens = self._tokenizer, self._tokens

        def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encode = text_encoder(Tokenizer.from_str(tokenizer.value))
            for texts in batches:
                ids = [encode(t) for t in texts]
                yield pd.DataFrame({"ids": ids, "decoded": decode_ids(ids, tokens.value)}, dtype=object)

        both.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
        return F.pandas_udf(both, "ids binary, decoded binary")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for; cast to string to read them."""
        tokens = self._tokens

        def text(packed: pd.Series) -> pd.Series:
            return pd.Series(decode_ids(packed, tokens.value), dtype=object)

        return F.pandas_udf(text, "binary")(ids)

    def offsets(self, ids: Column) -> Column:
        """Where each token starts in the text, counted in characters. A token
        that starts inside a character has that character's position."""
        shared = self._tokens

        def starts(packed: pd.Series) -> pd.Series:
            out = []
            for p in packed:
                parts = shared.value[np.frombuffer(p or b"", "<u4")]
                raw = np.frombuffer(b"".join(parts), np.uint8)
                character = np.cumsum((raw & 0xC0) != 0x80) - 1
                at = np.cumsum([0, *map(len, parts)])[:-1].astype(int)
                out.append(character[at].astype(np.int32))
            return pd.Series(out, dtype=object)

        return F.pandas_udf(starts, "array<int>")(ids)
