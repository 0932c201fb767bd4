"""Byte-level BPE as a finite-state transducer, and a streaming decoder.

Encoding by merges needs the whole word. The transducer reads it byte by byte instead. A state holds
every token that may still grow, with the tokens that would come before it; what all of them have in
common is certain and is emitted. Tokens are short, so this looks ahead a few bytes only. States and
transitions are made when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How texts are split before encoding with the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS_AT_ONCE = 200  # whose tokens are handed to Spark together, which bounds memory


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes one piece of text after the other; ``limit`` bounds the states and pieces remembered."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 200_000):
        self.ranks, self.limit = ranks, limit
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.open = {token[:n] for token in ranks for n in range(1, len(token))}
        self.neighbours: dict[int, bool] = {}
        self.pieces: dict[str, bytes] = {}  # 32-bit ids, which take far less memory than numbers in Python
        self._forget()

    def _forget(self) -> None:
        #: A state is a tuple of (bytes read of the next token, token before it, tokens not yet emitted).
        start = ((b"", -1, ()),)
        self.states, self.numbers, self.moves = [start], {start: 0}, [{}]

    def _merged(self, data: bytes) -> list[int]:
        """Tokens of a few bytes, by merging the neighbours of the lowest rank first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merging leaves the border between two tokens in place.

        A row of tokens is what merging gives if and only if this holds for all its neighbours.
        """
        if before < 0:
            return True
        pair = before << 32 | token
        if pair not in self.neighbours:
            if len(self.neighbours) > 5 * self.limit:
                self.neighbours.clear()
            self.neighbours[pair] = self._merged(self.tokens[before] + self.tokens[token]) == [before, token]
        return self.neighbours[pair]

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        paths, ended = [], None
        for read, before, waiting in self.states[state]:
            grown = read + bytes([byte])
            if ended is None and (token := self.ranks.get(grown)) is not None and self._may_follow(before, token):
                ended = (b"", token, (*waiting, token))
            if grown in self.open:
                paths.append((grown, before, waiting))
        paths.append(ended)
        certain = commonprefix([p[2] for p in paths])
        after = tuple((read, before, waiting[len(certain) :]) for read, before, waiting in paths)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        self.moves[state][byte] = self.numbers[after], tuple(certain)
        return self.moves[state][byte]

    def emit(self, data: bytes) -> Iterator[int]:
        """The tokens of one piece, each as soon as it is certain."""
        if len(self.states) > self.limit:
            self._forget()
        state, moves = 0, self.moves
        for byte in data:
            state, certain = moves[state].get(byte) or self._move(state, byte)
            yield from certain
        yield from self.states[state][-1][2]

    def encode(self, pieces: list[str]) -> np.ndarray:
        """The tokens of all pieces in a row; a piece that is a token itself stays whole."""
        known = self.pieces
        if len(known) > 2 * self.limit:
            known.clear()
        for piece in set(pieces).difference(known):
            data = piece.encode()
            whole = self.ranks.get(data)
            known[piece] = np.array([*self.emit(data)] if whole is None else [whole], np.int32).tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, pieces)), np.int32)


@lru_cache(maxsize=1)
def kept_transducer(rank_file: str) -> Transducer:
    """One transducer for all tasks that a Python worker runs, so that they share its states."""
    return Transducer(read_ranks(rank_file))


def decode(ids: Iterable[int], tokens: dict[int, bytes], block: int = 4096) -> Iterator[str]:
    """Text of a stream of tokens, block by block.

    A token may end inside a character; its first bytes then wait in the decoder for the others.
    Bytes that are not UTF-8 become U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for part in batched(ids, block):
        yield machine.decode(b"".join(map(tokens.__getitem__, part)))
    yield machine.decode(b"", final=True)


def encoded(docs: DataFrame, rank_file: str, split_pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, ids): the tokens of each row's whole text, without special tokens.

    A null or empty text has none. Repeated rows are encoded one by one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, split = kept_transducer(rank_file), regex.compile(split_pattern)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                ids = [transducer.encode(split.findall(text)) for text in part.column("text").to_pylist()]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), "int32")
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids array<int>")


@lru_cache(maxsize=1)
def kept_tokens(rank_file: str) -> dict[int, bytes]:
    """The bytes of each token, for all tasks that a Python worker runs."""
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def decoded(ids: str | Column, rank_file: str) -> Column:
    """The text of a column of token ids; null where the ids are null."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = kept_tokens(rank_file)
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.slice(i, TEXTS_AT_ONCE)
                values, edges = rows.values.to_numpy(), rows.offsets.to_pylist()
                texts = ("".join(decode(values[a:b].tolist(), tokens)) for a, b in pairwise(edges))
                yield pa.array([text if valid else None for text, valid in zip(texts, rows.is_valid().to_pylist())], "string")

    return text(ids)
