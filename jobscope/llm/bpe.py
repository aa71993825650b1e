"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

Texts are split by a pattern, and the distinct pieces of a large group of documents are
encoded together.  An index from each rank to the places where two neighbouring tokens
form that token is replayed in order of rank: all places of a merge change at once, and
only the pairs beside them are looked up again.  Every document is then put together
from its pieces' tokens.  The work needs no shuffle.

Token ids travel as packed little-endian 32-bit integers, the form in which corpora are
stored for training.

Results for odd rows: a null or empty text has no tokens; ids outside the vocabulary
fail the decoding.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.llm.frames import text_groups

#: The vocabulary's pattern: contractions, then letters, digits or signs with at most one
#: space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose pieces are encoded together.
GROUP_CHARS = 5_000_000
NONE = np.iinfo(np.int32).max


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file, in order of rank.

    Each line has a token in base 64 and its rank; ranks run from zero without gaps.
    """
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return tuple(ranks[i] for i in range(len(ranks)))


class Merges:
    """What two neighbouring tokens become, looked up for many pairs at once."""

    def __init__(self, tokens: tuple[bytes, ...]):
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.size = len(tokens) + 1  # one more number parts the pieces
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        # A token that can join a neighbour into a token of lower rank than its own.
        self.early = np.zeros(self.size, bool)
        pairs = {}
        for token, made in self.rank.items():
            for i in range(1, len(token)):
                left, right = self.rank.get(token[:i]), self.rank.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = made
                    self.early[left] |= made < left
                    self.early[right] |= made < right
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merged token, NONE where there is no such token."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.made[at], NONE)


@cache
def merges_of(tokens: tuple[bytes, ...]) -> Merges:
    return Merges(tokens)


def encode_pieces(pieces: list[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all pieces in one array, and where each piece's tokens begin."""
    edge = merges.size - 1
    whole = [merges.rank.get(p) for p in pieces]
    lengths = np.array([1 if r is not None else len(p) for r, p in zip(whole, pieces, strict=True)], np.int64)
    heads = np.cumsum(lengths + 1) - lengths
    total = int((lengths + 1).sum()) + 1
    token = np.full(total, edge, np.int32)
    raw = np.frombuffer(b"\0".join(p if r is None else b"\0" for r, p in zip(whole, pieces, strict=True)), np.uint8)
    token[1 : 1 + len(raw)] = merges.byte[raw]
    token[heads - 1] = edge
    known = np.array([r is not None for r in whole], bool)
    token[heads[known]] = [r for r in whole if r is not None]
    owner = np.repeat(np.arange(len(pieces)), lengths + 1)

    after, before = np.arange(1, total + 1, dtype=np.int32), np.arange(-1, total - 1, dtype=np.int32)
    pair = np.append(merges.of(token[:-1], token[1:]), np.int32(NONE))
    pair[heads[known]] = NONE
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    waiting: list[int] = []

    def note(at: np.ndarray) -> None:
        """File places under the rank of the pair that begins there."""
        ranks = pair[at]
        at, ranks = at[ranks != NONE], ranks[ranks != NONE]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        for rank, own in zip(ranks[np.append(0, cuts)].tolist(), np.split(at, cuts), strict=True):
            if rank not in places:
                heapq.heappush(waiting, rank)
            places[rank].append(own)

    note(np.arange(total))
    while waiting:
        rank = heapq.heappop(waiting)
        at = np.unique(np.concatenate(places.pop(rank)))
        at = at[pair[at] == rank]
        if len(at) > 1 and merges.early[rank]:
            # The new token may have to merge again first: take each piece's leftmost place.
            first = np.append(True, owner[at[1:] - 1] != owner[at[:-1] - 1])
            note(at[~first])
            at = at[first]
        elif len(at) > 1:
            # Of places that overlap, as in a run of one letter, every second one goes.
            index = np.arange(len(at))
            linked = np.append(False, after[at[:-1]] == at[1:])
            at = at[(index - np.maximum.accumulate(np.where(linked, 0, index))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        token[at], token[gone], pair[gone] = rank, -1, NONE
        after[at] = after[gone]
        before[after[at]] = at
        near = np.unique(np.concatenate((at, before[at])))
        pair[near] = merges.of(token[near], token[after[near]])
        note(near)
    alive = token >= 0
    starts = np.cumsum(alive) - alive
    return token[alive], np.append(starts[heads], alive.sum())


def encode_group(texts: list[str], merges: Merges, split: regex.Pattern) -> Iterator[bytes]:
    """Each text's token ids, packed."""
    number: dict[str, int] = defaultdict(count().__next__)
    documents = [np.array([number[p] for p in split.findall(t)], np.int32) for t in texts]
    if not number:
        yield from (b"" for _ in texts)
        return
    tokens, starts = encode_pieces([p.encode() for p in number], merges)
    tokens, sizes = tokens.astype("<u4"), np.diff(starts) - 1  # less the mark between pieces
    for pieces in documents:
        size = sizes[pieces]
        jump = np.repeat(starts[pieces] - np.cumsum(size) + size, size)
        yield tokens[jump + np.arange(len(jump))].tobytes()


def decode_ids(ids: bytes | None, tokens: tuple[bytes, ...]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(text: Column | str, tokens: tuple[bytes, ...], pattern: str = PATTERN) -> Column:
    """A text's token ids as packed little-endian 32-bit integers, without special tokens."""

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        merges, split = merges_of(tokens), regex.compile(pattern)
        for batch in batches:
            for group in text_groups(batch, GROUP_CHARS):
                yield pd.Series(list(encode_group(group, merges, split)), dtype=object)

    return encoded(text)


def decode(ids: Column | str, tokens: tuple[bytes, ...]) -> Column:
    """The bytes of packed token ids."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([decode_ids(x, tokens) for x in batch], dtype=object)

    return decoded(ids)


def round_trip(text: Column | str, tokens: tuple[bytes, ...], pattern: str = PATTERN) -> Column:
    """A struct of a text's packed token ids and the bytes they ``decoded`` to again.

    The same as ``encode`` and then ``decode``, in one Python worker instead of two.
    """

    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merges, split = merges_of(tokens), regex.compile(pattern)
        for batch in batches:
            for group in text_groups(batch, GROUP_CHARS):
                ids = list(encode_group(group, merges, split))
                yield pd.DataFrame({"ids": ids, "decoded": [decode_ids(x, tokens) for x in ids]}, dtype=object)

    return both(text)
