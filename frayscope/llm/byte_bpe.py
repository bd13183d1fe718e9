"""Byte-level BPE by replaying merges over the distinct pieces of many texts.

Texts are cut into pieces by the split pattern. The distinct new pieces of a
batch form one small corpus, and merges are replayed over all of it at once. Short
pieces are rows of a table; each step applies the lowest merge of every row, which
makes it one token shorter. Long pieces share an inverted index from merged token
to the positions where its pair stands; the lowest rank is applied at all of its
positions, touching only the two neighbouring pairs of each. Encoded pieces are
remembered by the worker, so a piece is merged once and not once a text.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from frayscope.llm import token_columns
from frayscope.llm.token_columns import ID, with_token_ids

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded pieces that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Bytes of the longest piece that is merged as a row of a table.
SHORT = 48
#: Rank of a pair that makes no token.
NO_RANK = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file (base64 token, blank, rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class PairRanks(dict):
    """Rank of the token that two neighbouring ids make, -1 for none; ids of a pair are keyed ``(a << 32) + b``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}

    def __missing__(self, pair: int) -> int:
        found = self[pair] = self.ranks.get(self.tokens[pair >> 32] + self.tokens[pair & 0xFFFFFFFF], -1)
        return found


def replay_merges(pieces: list[bytes], pair_ranks: PairRanks) -> list[list[int]]:
    """Token ids of each non-empty piece, by replaying merges in rank order over all pieces at once."""
    # Pieces lie one after the other; an id of no token keeps them apart.
    end = len(pair_ranks.tokens)
    single = [pair_ranks.ranks[bytes([b])] for b in range(256)]
    symbols = [end]
    for piece in pieces:
        symbols += [single[b] for b in piece]
        symbols.append(end)
    after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
    pending = [-1 if a == end or b == end else pair_ranks[(a << 32) + b] for a, b in zip(symbols, symbols[1:])]
    index: dict[int, list[int]] = {}
    for i, rank in enumerate(pending):
        if rank >= 0:
            if rank in index:
                index[rank].append(i)
            else:
                index[rank] = [i]
    pending.append(-1)
    queue = list(index)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        places = sorted(index.pop(rank, ()))
        for at, i in enumerate(places):
            if pending[i] != rank:
                continue
            gone = after[i]
            right, left = after[gone], before[i]
            symbols[i], pending[gone], after[i], before[right] = rank, -1, right, i
            earlier = False
            for k, a, b in ((left, symbols[left], rank), (i, rank, symbols[right])):
                new = pending[k] = -1 if a == end or b == end else pair_ranks[(a << 32) + b]
                if new >= 0:
                    if new in index:
                        index[new].append(k)
                    else:
                        index[new] = [k]
                        heapq.heappush(queue, new)
                    earlier = earlier or new < rank
            if earlier:  # comes before what is left of this merge
                index.setdefault(rank, []).extend(places[at + 1 :])
                heapq.heappush(queue, rank)
                break
    out, i = [], 1
    for piece in pieces:
        stop, ids = i + len(piece), []
        while i < stop:
            ids.append(symbols[i])
            i = after[i]
        out.append(ids)
        i += 1
    return out


class PairTable:
    """The ranks of all pairs that make a token, as sorted arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    pairs[(a << 32) + b] = rank
        # The last entry is greater than any pair.
        self.pairs = np.array([*sorted(pairs), NO_RANK], np.int64)
        self.ranks = np.array([*(pairs[p] for p in self.pairs[:-1].tolist()), NO_RANK], np.int64)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NO_RANK)


def merge_rows(pieces: list[bytes], table: PairTable) -> list[bytes]:
    """Packed token ids of each non-empty piece, by one merge a step in all pieces with as many tokens."""
    out = [b""] * len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    longest = int(lengths.max(initial=0))
    places, symbols, pending = np.zeros(0, np.int64), np.zeros((0, longest), np.int64), np.zeros((0, longest), np.int64)
    for width in range(longest, 0, -1):
        # Pieces of this length join those that merges have made as short.
        fresh = np.flatnonzero(lengths == width)
        if len(fresh):
            letters = table.single[np.frombuffer(b"".join([pieces[k] for k in fresh.tolist()]), np.uint8)].reshape(-1, width)
            # The last token of a row makes no pair.
            ranks = np.full(letters.shape, NO_RANK)
            ranks[:, :-1] = table.look_up(letters[:, :-1], letters[:, 1:])
            places, symbols, pending = np.append(places, fresh), np.concatenate([symbols, letters]), np.concatenate([pending, ranks])
        at = pending.argmin(1)
        lowest = pending[np.arange(len(at)), at]
        more = lowest < NO_RANK
        packed, size = symbols[~more].astype(ID).tobytes(), width * ID.itemsize
        for k, place in enumerate(places[~more].tolist()):
            out[place] = packed[k * size : (k + 1) * size]
        if width == 1:
            break
        places, at, lowest = places[more], at[more], lowest[more]
        rows, kept = np.arange(len(at)), np.ones((len(at), width), bool)
        kept[rows, at + 1] = False
        symbols, pending = symbols[more][kept].reshape(-1, width - 1), pending[more]
        symbols[rows, at] = lowest
        # The pair after the merged one takes its place.
        pending = pending[kept].reshape(-1, width - 1)
        pending[rows, at] = NO_RANK
        for first in (at - 1, at):
            changed = np.flatnonzero((first >= 0) & (first < width - 2))
            k = first[changed]
            pending[changed, k] = table.look_up(symbols[changed, k], symbols[changed, k + 1])
    return out


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pair_ranks, self.table = PairRanks(ranks), PairTable(ranks)
        self.pattern, self.known = regex.compile(pattern), {}

    def pack(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; a missing text has none."""
        cut = [self.pattern.findall(text or "") for text in texts]
        new = list({piece for pieces in cut for piece in pieces if piece not in self.known})
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = list({piece for pieces in cut for piece in pieces})
            spelled = [p.encode("utf-8", "replace") for p in new]
            short = [k for k, piece in enumerate(spelled) if len(piece) <= SHORT]
            long = [k for k, piece in enumerate(spelled) if len(piece) > SHORT]
            self.known.update(zip([new[k] for k in short], merge_rows([spelled[k] for k in short], self.table), strict=True))
            if long:
                ids = replay_merges([spelled[k] for k in long], self.pair_ranks)
                self.known.update((new[k], np.array(i, ID).tobytes()) for k, i in zip(long, ids, strict=True))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: Iterable[str | None]) -> list[list[int]]:
        """Token ids of each text; a missing text has none."""
        return [np.frombuffer(packed, ID).tolist() for packed in self.pack(list(texts))]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.pair_ranks.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``text`` replaced by ``token_ids``; a null or empty text has an empty array.

    Texts are encoded whole. An input column named ``token_ids`` is replaced.
    """
    return with_token_ids(docs, ByteBpe(ranks))


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes of its ``token_ids`` in ``decoded``; null ids give null."""
    kept = encoded.drop("decoded")
    names = [*kept.columns, "decoded"]
    shared = encoded.sparkSession.sparkContext.broadcast(ByteBpe(ranks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [None if ids is None else shared.value.decode(ids) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names)

    return kept.mapInArrow(decode, StructType([*kept.schema, StructField("decoded", BinaryType())]))


def id_text(ids: np.ndarray) -> bytes:
    """Decimal ids joined by blanks."""
    return " ".join(map(str, ids.tolist())).encode()


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Per document: token count, and digests of its ids and of the bytes decoded from them."""
    return token_columns.token_digests(encode_documents(docs.select("doc_id", "text"), ranks), id_text, ByteBpe(ranks).decode)
