"""SentencePiece BPE by a table of distinct marked words.

SentencePiece marks white space with a character of its own. No piece of the
models read here continues after a letter into such a mark, so a text's pieces
are those of its marked words, each on its own. A worker keeps a table from
marked word to ids, segments each distinct word once and joins the ids back by
the words' positions.
"""

from __future__ import annotations

import codecs
import heapq
import re
from dataclasses import dataclass
from itertools import groupby
from operator import add

import numpy as np
from pyspark.sql import DataFrame

from frayscope.llm.token_columns import ID, token_digests, with_token_ids

#: How SentencePiece marks white space.
MARK = "▁"
#: Marked words that a worker remembers before it starts afresh, and their greatest length.
REMEMBERED = 500_000
LONGEST_REMEMBERED = 200

# Each byte that is no part of a character decodes to one replacement character.
codecs.register_error("replace_byte", lambda error: ("�", error.start + 1))


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a BPE model with byte fallback: their ids and scores, what each
    id decodes to, the ids of the 256 bytes, and the begin and end ids."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    bytes: list[int]
    begin: int
    end: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file whose texts are taken as they are, with a mark put in front.

    Raises ``ValueError`` for models that change texts first, have no byte
    pieces, or have pieces that continue after a letter into a mark.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
    ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
    sample = " ﬁ  A é "
    if model.normalize(sample) != MARK + sample.replace(" ", MARK):
        raise ValueError(f"{path} changes texts before it encodes them")
    if any(MARK in piece.lstrip(MARK) for piece in ids):
        raise ValueError(f"{path} has pieces that span words")
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces")
    surfaces = [b"" if model.is_control(i) else piece.replace(MARK, " ").encode() for i, piece in enumerate(pieces)]
    surfaces[model.unk_id()] = " ⁇ ".encode()
    for byte, i in enumerate(byte_ids):
        surfaces[i] = bytes([byte])
    return Vocabulary(ids, {piece: model.get_score(i) for piece, i in ids.items()}, surfaces, byte_ids, model.bos_id(), model.eos_id())


class PieceTable:
    """The distinct marked words a worker has met, each with its packed ids."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}
        self.costs = {piece: -score for piece, score in vocabulary.scores.items() if len(piece) > 1}
        self.packed = {piece: ID.type(i).tobytes() for piece, i in vocabulary.ids.items()}
        self.packed_bytes = [ID.type(i).tobytes() for i in vocabulary.bytes]
        self.silent = {i for i, surface in enumerate(vocabulary.surfaces) if not surface}
        self.marked = {i for piece, i in vocabulary.ids.items() if piece.startswith(MARK)}
        joining = re.escape("".join(sorted({c for piece in vocabulary.ids if len(piece) > 1 for c in piece} - {MARK})))
        # A character that no longer piece holds stands alone.
        self.words = re.compile(f"{MARK}*[{joining}]+|{MARK}+|(?s:.)" if joining else "(?s:.)")
        self.ends = [ID.type(i).tobytes() for i in (vocabulary.begin, vocabulary.end)]

    def segment(self, word: str) -> bytes:
        """Packed ids of one marked word: the pair with the best score merges first, the leftmost among equals."""
        costs, symbols, last = self.costs, list(word), len(word)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        queue = [(costs[pair], i, pair) for i, pair in enumerate(map(add, word, word[1:])) if pair in costs]
        heapq.heapify(queue)
        while queue:
            _, left, pair = heapq.heappop(queue)
            right = after[left]
            if right == last or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right], after[left] = pair, "", after[right]
            for i, j in ((before[left], left), (left, after[right])):
                if i >= 0 and j < last:
                    before[j], new = i, symbols[i] + symbols[j]
                    if new in costs:
                        heapq.heappush(queue, (costs[new], i, new))
        return b"".join([self.packed.get(symbol) or b"".join([self.packed_bytes[b] for b in symbol.encode("utf-8", "replace")]) for symbol in symbols if symbol])

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a text between the begin and end ids; a missing text is like an empty one."""
        words = self.words.findall(MARK + text.replace(" ", MARK)) if text else []
        known = self.known
        try:
            packed = b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > REMEMBERED:
                known.clear()
            new = {word: self.segment(word) for word in set(words).difference(known)}
            packed = b"".join([known[word] if word in known else new[word] for word in words])
            known.update((word, ids) for word, ids in new.items() if len(word) <= LONGEST_REMEMBERED)
        return self.ends[0] + packed + self.ends[1]

    def pack(self, texts: list[str | None]) -> list[bytes]:
        return [self.encode(text) for text in texts]

    def decode_bytes(self, ids: list[int]) -> bytes:
        return self.decode(ids).encode()

    def decode(self, ids: list[int]) -> str:
        """The text of ids: without begin and end, and without the mark put in front."""
        surfaces, silent = self.vocabulary.surfaces, self.silent
        # Bytes on either side of a silent id make no character together.
        runs = [ids[1:-1]] if silent.isdisjoint(ids[1:-1]) and silent.issuperset(ids[:1] + ids[-1:]) else [list(run) for hushed, run in groupby(ids, silent.__contains__) if not hushed]
        text = "".join([b"".join([surfaces[i] for i in run]).decode("utf-8", "replace_byte") for run in runs])
        # Only a mark is taken off, not the byte piece of a blank.
        return text[1:] if runs and runs[0] and runs[0][0] in self.marked else text


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``text`` replaced by ``token_ids``, begin and end ids included.

    A null or empty text has these two alone. Texts are encoded whole; repeated
    rows are encoded each. An input column named ``token_ids`` is replaced.
    """
    return with_token_ids(docs, PieceTable(vocabulary))


def id_bytes(ids: np.ndarray) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return ids.astype(ID).tobytes()


def digest_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    return token_digests(encode_documents(docs.select("doc_id", "text"), vocabulary), id_bytes, PieceTable(vocabulary).decode_bytes)
