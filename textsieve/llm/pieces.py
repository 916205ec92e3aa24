"""Token ids of texts by the piece table of a SentencePiece model, and texts from token ids.

All substrings of a word that are pieces form a lattice, and folding it gives the encoding
of the word. The steps are relational: list the bounded substrings of all distinct
words of a batch, join them to the piece table, group the found edges by word and
fold them. They run on whole columns of words inside the tasks, so nothing is
shuffled. Models of merged pieces fix the order of the fold: of all neighbours
that join to a piece, those with the best one are joined first.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.tables import by_slices

SPACE = "▁"  # stands for a space in piece tables
WORD = re.compile(r" +[^ \n]*|[^ \n]+|\n")
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.iinfo("i4").max  # order of what is no piece
GROUP = 60_000  # characters of words that one lattice covers
LONG = 100  # characters from which a word is folded on its own


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Spread code points over 64 bits."""
    x = (codes.astype("u8") + np.uint64(1)) * BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


class PieceTable:
    """Pieces with their ids and order, looked up by the hash of their characters."""

    def __init__(self, model: bytes):
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = table.get_piece_size()
        self.texts: list[str | None] = [None] * size
        self.bytes: dict[int, int] = {}
        hashes, scores = {}, np.full(size, -np.inf)
        for i in range(size):
            piece = table.id_to_piece(i)
            if table.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (table.is_control(i) or table.is_unknown(i) or table.is_unused(i)):
                text = piece.replace(SPACE, " ")
                if WORD.match(text).end() < len(text):
                    raise ValueError(f"piece {i} spans several words")
                self.texts[i] = text
                scores[i] = table.get_score(i)
                hashes[text] = i
        if len(self.bytes) < 256:
            raise ValueError("the model has no pieces for single bytes")
        # Equal scores share a place; the last one is that of no piece.
        self.order = np.append(np.unique(-scores, return_inverse=True)[1], NEVER).astype("i4")
        self.longest = max(map(len, hashes))
        keys = np.array([self._hash(_letters([t]))[0, 0] for t in hashes], "u8")
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(list(hashes.values()), "i4")[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True

    def _hash(self, letters: np.ndarray) -> np.ndarray:
        found = np.zeros((len(letters), 1), "u8")
        for column in _mixed(letters).T:
            found = found * BASE + column[:, None]
        return found

    def _join(self, hashes: np.ndarray) -> np.ndarray:
        """Id of the piece for each hash, or -1."""
        out = np.full(hashes.shape, -1, "i4")
        at = np.nonzero(self.maybe[hashes >> np.uint64(44)])
        own = hashes[at]
        place = np.minimum(np.searchsorted(self.keys, own), len(self.keys) - 1)
        out[at] = np.where(self.keys[place] == own, self.ids[place], -1)
        return out

    def _lattice(self, words: list[str]) -> np.ndarray:
        """Id of the piece by size, start and word, or -1; all words have the same length."""
        letters = _mixed(_letters(words))
        count, length = letters.shape
        found = np.full((min(self.longest, length) + 1, length + 1, count), -1, "i4")
        hashes = np.zeros((count, length + 1), "u8")
        for size in range(1, len(found)):
            hashes = hashes[:, :length - size + 1] * BASE + letters[:, size - 1:]
            found[size, :length - size + 1] = self._join(hashes).T
        return found

    def _fold(self, lattice: np.ndarray) -> np.ndarray:
        """Sizes of the parts by start and word; 0 where no part starts.

        Each step joins in every word the two neighbours whose piece comes first.
        """
        most, length, count = len(lattice) - 1, lattice.shape[1] - 1, lattice.shape[2]
        sizes, before = np.ones((2, length + 1, count), "i4")  # of the part that starts, or ends, there
        sizes[length] = before[0] = 0
        next_joins = np.full((length, count), NEVER, "i4")
        if most > 1:
            next_joins[:-1] = self.order[lattice[2, :length - 1]]
        words = np.arange(count)

        def joined(start: np.ndarray, size: np.ndarray, own: np.ndarray) -> np.ndarray:
            return np.where(size <= most, self.order[lattice[np.minimum(size, most), start, own]], NEVER)

        while len(words):
            at = next_joins.argmin(0)
            column = np.flatnonzero(next_joins[at, np.arange(len(words))] < NEVER)
            if 2 * len(column) < len(words):  # finished words leave
                next_joins, words, at = next_joins[:, column], words[column], at[column]
                column = np.arange(len(words))
            else:
                at = at[column]
            own = words[column]
            left = sizes[at, own]
            size = left + sizes[at + left, own]
            next_joins[at + left, column] = NEVER
            sizes[at + left, own] = 0
            sizes[at, own] = before[at + size, own] = size
            after = sizes[at + size, own]
            next_joins[at, column] = np.where(after > 0, joined(at, size + after, own), NEVER)
            inner = np.flatnonzero(at)
            at, column, own, size = at[inner], column[inner], own[inner], size[inner]
            outer = before[at, own]
            next_joins[at - outer, column] = joined(at - outer, outer + size, own)
        return sizes[:length]

    def _fold_long(self, lattice: np.ndarray) -> np.ndarray:
        """``_fold`` for one long word, with the possible joins in a heap."""
        most, length = len(lattice) - 1, lattice.shape[1] - 1
        order = self.order[lattice[:, :, 0]].tolist()
        sizes, before = [1] * length + [0], [0] + [1] * length
        joins = [(order[2][i], i, 2) for i in range(length - 1) if order[2][i] < NEVER]
        heapify(joins)
        while joins:
            _, at, size = heappop(joins)
            left = sizes[at]
            if not left or left == size or left + sizes[at + left] != size:
                continue  # a part has changed since
            sizes[at + left], sizes[at], before[at + size] = 0, size, size
            for start, new in ((at - before[at], before[at] + size), (at, size + sizes[at + size])):
                if size < new <= most and order[new][start] < NEVER:
                    heappush(joins, (order[new][start], start, new))
        return np.array(sizes[:length], "i4")[:, None]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several words of one length, one word after the other, and how many each has."""
        lattice = self._lattice(words)
        sizes = (self._fold if len(words[0]) < LONG else self._fold_long)(lattice).T
        word, start = np.nonzero(sizes)
        ids = lattice[sizes[word, start], start, word]
        counts = np.bincount(word, minlength=len(words))
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # characters without a piece become their bytes
            spelt = [[self.bytes[b] for b in words[word[i]][start[i]].encode()] for i in unknown.tolist()]
            times = np.ones(len(ids), "i8")
            times[unknown] = [len(s) for s in spelt]
            ids = np.repeat(ids, times)
            ids[ids < 0] = np.concatenate(spelt)
            counts = np.bincount(word, times, len(words)).astype("i8")
        return ids, counts

    def encode(self, texts: list[str | None]) -> list[np.ndarray | None]:
        """Ids of whole texts; each distinct word is encoded once."""
        numbers: dict[str, int] = defaultdict(lambda: len(numbers))
        spelt = [None if t is None else np.fromiter(
            map(numbers.__getitem__, WORD.findall(f" {t}" if t else "")), "i4") for t in texts]
        if not numbers:
            return [None if s is None else s for s in spelt]
        words = sorted(numbers, key=len)
        place = np.empty(len(words), "i8")  # of each word in order of length
        place[np.fromiter(map(numbers.__getitem__, words), "i8", len(words))] = np.arange(len(words))
        parts, at = [], 0
        while at < len(words):
            length = len(words[at])
            stop = at + max(1, GROUP // length) if length < LONG else at + 1
            group = [w for w in words[at:stop] if len(w) == length]
            parts.append(self.encode_words(group))
            at += len(group)
        ids, sizes = (np.concatenate(p) for p in zip(*parts))
        starts = np.cumsum(sizes) - sizes

        def joined(own: np.ndarray) -> np.ndarray:
            own = place[own]
            n = sizes[own]
            return ids[np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())]

        return [None if s is None else joined(s) for s in spelt]

    def decode(self, ids) -> str:
        """The text of token ids."""
        return b"".join(map(self.spelling().__getitem__, ids)).decode("utf-8", "replace")[1:]

    def spelling(self) -> list[bytes]:
        """UTF-8 bytes of each piece; empty for control pieces."""
        if not hasattr(self, "_spelling"):
            values = {i: bytes([b]) for b, i in self.bytes.items()}
            self._spelling = [values.get(i, (t or "").encode()) for i, t in enumerate(self.texts)]
        return self._spelling


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, model: str) -> Column:
    """Token ids of whole texts, as the model's own library gives them.

    Null stays null, and an empty text has no ids. Characters without a piece
    become their UTF-8 bytes.
    """
    table = _read(model)
    return by_slices("array<int>", lambda: PieceTable(table).encode)(text)


def decode(ids: Column, model: str) -> Column:
    """Texts of token ids; the exact inverse of ``encode``."""
    table = _read(model)

    def decoder():
        pieces = PieceTable(table)
        return lambda rows: [None if ids is None else pieces.decode(ids) for ids in rows]

    return by_slices("string", decoder)(ids)


def encode_and_verify(text: Column, model: str) -> Column:
    """Struct of ``token_ids`` and ``restored``: whether they decode to exactly the text.

    Both steps share a worker, which then holds the texts only once.
    """
    table = _read(model)

    def verifier():
        pieces = PieceTable(table)

        def both(texts: list[str | None]) -> list[tuple]:
            found = pieces.encode(texts)
            return [(ids, ids is None or pieces.decode(ids.tolist()) == t) for ids, t in zip(found, texts)]

        return both

    return by_slices("struct<token_ids: array<int>, restored: boolean>", verifier)(text)


def encode_documents(docs: DataFrame, model: str, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """One row (``doc_id``, ``token_ids``, ``n_tokens``) for each row of ``docs``."""
    return docs.select(F.col(doc_id).alias("doc_id"), encode(F.col(text), model).alias("token_ids")) \
        .withColumn("n_tokens", F.when(F.col("token_ids").isNotNull(), F.size("token_ids")).cast("long"))
