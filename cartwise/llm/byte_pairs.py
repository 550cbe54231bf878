"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one encoding, so one token is
enough to describe it: the last one.  The last token of a longer prefix is
the vocabulary entry that ends there and may follow the last token of what
stands before it.  Appending bytes therefore only adds entries, and an edit
only changes entries from the edit on, until they agree with the old ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# words and numbers with one leading space, contractions, other signs, white space
SPLIT_PATTERN = (
    r"(?V1) ?\p{L}++| ?\p{N}++|'(?:[stmd]|re|ve|ll)| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
CACHED_PIECES = 400_000
CACHED_PAIRS = 400_000
SHORT_PIECE = 40


class BytePairEncoder:
    """Encodes texts by a table of token ranks, as merging by rank would."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._numbers = {rank: str(rank) for rank in self.tokens}
        self._longest = max(map(len, ranks), default=1)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pieces: dict[str, tuple[int, ...]] = {}
        # finds the tokens that end at each byte, the longest first
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()
        self._pairs: dict[tuple[int, int], bool] = {}
        self._borders: dict[tuple[int, int], list[tuple[bytes, float]]] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens that merge into this one last; None for a byte or if merging never gives it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                return None
            _, place = min(ranked)
            parts[place : place + 2] = [parts[place] + parts[place + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _border(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at one end of a token while it is merged, each with the rank that absorbs it.

        ``side`` 0 is the left end, 1 the right end.  Empty if merging never gives the token.
        """
        if (token, side) not in self._borders:
            part, absorbed, found = self.tokens[token], float("inf"), []
            while True:
                found.append((part, absorbed))
                if len(part) == 1:
                    break
                halves = self._halves(part)
                if halves is None:
                    found = []
                    break
                absorbed, part = self.ranks[part], halves[side]
            self._borders[token, side] = found
        return self._borders[token, side]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether the two tokens side by side stay as they are.  -1 stands for a beginning.

        They do unless parts at their common border merge before either part
        is absorbed by its own token; of equal merges the left one comes first.
        """
        pair = first, second
        if pair not in self._pairs:
            if len(self._pairs) >= CACHED_PAIRS:
                self._pairs.clear()
            right = self._border(second, 0)
            left = self._border(first, 1) if first >= 0 else []
            ranks = self.ranks
            self._pairs[pair] = bool(right) and not any(
                (rank := ranks.get(a + b)) is not None and rank < until_a and rank <= until_b
                for a, until_a in left for b, until_b in right
            )
        return self._pairs[pair]

    def extend(self, last: list[int], data: bytes, until: int | None = None) -> list[int]:
        """Add the last token of each longer prefix of ``data``, up to ``until`` bytes.

        ``last[i]`` belongs to the first ``i`` bytes; ``last[0]`` is -1.
        """
        pairs, done = self._pairs, len(last)
        begin = max(0, done - self._longest)
        for place, (token, size) in self._endings.iter(data[begin:until].decode("latin-1")):
            end = begin + place + 1
            if end == done:
                pair = last[end - size], token
                fits = pairs.get(pair)
                if fits or fits is None and self.may_follow(*pair):
                    last.append(token)
                    done += 1
        return last

    def edit(self, last: list[int], before: bytes, start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace ``before[start:end]`` by ``new``; entries are recomputed only near the edit.

        Once as many successive entries as the longest token has bytes agree
        with the old ones, all later entries do too.
        """
        after = before[:start] + new + before[end:]
        changed, shift, agreeing = last[: start + 1], len(after) - len(before), 0
        while len(changed) <= len(after) and agreeing < self._longest:
            place = len(changed)
            self.extend(changed, after, place)
            same = place > start + len(new) and changed[place] == last[place - shift]
            agreeing = agreeing + 1 if same else 0
        return after, changed + last[len(changed) - shift :]

    def tokens_of(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens describe."""
        found, end = [], len(last) - 1
        while end:
            found.append(last[end])
            end -= len(self.tokens[last[end]])
        return found[::-1]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """The tokens of one piece; those of short pieces are kept."""
        data = piece.encode()
        whole = self.ranks.get(data)
        found = (whole,) if whole is not None else tuple(self.tokens_of(self.extend([-1], data)))
        if len(data) <= SHORT_PIECE:
            self._pieces[piece] = found
        return found

    def encode_pieces(self, text: str) -> list[tuple[int, ...]]:
        """The tokens of each piece that the split pattern finds."""
        if len(self._pieces) > CACHED_PIECES:
            self._pieces.clear()
        pieces = self._split(text)
        found = list(map(self._pieces.get, pieces))
        if None in found:
            known, encode = self._pieces.get, self.encode_piece
            found = [tokens or known(piece) or encode(piece) for tokens, piece in zip(found, pieces, strict=True)]
        return found

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(self.encode_pieces(text)))

    def listed(self, tokens: Iterable[int]) -> str:
        """The tokens as decimal numbers, joined by commas."""
        return ",".join(map(self._numbers.__getitem__, tokens))

    def decode(self, tokens: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, tokens))


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks from lines that hold a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def encoder_for(content: bytes) -> BytePairEncoder:
    """One encoder, with what it has cached, for all tasks of a Python worker."""
    return BytePairEncoder(parse_ranks(content))


def share_ranks(spark: SparkSession, path: str):
    """Broadcast a rank file (about 1 MB) that the driver can read."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``tokens`` (array of int) of every row's whole text.

    A null text counts as empty and has no tokens.  Repeated rows are encoded
    alike, rows with a null id too.  Other columns are not read.
    """
    shared = share_ranks(docs.sparkSession, ranks_path)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            for part in slices(batch):
                tokens = pa.array([encoder.encode(text or "") for text in part.column(1).to_pylist()], pa.list_(pa.int32()))
                yield pa.record_batch([part.column(0), tokens], [id_col, "tokens"])

    rows = docs.select(docs[id_col].cast("bigint").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return rows.mapInArrow(encode, f"`{id_col}` bigint, tokens array<int>")


def decode_tokens(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """The id and ``text`` that each row's ``tokens`` stand for; null tokens give an empty text."""
    shared = share_ranks(encoded.sparkSession, ranks_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = pa.array([encoder.decode(tokens or ()) for tokens in part.column(1).to_pylist()], pa.binary())
                yield pa.record_batch([part.column(0), texts.cast(pa.string())], [id_col, "text"])

    return encoded.select(F.col(id_col).cast("bigint").alias(id_col), "tokens").mapInArrow(decode, f"`{id_col}` bigint, text string")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that the Python objects of few rows exist at a time."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
