"""Pack documents into training sequences of several context lengths.

A document fills as many of the longest windows as it can.  What is left of it is
routed to the shortest tier that holds it, and each tier is packed by itself, so
short documents mostly train in short contexts.  A window's last gap is closed with
documents of shorter tiers, and only the last of them is cut.  Every window is thus
exactly as long as its tier and holds no padding.

Each partition packs its own documents in one pass and keeps only the few that wait
for a window, so nothing is shuffled and memory does not grow with the data.  One
sequence per partition may end short of a tier.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tokens import word_ids

_WIDTH = 4  # bytes of a stored token id
_SENT_BYTES = 8 << 20

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("tokens", pa.binary()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
        ("context_length", pa.int32()),
        ("step_group", pa.int32()),
    ]
)


@dataclass
class Piece:
    """Tokens `start` to `start + length` of a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    tokens: memoryview

    @property
    def length(self) -> int:
        return len(self.tokens) // _WIDTH

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _WIDTH
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.tokens[:at]),
            Piece(self.doc_id, self.start + length, self.doc_tokens, self.tokens[at:]),
        )


class TierPacker:
    """Turns documents into windows: lists of pieces that fill a tier exactly.

    A tier starts to pack once `reserve` windows' worth of documents wait in it, so
    that a window can choose among several.
    """

    def __init__(self, tiers: Sequence[int], reserve: int = 8):
        self.tiers = sorted(tiers)
        self.reserve = reserve
        self.waiting: dict[int, deque[Piece]] = {tier: deque() for tier in self.tiers}
        self.held = dict.fromkeys(self.tiers, 0)

    def _wait(self, piece: Piece, first: bool = False) -> int:
        tier = next(t for t in self.tiers if piece.length <= t)
        (self.waiting[tier].appendleft if first else self.waiting[tier].append)(piece)
        self.held[tier] += piece.length
        return tier

    def _take(self, tier: int) -> Piece:
        piece = self.waiting[tier].popleft()
        self.held[tier] -= piece.length
        return piece

    def _window(self, length: int, longest_first: list[int]) -> list[Piece]:
        """A window of `length` from the waiting documents of some tiers, whole ones first."""
        pieces, room = [], length
        for tier in longest_first:
            while self.waiting[tier] and self.waiting[tier][0].length <= room:
                pieces.append(self._take(tier))
                room -= pieces[-1].length
        if room:
            shortest = next(t for t in reversed(longest_first) if self.waiting[t])
            head, rest = self._take(shortest).cut(room)
            pieces.append(head)
            self._wait(rest, first=True)
        return pieces

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        longest = self.tiers[-1]
        while document.length >= longest:
            head, document = document.cut(longest)
            yield [head]
        if document.length:
            tier = self._wait(document)
            while self.held[tier] >= self.reserve * tier:
                yield self._window(tier, [t for t in reversed(self.tiers) if t <= tier])

    def finish(self) -> Iterator[list[Piece]]:
        """Windows of all that still waits; only the last may be shorter than every tier."""
        every = self.tiers[::-1]
        for tier in every:
            while sum(self.held.values()) >= tier:
                yield self._window(tier, every)
        if rest := sum(self.held.values()):
            yield self._window(rest, every)


class StepGroups:
    """Deals sequences to training steps so that all steps carry about as many tokens."""

    def __init__(self, groups: int, turn: int):
        self.loads = [(0, (g + turn) % groups, g) for g in range(groups)]
        heapq.heapify(self.loads)

    def add(self, length: int) -> int:
        load, turn, group = self.loads[0]
        heapq.heapreplace(self.loads, (load + length, turn, group))
        return group


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer: str | None = None,
    end_id: int = 2,
    tiers: Sequence[int] = (512, 1024, 2048, 4096),
    step_groups: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, in the sequence that trains on it.

    `tokens` holds the piece's ids as little-endian unsigned 32-bit numbers; a
    document is its text's ids and `end_id`, and `start` counts from there.
    `sequence_id` and `offset` place the piece; the pieces of a sequence follow each
    other without a gap.  `context_length` is the tier to train the sequence in (a
    sequence that falls short of it is padded) and `step_group` the training step.

    A null or empty text is a document of `end_id` alone.  Repeated rows are packed
    each on its own.  An empty table gives no pieces.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part = word_ids(tokenizer), TaskContext.get().partitionId()
        packer, steps = TierPacker(tiers), StepGroups(step_groups, part)
        end, longest = end_id.to_bytes(_WIDTH, "little"), max(tiers)

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    tokens = memoryview(ids.of_text(text.as_py()) + end)
                    yield from packer.add(Piece(doc_id, 0, len(tokens) // _WIDTH, tokens))
            yield from packer.finish()

        rows, size = [], 0
        for number, pieces in enumerate(windows()):
            length = sum(piece.length for piece in pieces)
            context = length if length in packer.tiers else longest
            group, offset = steps.add(context), 0
            for p in pieces:
                rows.append(
                    (p.doc_id, p.start, p.length, p.doc_tokens, bytes(p.tokens), (part << 33) + number, offset, context, group)
                )
                offset += p.length
                size += len(p.tokens)
            if size >= _SENT_BYTES:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
                rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    schema = (
        "doc_id long, start long, length long, doc_tokens long, tokens binary, "
        "sequence_id long, offset long, context_length int, step_group int"
    )
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
