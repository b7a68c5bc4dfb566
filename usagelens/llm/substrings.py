"""Remove passages that already stand elsewhere in the corpus.

Every window of `width` consecutive words that also starts earlier is removed, word
by word.  Almost all windows of a corpus occur once, so the work is to find the few
that do not without moving the others:

1. Documents are dealt into groups of a bounded size.  Each group counts its windows
   in a count-min sketch, of which it sends only the cells it touched.
2. The partial sketches are merged, each task summing one range of cells.  Cells with
   a total of two or more go back to the groups that touched them.  A sketch can only
   overestimate, so every repeated window lies in such a cell.
3. Each group compares exact digests of just those windows and sends the earliest copy
   of each, so even a passage in every document is sent once a group.  Equal digests
   meet in one task, and all but the earliest are reported back as repeats.
4. The groups cut the repeats out of their texts.

The sketch has many cells per window at any size of the corpus, but it is never held
or sent whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text in a group of documents.
GROUP_BYTES = 8 << 20
#: Bytes of text whose windows one merging task compares.
SHARE_BYTES = 4 * GROUP_BYTES
#: Cells of the sketch for each byte of text: some hundred for each window.
CELLS_PER_BYTE = 16

_CODEC = "zstd"
_PART = "part int, share int, cells binary, ids binary, starts binary"
_FIELDS = [("part", pa.int32()), ("share", pa.int32()), ("cells", pa.binary()), ("ids", pa.binary()), ("starts", pa.binary())]


def squeeze(values: np.ndarray) -> bytes:
    """`values` compressed by byte position, which suits sorted steps and small numbers."""
    planes = np.ascontiguousarray(values.view("u1").reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec=_CODEC, asbytes=True)


def unsqueeze(data: bytes, dtype: str) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec=_CODEC), "u1").reshape(size, n)
    return np.ascontiguousarray(planes.T).view(dtype).reshape(n)


class Text:
    """The words of a document, joined by single spaces, and where each begins and ends."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.joined = b" ".join(self.words)
        lengths = np.fromiter(map(len, self.words), "i8", len(self.words))
        self.ends = np.cumsum(lengths + 1) - 1
        self.begins = self.ends - lengths

    def digests(self, width: int, at: Iterable[int]) -> list[bytes]:
        """128-bit digests of the windows that start at the words `at`."""
        digest, joined = xxhash.xxh3_128_digest, self.joined
        at = np.asarray(at, "i8")
        return [digest(joined[a:b]) for a, b in zip(self.begins[at].tolist(), self.ends[at + width - 1].tolist())]


#: Odd multiplier of the rolling hash over words, and its inverse modulo 2**64.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([np.ones(1, "u8"), np.full(max(n - 1, 0), base, "u8")]))[:n]


def _mix(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        return values ^ (values >> np.uint64(33))


def window_cells(text: Text, width: int, cells: int) -> np.ndarray:
    """The sketch cell of every window of `text`, from a rolling hash over its words."""
    n = len(text.words)
    if n < width:
        return np.empty(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.words), "u8", n)
    with np.errstate(over="ignore"):
        total = np.concatenate([np.zeros(1, "u8"), np.cumsum(hashes * _powers(_STEP, n))])
        return _mix((total[width:] - total[:-width]) * _powers(_BACK, n - width + 1)) >> np.uint64(64 - cells)


def _column(table: pa.Table, name: str) -> list:
    return table.column(name).to_pylist()


def _in_order(texts: pa.Table) -> pa.Table:
    """The documents of a group in corpus order; rows that tie are equal, so any run gives the same order."""
    return texts.sort_by([("place", "ascending"), ("text", "ascending")])


def _table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * len(_FIELDS)
    return pa.table([pa.array(c, t) for c, (_, t) in zip(columns, _FIELDS)], names=[n for n, _ in _FIELDS])


def _shares(keys: np.ndarray, shares: int, bits: int) -> Iterator[tuple[int, slice]]:
    """Slices of the sorted `keys` of `bits` bits by the `shares` tasks that merge them."""
    limits = [(n << bits) // shares for n in range(1, shares)]
    edges = [0, *np.searchsorted(keys, np.array(limits, "u8")).tolist(), len(keys)]
    return ((n, slice(a, b)) for n, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)


def remove_repeats(
    spark: SparkSession,
    docs: DataFrame,
    *,
    width: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document without the words of windows that start earlier in the corpus.

    Returns `doc_id`, `n_words`, `n_removed` and `text`: the words left, joined by
    single spaces.  Earlier means in a document with a smaller `doc_id`, or before in
    the same one; windows are judged on the input, not on what is left of it.  Null
    and empty texts have no words, and texts shorter than `width` lose none.  Rows that
    repeat a `doc_id` are documents of their own, in the order of their texts; those
    without one come last, in an order that only depends on their texts.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, math.ceil(size / GROUP_BYTES))
    bits = min(63, max(16, math.ceil(math.log2(size * CELLS_PER_BYTE + 1))))
    shares = max(1, math.ceil(size / SHARE_BYTES))
    last = F.xxhash64(text_col).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    place = F.coalesce(F.col(id_col).cast("long"), last)
    dealt = docs.select(
        F.pmod(F.xxhash64(place), F.lit(groups)).cast("int").alias("part"),
        place.alias("place"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
    )

    def sketch(table: pa.Table) -> pa.Table:
        """The cells this group touched, once each; those touched repeatedly also in `starts`."""
        found = [window_cells(Text(t), width, bits) for t in _column(table, "text")]
        cells, counts = np.unique(np.concatenate(found), return_counts=True)
        part, rows = table.column("part")[0].as_py(), []
        for share, at in _shares(cells, shares, bits):
            own = cells[at]
            rows.append((part, share, squeeze(np.diff(own, prepend=np.uint64(0))), None, np.packbits(counts[at] > 1).tobytes()))
        return _table(rows)

    def merge(table: pa.Table) -> pa.Table:
        """Per group its cells whose total over all groups is two or more."""
        parts = _column(table, "part")
        cells = [np.cumsum(unsqueeze(c, "u8"), dtype="u8") for c in _column(table, "cells")]
        often = [np.unpackbits(np.frombuffer(m, "u1"), count=len(c)).view(bool) for m, c in zip(_column(table, "starts"), cells)]
        merged, counts = np.unique(np.concatenate(cells), return_counts=True)
        repeated = np.union1d(merged[counts > 1], np.concatenate([c[o] for c, o in zip(cells, often)]))
        share, rows = table.column("share")[0].as_py(), []
        for part, own in zip(parts, cells):
            own = own[np.isin(own, repeated, assume_unique=True)]
            if len(own):
                rows.append((part, share, squeeze(np.diff(own, prepend=np.uint64(0))), None, None))
        return _table(rows)

    def candidates(texts: pa.Table, sketches: pa.Table) -> pa.Table:
        """Exact digests of the windows in repeated cells, by the task that compares them."""
        if not texts.num_rows or not sketches.num_rows:
            return _table([])
        repeated = np.sort(np.concatenate([np.cumsum(unsqueeze(c, "u8"), dtype="u8") for c in _column(sketches, "cells")]))
        digests, places, starts, before = [], [], [], 0
        texts = _in_order(texts)
        for place, content in zip(_column(texts, "place"), _column(texts, "text")):
            text = Text(content)
            cells = window_cells(text, width, bits)
            nearest = np.minimum(np.searchsorted(repeated, cells), len(repeated) - 1)
            at = np.flatnonzero(repeated[nearest] == cells)
            if len(at):
                digests += text.digests(width, at)
                places.append(np.full(len(at), place, "i8"))
                starts.append((before + at).astype("u4"))
            before += len(text.words)
        if not digests:
            return _table([])
        keys = np.frombuffer(b"".join(digests), [("high", ">u8"), ("low", "<u8")])
        high, low = keys["high"].astype("u8"), keys["low"]
        places, starts = np.concatenate(places), np.concatenate(starts)
        order = np.lexsort((starts, low, high))
        high, low, places, starts = high[order], low[order], places[order], starts[order]
        again = np.concatenate([[False], (high[1:] == high[:-1]) & (low[1:] == low[:-1])])
        part = texts.column("part")[0].as_py()
        # Repeats within the group are settled; they only pass through the comparing tasks, spread evenly.
        rows = [(part, part % shares, None, None, squeeze(np.sort(starts[again])))] if again.any() else []
        high, low, places, starts = high[~again], low[~again], places[~again], starts[~again]
        for share, at in _shares(high, shares, 64):
            cells = squeeze(np.diff(high[at], prepend=np.uint64(0))) + low[at].tobytes()
            rows.append((part, share, cells, squeeze(places[at]), squeeze(starts[at])))
        return _table(rows)

    def compare(table: pa.Table) -> pa.Table:
        """Per group the windows that are not the earliest of their digest."""
        sent = table.filter(pc.is_valid(table.column("cells")))
        settled = table.filter(pc.is_null(table.column("cells"))).select([n for n, _ in _FIELDS])
        if not sent.num_rows:
            return settled
        high, low, places, starts, owner = [], [], [], [], []
        parts = _column(sent, "part")
        for n, (cells, i, s) in enumerate(zip(*(_column(sent, c) for c in ("cells", "ids", "starts")))):
            count = int.from_bytes(cells[:8], "little")
            high.append(np.cumsum(unsqueeze(cells[: -8 * count], "u8"), dtype="u8"))
            low.append(np.frombuffer(cells[-8 * count :], "u8"))
            places.append(unsqueeze(i, "i8"))
            starts.append(unsqueeze(s, "u4"))
            owner.append(np.full(count, n, "i4"))
        high, low, places, starts, owner = map(np.concatenate, (high, low, places, starts, owner))
        order = np.lexsort((places, low, high))
        high, low = high[order], low[order]
        later = order[1:][(high[1:] == high[:-1]) & (low[1:] == low[:-1])]
        later = later[np.lexsort((starts[later], owner[later]))]
        share, rows = sent.column("share")[0].as_py(), []
        edges = np.searchsorted(owner[later], np.arange(len(parts) + 1))
        for part, a, b in zip(parts, edges[:-1], edges[1:]):
            if a < b:
                rows.append((part, share, None, None, squeeze(starts[later[a:b]])))
        return pa.concat_tables([settled.cast(_table([]).schema), _table(rows)])

    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        starts = np.concatenate([np.empty(0, "u4"), *(unsqueeze(s, "u4") for s in _column(repeats, "starts"))]).astype("i8")
        starts.sort()
        rows, before = [], 0
        texts = _in_order(texts)
        for doc_id, content in zip(_column(texts, "doc_id"), _column(texts, "text")):
            words = (content or "").encode().split()
            removed, n_words = 0, len(words)
            own = starts[slice(*np.searchsorted(starts, (before, before + n_words)))] - before
            before += n_words
            if len(own):
                edges = np.bincount(own, minlength=n_words + 1)
                edges -= np.bincount(own + width, minlength=n_words + 1)
                left = np.flatnonzero(np.cumsum(edges)[:n_words] == 0).tolist()
                removed = n_words - len(left)
                words = [words[k] for k in left]
            rows.append((doc_id, n_words, removed, b" ".join(words).decode()))
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_words", "n_removed", "text"])

    by_part = dealt.groupBy("part")
    repeated_cells = by_part.applyInArrow(sketch, _PART).groupBy("share").applyInArrow(merge, _PART)
    windows = by_part.cogroup(repeated_cells.groupBy("part")).applyInArrow(candidates, _PART)
    repeats = windows.groupBy("share").applyInArrow(compare, _PART)
    return by_part.cogroup(repeats.groupBy("part")).applyInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
