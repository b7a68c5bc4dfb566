"""Periodic runs: stretches of a text in which the same few words come again and again.

A text is read word by word, and words that have come are covered by blocks of
2, 4, 8, ... words.  Every completed block is watched by a catcher, which waits for
the block to come again at a distance between half and all of its length.  Block and
repeat then form a square, a passage that stands twice in a row.  Squares of one
period that overlap are parts of one run: a comparison of each new word with the word
one period before it carries the run on until the two differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are appended at a time.
_SLICE = 1 << 16
#: An odd factor that spreads small numbers over 64 bits.
_ODD = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_ROWS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", _RUNS), ("text", pa.binary())])


def _spread(values: np.ndarray) -> np.ndarray:
    values = values * _ODD
    return values ^ (values >> np.uint64(32))


def _same_for(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements `a` and `b` have in common from their start on."""
    done, step = 0, 64
    while done < len(a):
        differ = a[done : done + step] != b[done : done + step]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done, step = done + step, step * 4
    return len(a)


class _Names:
    """Hash values of all blocks of one length, by start; the beginning is forgotten when no catcher needs it."""

    def __init__(self) -> None:
        self.first, self.values = 0, np.empty(0, "u8")

    @property
    def end(self) -> int:
        return self.first + len(self.values)

    def append(self, values: np.ndarray) -> None:
        self.values = np.concatenate([self.values, values])

    def at(self, starts: np.ndarray) -> np.ndarray:
        return self.values[starts - self.first]

    def forget(self, before: int) -> None:
        if before > self.first:
            self.first, self.values = before, self.values[before - self.first :]


class SquareCatcher:
    """Finds the runs of a growing sequence of numbers, of at least `exponent` (4 or more) periods each."""

    def __init__(self, exponent: int = 4) -> None:
        if exponent < 4:
            raise ValueError("catchers are sure to see runs of four periods or more only")
        self.exponent = exponent
        self._words, self._n = np.empty(256, "i8"), 0
        self._names = [_Names()]
        #: Start and period of every repetition caught, with its end so far.
        self._caught: dict[tuple[int, int], int] = {}
        self._growing: list[tuple[int, int]] = []

    def append(self, words: np.ndarray) -> None:
        """Read more words: carry on the runs that reach the end, and catch the squares that the new words complete."""
        before, self._n = self._n, self._n + len(words)
        if self._n > len(self._words):
            self._words = np.concatenate([self._words[:before], np.empty(self._n, "i8")])
        self._words[before : self._n] = words
        for start, period in self._growing:
            self._caught[start, period] += _same_for(self._words[before : self._n], self._words[before - period : self._n - period])
        self._names[0].append(_spread(words.astype("u8") + np.uint64(1)))
        level, half = 0, 1
        while self._double(level, half):
            level, half = level + 1, half * 2
        self._growing = [key for key, end in self._caught.items() if end == self._n]

    def _double(self, level: int, half: int) -> bool:
        """Name the new blocks of twice `half` words and ask the catchers of such blocks; false if there are none yet."""
        names = self._names[level]
        if level + 1 == len(self._names):
            self._names.append(_Names())
        doubles = self._names[level + 1]
        start, end = doubles.end, self._n - 2 * half + 1
        if end <= start:
            return False
        parts = names.values[start - names.first :]
        doubles.append(_spread(_spread(parts[:-half]) + parts[half:]))
        # The block at `start` may repeat the one watched since the last multiple of `half` but one.
        starts = np.arange(max(start, half), end)
        if len(starts):
            watched = (starts // half - 1) * half
            hit = np.flatnonzero(doubles.at(starts) == doubles.at(watched))
            if len(hit):
                self._catch(watched[hit], starts[hit] - watched[hit], half)
        step = max(1, half // 2)  # of the catchers of these shorter blocks, which still need the last two
        names.forget(min(end, ((self._n - half + 1) // step - 1) * step))
        return True

    def _catch(self, blocks: np.ndarray, periods: np.ndarray, half: int) -> None:
        """Merge the squares at `blocks` into runs; blocks are 2 * `half` long and come again after `periods` words."""
        # Squares inside a run of a shorter period only repeat it several times over.
        shorter = sorted((start, end) for (start, period), end in self._caught.items() if period < half)
        if shorter:
            starts, ends = np.array(shorter).T
            last = np.searchsorted(starts, blocks, "right") - 1
            new = (last < 0) | (np.maximum.accumulate(ends)[last] < blocks + periods + 2 * half)
            blocks, periods = blocks[new], periods[new]
        squares = np.sort(periods * self._n + blocks)
        words, at = self._words[: self._n], 0
        while at < len(squares):
            period, block = divmod(int(squares[at]), self._n)
            ahead = _same_for(words[block : self._n - period], words[block + period :])
            if ahead < 2 * half:
                at += 1  # the hash values were equal, the words are not
                continue
            back = _same_for(words[:block][::-1], words[period : block + period][::-1])
            self._caught[block - back, period] = block + period + ahead
            at = int(np.searchsorted(squares, period * self._n + block + ahead - 2 * half, "right"))

    def runs(self, least: int = 6) -> list[tuple[int, int, int]]:
        """`start`, `length` and `period` of the runs so far that have at least `least` words, by start and period."""
        found = ((start, end - start, period) for (start, period), end in self._caught.items())
        return sorted(run for run in found if run[1] >= max(least, self.exponent * run[2]))


def runs_of(words: list, exponent: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """`start`, `length` and `period` of all runs in `words`."""
    number = {word: n for n, word in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(number.__getitem__, words), "i8", len(words))
    catcher = SquareCatcher(exponent)
    for at in range(0, len(codes), _SLICE):
        catcher.append(codes[at : at + _SLICE])
    return catcher.runs(least)


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """`words` with only the first period of every run; a word goes if any run repeats it."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, "i8")
    starts, lengths, periods = np.array(runs).T
    np.add.at(edges, starts + periods, 1)
    np.add.at(edges, starts + lengths, -1)
    return [words[n] for n in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def collapse_runs(
    docs: DataFrame, *, exponent: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`doc_id`, `n_words`, `runs` and `text` of every row.

    A run is a stretch of at least `least` words that consists of at least `exponent`
    periods, the last of which may be cut short at the end, and that no neighbouring
    word carries on.  `runs` lists `start` (a word number, from 0), `length` and
    `period` by start and period.  `text` holds the words that are left when every run
    keeps its first period only, joined by single spaces.

    A null or blank text has no words and no runs.  Repeated rows and null ids are
    returned as they come, each judged by its own text.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, left = [], [], []
            for text in batch.column(1).to_pylist():
                words = (text or b"").split()
                runs = runs_of(words, exponent, least)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                left.append(b" ".join(collapse(words, runs)))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, _RUNS), pa.array(left, pa.binary())]
            yield pa.record_batch(columns, schema=_ROWS)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    found = rows.mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text binary"
    )
    return found.withColumn("text", F.col("text").cast("string"))


def strongest_run(runs: str = "runs"):
    """The run of greatest length by period, compared exactly; the first one of equals, null without runs."""
    stronger = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.reduce(F.col(runs), nothing, lambda best, run: F.when(stronger(best, run), run).otherwise(best))
