"""Stretches of text that repeat the same words over and over, found at every scale in near-linear time.

A run of period q matches itself when moved by q words. Positions two periods
apart are probed for every q, so no run is missed and long periods cost few
probes. How far a probe's match reaches is answered by an index of sampled
suffixes instead of word by word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.workers import gives_memory_back

MIN_WORDS, MIN_PERIODS = 6, 4
# Every difference modulo the first number occurs between two of the second ones.
COVER_SPAN, COVER = 31, (0, 1, 3, 8, 12, 18)
# Bytes of text searched at a time; a longer text is searched on its own.
BYTES_PER_STEP = 1 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


class CommonExtensions:
    """Tells for pairs of positions ``i < j`` how many words match from there on.

    Only suffixes at positions of a difference cover are sorted. Any two
    positions reach such a pair within ``COVER_SPAN`` words, whose common length
    is the least one between neighbours in the sorted order.
    """

    def __init__(self, words: np.ndarray):
        span = COVER_SPAN
        # The end matches nothing.
        self.words = np.append(words, np.full(2 * span, -1, dtype=words.dtype))
        covered = np.isin(np.arange(span), COVER)
        self.shifts = np.array([[next(d for d in range(span) if covered[(i + d) % span] and covered[(j + d) % span]) for j in range(span)] for i in range(span)])
        places = np.flatnonzero(covered[np.arange(len(words)) % span])
        index = np.full(len(words) + span, -1)
        index[places] = np.arange(len(places))
        # Blocks of span words get equal names where they are equal, then stretches of 2, 4, ... blocks.
        blocks = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.words, span)[places])
        names = np.unique(blocks.view(np.dtype((np.void, blocks.itemsize * span))).ravel(), return_inverse=True)[1]
        levels, reach = [names], span
        while len(names) and names.max() + 1 < len(places):
            ahead = np.where(places + reach < len(words), places + reach, -1)
            follower = np.where(ahead < 0, -1, names[index[ahead]]) + 1
            names = np.unique(names * (len(places) + 1) + follower, return_inverse=True)[1]
            levels.append(names)
            reach *= 2
        order = np.argsort(names)
        self.ranks = np.full(len(words) + span, -1)
        self.ranks[places[order]] = np.arange(len(places))
        self.table = [self._neighbours(places[order], levels, index)]
        while 2 ** len(self.table) <= len(places) - 1:
            last, half = self.table[-1], 2 ** (len(self.table) - 1)
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, places: np.ndarray, levels: list[np.ndarray], index: np.ndarray) -> np.ndarray:
        """Common lengths of sorted suffixes that stand side by side."""
        i, j = places[:-1].copy(), places[1:].copy()
        for level in range(len(levels) - 1, -1, -1):
            size = COVER_SPAN << level
            inside = np.maximum(i, j) < len(index) - COVER_SPAN
            same = inside & (levels[level][index[np.where(inside, i, places[0])]] == levels[level][index[np.where(inside, j, places[0])]])
            # Equal names past the end of the text would stand for fewer words than their size.
            same &= np.maximum(i, j) + size <= len(index) - COVER_SPAN
            i, j = i + same * size, j + same * size
        return i + self._compare(i, j, np.full(len(i), COVER_SPAN)) - places[:-1]

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Matching words from ``i`` and ``j`` on, up to ``most``, one by one."""
        matched, open_ = np.zeros(len(i), dtype=np.int64), np.flatnonzero(most > 0)
        while len(open_):
            at = matched[open_]
            left, right = self.words[i[open_] + at], self.words[j[open_] + at]
            open_ = open_[(left == right) & (left >= 0)]
            matched[open_] += 1
            open_ = open_[matched[open_] < most[open_]]
        return matched

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        shift = self.shifts[i % COVER_SPAN, j % COVER_SPAN]
        matched = self._compare(i, j, shift)
        on = np.flatnonzero((matched == shift) & (j + shift < len(self.words) - 2 * COVER_SPAN))
        a, b = self.ranks[i[on] + shift[on]], self.ranks[j[on] + shift[on]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        # Two overlapping stretches of a power of two cover all neighbours between both ranks.
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            some = level == k
            row = self.table[k]
            matched[on[some]] += np.minimum(row[low[some]], row[high[some] - 2**k])
        return matched


def _probes(words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, position and period of every probe from which on a whole period, or its first words, may repeat."""
    periods = np.where(sizes >= MIN_WORDS, sizes // MIN_PERIODS, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    # A run has four periods at least, so a probe among its first two has another one before the last.
    times = -(-(sizes[text] - period) // (2 * period))
    step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    text, period = np.repeat(text, times), np.repeat(period, times)
    at = starts[text] + 2 * period * step
    kept = np.flatnonzero(words[at] == words[at + period])
    text, at, period = text[kept], at[kept], period[kept]
    end = starts[text] + sizes[text]
    for k in range(1, COVER_SPAN):
        ahead = at + period + k
        short = period <= k
        kept = short | (ahead < end) & (words[np.minimum(at + k, len(words) - 1)] == words[np.minimum(ahead, len(words) - 1)])
        text, at, period, end = text[kept], at[kept], period[kept], end[kept]
    return text, at, period


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of several texts, whose words stand in ``words`` one text after another as numbers.

    Returns text, start in the text, length and period of each run, by text, start and period.
    """
    starts = np.cumsum(sizes) - sizes
    text, at, period = _probes(words, starts, sizes)
    # Only texts with something to extend go into the index.
    found, text = np.unique(text, return_inverse=True)
    if not len(found):
        return (np.zeros(0, dtype=np.int64),) * 4
    inside = np.concatenate([words[starts[k] : starts[k] + sizes[k]] for k in found])
    old, sizes = starts[found], sizes[found]
    starts = np.cumsum(sizes) - sizes
    at = at - old[text] + starts[text]
    ahead = np.minimum(CommonExtensions(inside)(at, at + period), (starts + sizes)[text] - at - period)
    # Backwards, the later position comes first.
    last = len(inside) - 1
    back, far = np.zeros(len(at), dtype=np.int64), np.flatnonzero(at > starts[text])
    back[far] = CommonExtensions(inside[::-1].copy())(last - (at + period - 1)[far], last - (at - 1)[far])
    back = np.minimum(back, at - starts[text])
    length = back + period + ahead
    runs = np.stack([text, at - back - starts[text], length, period])[:, length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)]
    runs = runs[:, np.lexsort(runs[[3, 2, 1, 0]])]
    # A stretch shows at every multiple of its period; the smallest one counts.
    first = np.append(True, (np.diff(runs[:3], axis=1) != 0).any(axis=0))[: runs.shape[1]]
    text, start, length, period = runs[:, first]
    order = np.lexsort((period, start, text))
    return found[text[order]], start[order], length[order], period[order]


def _search(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts.fill_null("")))
    sizes = np.diff(split.offsets.to_numpy()).astype(np.int64)
    flat = split.flatten()
    if len(blank := np.flatnonzero((sizes == 1) & (pc.binary_length(flat).to_numpy()[(np.cumsum(sizes) - sizes).clip(max=max(len(flat) - 1, 0))] == 0))):
        # A text without words still splits into one empty part.
        flat = flat.filter(pc.not_equal(flat, ""))
        sizes[blank] = 0
    text, start, length, period = find_runs(flat.dictionary_encode().indices.to_numpy(), sizes)
    counts = np.bincount(text, minlength=len(sizes))
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(RUN))
    # All of a run but its first period goes.
    begin = (np.cumsum(sizes) - sizes)[text] + start
    steps = np.bincount(begin + period, minlength=len(flat) + 1) - np.bincount(begin + length, minlength=len(flat) + 1)
    kept = np.cumsum(steps)[: len(flat)] == 0
    ends = np.append(0, np.cumsum(kept))[np.append(0, np.cumsum(sizes))]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(kept))), " ")
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), runs)
    return pa.RecordBatch.from_arrays([doc_ids, pa.array(sizes), lists, collapsed], schema=RESULT)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per document with its runs and its text without their repetitions.

    Words are what stands between ASCII white space. A run is a stretch of at least
    ``MIN_WORDS`` words and ``MIN_PERIODS`` periods in which words one period apart are
    equal, as long as possible and with the smallest such period. Returns
    ``doc_id``, ``n_words``, ``runs`` (array of ``start, length, period`` by start, then
    period, counted in words from 0) and ``collapsed`` (the words that are in no run,
    or in the first period of every run that has them, joined by one space).

    A null or blank text has no words and no runs. Repeated rows and rows without
    ``doc_id`` are documents of their own; other columns are ignored.
    """

    @gives_memory_back
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            start, done = 0, 0
            while start < len(ends):
                stop = max(start + 1, int(np.searchsorted(ends, done + BYTES_PER_STEP, side="right")))
                yield _search(batch["doc_id"][start:stop], batch["text"][start:stop])
                start, done = stop, ends[stop - 1]

    schema = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(search, schema)
