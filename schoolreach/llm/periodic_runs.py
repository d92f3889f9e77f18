"""Stretches of words that repeat with a period, and texts with each of them cut to one period.

Every maximal run has, under one of the two alphabet orders, a root that is the
longest Lyndon word at its start (Bannai et al., "The runs theorem"). The first
phase of Baier's suffix sorter groups the positions of a text by just these
words, so no suffix array is built. How far a root's period holds to either side
tells the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAST_WORDS = 12
BATCH_BYTES = 4_000_000


def lyndon_array(letters: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each letter; letters 0 part texts and have length 0.

    Groups of positions are taken from the greatest to the least. All members of a
    group start with the same Lyndon word. Each member's nearest earlier position in a
    lesser group has its own word end just here, so it takes the group's word
    over, as often as members point to it, and moves to a new group right above its old one.
    A group is named by the place that its first member would have in the suffix array.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    ranked = letters[order]
    starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))[:n]
    sizes = np.diff(np.append(starts, n))
    of = np.empty(n, np.int64)
    of[order] = np.repeat(starts, sizes)
    group, places = of.tolist(), order.tolist()
    members: list[list[int] | None] = [None] * n
    size, word, before, out = [0] * n, [0] * n, [-1] * n, [0] * n
    for start, count in zip(starts.tolist(), sizes.tolist()):
        members[start], size[start], word[start] = places[start:start + count], count, 1
    for start in range(n - 1, int((letters == 0).sum()) - 1, -1):
        own = members[start]
        if own is None:
            continue
        length, times = word[start], {}
        for i in own:
            if group[i] != start:
                continue
            out[i] = length
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        members[start] = None
        if len(times) == 1:
            (j, k), = times.items()
            moves = ((k, group[j], [j]),)
        else:
            together: dict[tuple[int, int], list[int]] = {}
            for j, k in times.items():
                together.setdefault((k, group[j]), []).append(j)
            moves = [(k, g, js) for (k, g), js in sorted(together.items(), reverse=True)]
        for k, g, js in moves:
            size[g] -= len(js)
            new = g + size[g]
            word[new] = word[g] + k * length
            size[new] = len(js)
            if new != g:
                members[new] = js
                for j in js:
                    group[j] = new
    return np.array(out, np.int64)


class Extensions:
    """How far a text agrees with itself at two places, by names for its blocks of 1, 2, 4, ... letters.

    Names end at the length of which no block recurs, so memory grows with the logarithm of the longest repeat.
    """

    def __init__(self, letters: np.ndarray):
        self.names = [letters.astype(np.int64)]
        while len(self.names[-1]) > (half := 1 << len(self.names) - 1):
            last = self.names[-1]
            found, names = np.unique(last[:-half] * len(letters) + last[half:], return_inverse=True)
            if len(found) == len(names):
                break
            self.names.append(names)

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal letters from ``a`` and from ``b`` > ``a`` on."""
        reach = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names = self.names[k]
            at = b + reach
            inside = at < len(names)
            same = inside & (names[np.where(inside, a + reach, 0)] == names[np.where(inside, at, 0)])
            reach += same.astype(np.int64) << k
        return reach

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal letters that end just before ``a`` and before ``b`` > ``a``."""
        reach = np.zeros(len(a), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names = self.names[k]
            at = a - reach - (1 << k)
            inside = at >= 0
            same = inside & (names[np.where(inside, at, 0)] == names[np.where(inside, b - reach - (1 << k), 0)])
            reach += same.astype(np.int64) << k
        return reach


def runs_of_letters(letters: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """start, length and period of each maximal run of ``least`` letters and two periods or more.

    ``letters`` are numbers from 1 on; 0 parts texts. Runs are in order of start, then period.
    """
    letters = np.asarray(letters, np.int64)
    top, found = int(letters.max(initial=0)) + 1, []
    if top == 1:
        return np.zeros((0, 3), np.int64)
    reach = Extensions(letters)
    for order in (letters, np.where(letters > 0, top - letters, 0)):
        period = lyndon_array(order)
        root = np.flatnonzero(period)
        period = period[root]
        start = root - reach.left(root, root + period)
        length = root + period + reach.right(root, root + period) - start
        kept = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[kept])
    return np.unique(np.concatenate(found)[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _stretches(words: np.ndarray, texts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end of the stretches of ``words`` (hashes) that may hold runs.

    In a run, each ``window`` words but the last ones stand again one period later. So a
    run lies within the chained spans from such words to where they next occur in their text.
    """
    n = len(words) - window + 1
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    mixed = texts[:n].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(window):
        mixed = (mixed + words[k:n + k]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    order = np.argsort(mixed, kind="stable")
    again = mixed[order[1:]] == mixed[order[:-1]]
    here, there = order[:-1][again], order[1:][again]
    again = texts[here] == texts[there + window - 1]
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, here[again], 1)
    np.add.at(edges, there[again] + window, -1)
    covered = np.diff(np.concatenate([[False], edges[:-1].cumsum() > 0, [False]]).astype(np.int8))
    return np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The runs of each text, given as words: number of the text, and (start, length, period)."""
    sizes = np.array([len(t) for t in texts], np.int64)
    first, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)
    hashes = np.fromiter(map(hash, chain.from_iterable(texts)), np.int64, int(sizes.sum())).view(np.uint64)
    starts, ends = _stretches(hashes, of, (least + 1) // 2)
    # A stretch covers words of one text only, except where one begins right after another: cut it there.
    numbers: dict[bytes, int] = {}
    letters, origin = [0], [0]
    for start, end in zip(starts.tolist(), ends.tolist()):
        while start < end:
            text = int(of[start])
            stop = min(end, int(first[text] + sizes[text]))
            own = texts[text][start - int(first[text]):stop - int(first[text])]
            letters.extend([numbers.setdefault(w, len(numbers) + 1) for w in own])
            letters.append(0)
            origin.extend(range(start, stop + 1))
            start = stop
    runs = runs_of_letters(np.array(letters), least)
    place = np.array(origin, np.int64)[runs[:, 0]]
    text = of[place] if len(place) else np.zeros(0, np.int64)
    return text, np.stack([place - first[text], runs[:, 1], runs[:, 2]], axis=1)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that stand in a run after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return list(compress(words, (edges[:-1].cumsum() == 0).tolist()))


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``id_col``, runs and collapsed for each row of ``documents``.

    Words are parted by ASCII white space. ``runs`` holds (start, length, period) in words of every
    maximal run of ``least`` words and two periods or more, by start and period. ``collapsed`` is the text,
    words joined by one space, without what follows the first period of a run. A null text is
    empty and has no runs; null and repeated ids stay; other columns are not read. Texts are worked on
    whole, some megabytes of them at once.
    """
    rows = documents.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    schema = T.StructType([rows.schema[0], *T.DataType.fromDDL(
        "runs array<struct<start: long, length: long, period: long>>, collapsed string")])

    def described(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        of, runs = runs_of_texts(texts, least)
        stops = np.searchsorted(of, np.arange(len(texts) + 1))
        kept = [without_repeats(t, runs[a:b]) if b > a else t for t, a, b in zip(texts, stops[:-1].tolist(), stops[1:].tolist())]
        spans = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)], names=["start", "length", "period"])
        return pa.RecordBatch.from_arrays([
            ids, pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), spans),
            pa.array(map(bytes.join, repeat(b" "), kept), pa.binary()).cast(pa.string())], names=schema.names)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size, done = [], 0, 0
            for k, text in enumerate(batch.column(1).cast(pa.binary())):
                raw = text.as_py()
                held.append(raw.split())
                size += len(raw)
                if size >= BATCH_BYTES or k == batch.num_rows - 1:
                    yield described(batch.column(0).slice(done, len(held)), held)
                    held, size, done = [], 0, k + 1

    return rows.mapInArrow(found, schema)


def run_report(documents: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    start, length, period and exponent_milli (periods in the run, times 1000) are those of the run with the most words; of
    equals the one that starts first, then has the shortest period. They are null without runs.
    """
    found = periodic_runs(documents)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start").alias("start"),
        (-F.col("_longest.less")).alias("length"), F.col("_longest.period").alias("period"),
        F.floor(-1000 * F.col("_longest.less") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
