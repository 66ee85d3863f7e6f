"""Exact search for long runs that occur more than once in a corpus.

A *window* is ``size`` consecutive units (bytes or words) of one document. The
question for every window is whether the same units stand anywhere else. One
row per window would be many times the corpus, so windows travel in runs:

1. Every window contains a *sample*: the ``gram`` consecutive units in it whose
   name is smallest. Equal windows have equal samples at equal places, so a
   window whose sample occurs once in the corpus is unique. Neighbouring windows
   mostly share their sample and form one *run*, about one row for every
   ``(size - gram) / 2`` windows.
2. Runs meet on the name of their sample. When the whole text under a run
   occurs elsewhere, all its windows are repeated.
3. What is left are runs where a repeated passage begins or ends. The same step
   is taken again with a longer sample, up to the window itself.

A window already known to be repeated still takes part, with ``many`` 0, so that
others can meet it. Names of single windows have 64 bits: among 10**12 of them,
which is what is left of about 100 TB, some ten thousand agree by chance.

Only counts are gathered for each name, never the runs that share it. When a very
common passage is joined with its count, its runs still meet in one task, unless
Spark splits the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import stored
from tableprofile.llm.fingerprints import Runs, leftmost_minima

SEGMENT = 1 << 20
RUNS = "key long, first int, many int, gram long, name long"


def runs_of(values: np.ndarray, size: int, gram: int, begin: int = 0, end: int | None = None):
    """Runs of windows that start in ``[begin, end)``: first window, number, sample name, text name."""
    last = len(values) - size + 1
    end = last if end is None else min(end, last)
    for a in range(begin, end, SEGMENT):
        b = min(a + SEGMENT, end)
        part = Runs(values[a:b + size - 1])
        names = part.windows(gram)
        if gram == size:
            first, sample, other = np.arange(b - a), names, names
            stop = first + 1
        else:
            lowest = leftmost_minima(names, size - gram + 1)
            first = np.flatnonzero(np.diff(lowest, prepend=-1))
            stop = np.append(first[1:], len(lowest))
            sample, other = names[lowest[first]], part.names(first, stop - 1 + size)
        yield first + a, stop - first, sample.view(np.int64), other.view(np.int64)


def _found(batches: Iterator[pa.RecordBatch], units: Callable[[bytes], np.ndarray], size: int,
           gram: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        within = batch.column("within") if "within" in batch.schema.names else None
        rows, held = [], 0
        for i, (key, text) in enumerate(zip(batch.column("key").to_pylist(), batch.column("data"), strict=True)):
            values = units(text.as_py() or b"")
            spans = [(0, None, False)]
            if within is not None:
                runs = within[i].as_py()
                spans = [(*span, settled) for settled in (False, True)
                         for span in merged([r for r in runs if r["settled"] == settled])]
            for begin, end, settled in spans:
                for first, many, sample, name in runs_of(values, size, gram, begin, end):
                    if settled and gram == size:
                        many = many * 0
                    rows.append((np.full(len(first), key, dtype=np.int64), first.astype(np.int32),
                                 many.astype(np.int32), sample, name))
                    held += len(first)
            if held > 200_000:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*rows, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "first", "many", "gram", "name"])


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans of window starts ``{first, many}``, joined where they touch, as (begin, end)."""
    out: list[tuple[int, int]] = []
    for first, many in sorted((s["first"], s["many"]) for s in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], first + many))
        else:
            out.append((first, first + many))
    return out


def repeated_windows(texts: DataFrame, units: Callable[[bytes], np.ndarray], size: int,
                     grams: tuple[int, ...]) -> DataFrame:
    """Windows that occur more than once, as ``key`` and ``spans`` (array of first, many).

    ``texts`` has ``key`` (a 64-bit name of the document; rows that share it must
    have the same text) and ``data`` (the text as bytes). ``grams`` are the growing sample lengths;
    the last one is ``size`` itself.
    """
    source, found = texts, None
    for gram in grams:
        # Runs are found twice, by the count and by the join: that costs less than keeping them.
        runs = source.mapInArrow(lambda rows, g=gram: _found(rows, units, size, g), RUNS)
        shared = runs.groupBy("gram").count().filter("count > 1").select("gram")
        if gram == size:
            done = runs.filter("many > 0").join(shared, "gram").select("key", "first", "many")
            return _by_key(done if found is None else found.unionByName(done), "spans")
        met = stored(runs.join(shared, "gram"), "met")
        copies = met.groupBy("gram", "name").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "many")).alias("one"))
        copies = stored(copies, "copies")
        whole = met.join(copies.filter("copies > 1").select("gram", "name"), ["gram", "name"]).select(
            "key", "first", "many")
        found = whole if found is None else found.unionByName(whole)
        # One run stands for all with the same text. Where all runs of a sample have the same text, nothing is left.
        mixed = copies.groupBy("gram").count().filter("count > 1").select("gram")
        left = copies.join(mixed, "gram").select("one.*", (F.col("copies") > 1).alias("settled"))
        source = texts.join(left.groupBy("key").agg(F.collect_list(F.struct("first", "many", "settled")).alias(
            "within")), "key")
    raise ValueError("the last sample length must be the window size")


def _by_key(spans: DataFrame, name: str) -> DataFrame:
    """Spans listed for each text; a list is no longer than its own text."""
    return spans.groupBy("key").agg(F.collect_list(F.struct("first", "many")).alias(name))
