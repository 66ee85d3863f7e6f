"""Long repeated word spans across a corpus.

Words are named, and windows of ``size`` words are searched for samples that
occur again (see :mod:`tableprofile.llm.repeats`). A run of windows whose whole
text stands elsewhere is settled as one; where documents agree only in part, the
single windows are compared by their 64-bit names. No graph is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import text_of
from tableprofile.llm.fingerprints import BYTE_VALUES, SEGMENT_BYTES, Runs, words
from tableprofile.llm.repeats import merged, repeated_windows


def word_values(text: bytes) -> np.ndarray:
    """One 64-bit name for each word."""
    data = np.frombuffer(text, dtype=np.uint8)
    start, end = words(data)
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + SEGMENT_BYTES)))
        out[i:j] = Runs(BYTE_VALUES[data[start[i]:end[j - 1]]]).names(start[i:j] - start[i], end[i:j] - start[i])
        i = j
    return out


def cut_repeated_spans(documents: DataFrame, size: int = 35, text: str = "text",
                       doc_id: str = "doc_id") -> DataFrame:
    """Each document without the words that lie in a repeated window of ``size`` words.

    Words are runs of characters other than white space (space, tab, line feed,
    vertical tab, form feed, carriage return) and are compared unchanged. A
    window counts as repeated when its words also start anywhere else, in the
    same document or another; all windows are judged on the input. Adds
    ``n_words``, ``n_removed`` and ``kept`` (the remaining words joined by one
    space), which replace columns of those names. Null texts have no words,
    shorter texts are kept whole, and repeated rows are copies of each other.
    """
    others = [c for c in documents.columns if c not in (text, "n_words", "n_removed", "kept")]
    rows = documents.select(F.struct(*[documents[c] for c in others]).alias("row"),
                            text_of(documents, text).cast("binary").alias("data"))
    rows = rows.withColumn("key", F.xxhash64(F.col("row").getField(doc_id), "data"))
    # The search gets the same columns as the join below, so both can use one shuffle of the texts.
    spans = repeated_windows(rows, word_values, size, (max(1, size // 4), size))
    joined = rows.join(spans, "key", "left").select("row", "data", "spans")
    kind = joined.select("row").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_cut(t.as_py(), s.as_py(), size)
                   for t, s in zip(batch.column("data"), batch.column("spans"), strict=True)]
            total, removed, kept = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["row", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(cut, kind).select("row.*", "n_words", "n_removed", "kept")


def _cut(data: bytes, spans: list[dict] | None, size: int) -> tuple[int, int, str]:
    all_words = data.split()
    kept, at = [], 0
    for begin, end in merged([{"first": s["first"], "many": s["many"] + size - 1} for s in spans or ()]):
        kept += all_words[at:begin]
        at = end
    kept += all_words[at:]
    return len(all_words), len(all_words) - len(kept), b" ".join(kept).decode()
