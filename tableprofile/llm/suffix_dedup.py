"""Repeated byte strings across a corpus.

Strings are found by names of samples, not by sorting suffixes: windows of half
the threshold are named first, and only where these occur again are the full
strings compared by their 64-bit names (see :mod:`tableprofile.llm.repeats`).
Every byte position is judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import text_of
from tableprofile.llm.fingerprints import BYTE_VALUES
from tableprofile.llm.repeats import merged, repeated_windows


def byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]


def doubling(threshold: int) -> tuple[int, ...]:
    """Lengths that double up to the threshold, from half of it."""
    return tuple(sorted({max(1, threshold // 2), threshold}))


def cut_repeats(documents: DataFrame, threshold: int = 200, text: str = "text",
                doc_id: str = "doc_id") -> DataFrame:
    """Each document with every byte removed that lies in a repeated string of ``threshold`` bytes.

    A string counts as repeated when it starts at any other position of the
    corpus, in the same document or another; overlaps count, and all strings are
    judged on the input. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes; a cut may fall inside a
    character), which replace columns of those names. Null texts count as empty, texts shorter than the threshold are
    kept whole, and repeated rows are copies of each other.
    """
    others = [c for c in documents.columns if c not in (text, "n_bytes", "n_removed", "n_spans", "kept")]
    rows = documents.select(F.struct(*[documents[c] for c in others]).alias("row"),
                            text_of(documents, text).cast("binary").alias("data"))
    rows = rows.withColumn("key", F.xxhash64(F.col("row").getField(doc_id), "data"))
    # The search gets the same columns as the join below, so both can use one shuffle of the texts.
    spans = repeated_windows(rows, byte_values, threshold, doubling(threshold))
    joined = rows.join(spans, "key", "left").select("row", "data", "spans")
    kind = joined.select("row").schema
    kind = kind.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_cut(t.as_py(), s.as_py(), threshold)
                   for t, s in zip(batch.column("data"), batch.column("spans"), strict=True)]
            sizes, removed, runs, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(cut, kind).select("row.*", "n_bytes", "n_removed", "n_spans", "kept")


def _cut(data: bytes, spans: list[dict] | None, size: int) -> tuple[int, int, int, bytes]:
    kept, at, runs = [], 0, 0
    for begin, end in merged([{"first": s["first"], "many": s["many"] + size - 1} for s in spans or ()]):
        kept.append(data[at:begin])
        at, runs = end, runs + 1
    kept.append(data[at:])
    rest = b"".join(kept)
    return len(data), len(data) - len(rest), runs, rest


