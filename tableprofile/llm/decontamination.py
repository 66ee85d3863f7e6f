"""Finding benchmark items inside documents, even when slightly changed.

By the q-gram lemma, a copy of an item of n bytes with at most k edits shares
at least ``n + 1 - q * (k + 1)`` of its q-grams, and they lie within k diagonals
of each other. Shared q-grams are counted in overlapping diagonal bands; only
bands that reach the bound are aligned, inside the band.

Short items share too few q-grams for that and would turn up by chance with a
few edits. They are looked up word by word and must stand unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import stored, text_of

Q = 8
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def plain(text: bytes) -> bytes:
    """A to Z in lower case, ASCII signs and white space as single spaces."""
    return b" ".join(text.translate(_FOLD).split())


def _grams(text: bytes) -> np.ndarray:
    """Each Q bytes of ``text`` as one 64-bit number."""
    if len(text) < Q:
        return np.zeros(0, dtype="<u8")
    return np.ndarray((len(text) - Q + 1,), dtype="<u8", buffer=text, strides=(1,)).astype(np.uint64)


class ItemIndex:
    """The q-grams of some benchmark items, with their places."""

    def __init__(self, items: Sequence[tuple[int, bytes]], edit_rate: float):
        self.ids, self.texts = [i for i, _ in items], [t for _, t in items]
        # More edits than this would leave no q-gram that must be shared.
        self.edits = np.array([min(int(len(t) * edit_rate), len(t) // Q - 1) for t in self.texts], dtype=np.int64)
        self.least = np.array([len(t) + 1 - Q * (k + 1) for t, k in zip(self.texts, self.edits, strict=True)])
        grams = [_grams(t) for t in self.texts]
        every = np.concatenate(grams)
        item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(every, kind="stable")
        self.grams, self.item, self.place = every[order], item[order], place[order]
        self.seen = np.zeros(1 << _BITS, dtype=bool)
        self.seen[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return ((grams * _SPREAD) >> np.uint64(64 - _BITS)).astype(np.int64)

    def matches(self, text: bytes) -> list[tuple[int, int, int]]:
        """Items in a plain text, as (item id, edits, byte at which the copy ends)."""
        found: dict[int, tuple[int, int]] = {}
        overlap = max((len(t) for t in self.texts), default=0) * 2
        for begin in range(0, max(1, len(text) - overlap), 1 << 20):
            part = text[begin:begin + (1 << 20) + overlap]
            for item, low, high in self._bands(part):
                if item in found and found[item][0] == 0:
                    continue
                edits, end = aligned(self.texts[item], part, low, high, int(self.edits[item]))
                if edits <= self.edits[item]:
                    found[item] = min(found.get(item, (edits, begin + end)), (edits, begin + end))
        return [(self.ids[i], *found[i]) for i in sorted(found)]

    def _bands(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Items and diagonals (first, last) that share enough q-grams with the text."""
        grams = _grams(text)
        at = np.flatnonzero(self.seen[self._slot(grams)])
        if len(at) < self.least.min():
            return
        first = np.searchsorted(self.grams, grams[at], "left")
        many = np.searchsorted(self.grams, grams[at], "right") - first
        hit = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        item, diagonal = self.item[hit], np.repeat(at, many) - self.place[hit]
        width = self.edits[item] + 1
        band = diagonal // width
        # Bands are two widths long and start every width, so k + 1 neighbouring diagonals lie in one.
        key = np.concatenate([item << 40 | band + (1 << 30), item << 40 | band - 1 + (1 << 30)])
        key, count = np.unique(key, return_counts=True)
        enough = key[count >= self.least[key >> 40]]
        for i, b in zip((enough >> 40).tolist(), ((enough & ((1 << 40) - 1)) - (1 << 30)).tolist(), strict=True):
            # A q-gram of the item counts once, however often the text repeats it.
            shared = self.place[hit[(item == i) & ((band == b) | (band == b + 1))]]
            if len(np.unique(shared)) >= self.least[i]:
                width = int(self.edits[i]) + 1
                yield i, b * width, (b + 2) * width - 1


class PhraseIndex:
    """Short benchmark items, by their first word."""

    def __init__(self, items: Sequence[tuple[int, bytes]]):
        self.ids: dict[bytes, list[int]] = {}
        sizes: dict[bytes, set[int]] = {}
        for i, text in items:
            self.ids.setdefault(text, []).append(i)
            sizes.setdefault(text.split(b" ", 1)[0], set()).add(len(text))
        self.sizes = {word: sorted(s) for word, s in sizes.items()}

    def matches(self, text: bytes) -> list[tuple[int, int, int]]:
        """Items whose words stand in a plain text, as (item id, 0 edits, byte at which the first copy ends)."""
        found: dict[bytes, int] = {}
        begin = 0
        for word in text.split(b" "):
            for size in self.sizes.get(word, ()):
                end = begin + size
                if text[end:end + 1] in (b"", b" ") and (piece := text[begin:end]) in self.ids:
                    found.setdefault(piece, end)
            begin += len(word) + 1
        return [(i, 0, end) for piece, end in found.items() for i in self.ids[piece]]


def aligned(item: bytes, text: bytes, low: int, high: int, most: int) -> tuple[int, int]:
    """Least edits between ``item`` and any piece of ``text`` on diagonals near ``[low, high]``, and its end.

    Stops with a number above ``most`` once no alignment can stay within it.
    """
    exact = text.find(item, max(0, low), max(0, high) + len(item))
    if exact >= 0:
        return 0, exact + len(item)
    spare = high - low + 1
    low, high = low - spare, high + spare
    around = np.full(len(item) + high - low + 2, -1, dtype=np.int16)
    inside = np.frombuffer(text, dtype=np.uint8)[max(0, low):max(0, low + len(around))]
    around[max(0, -low):max(0, -low) + len(inside)] = inside
    # A copy may begin at any diagonal that starts inside the text.
    steps = np.arange(high - low + 1)
    cost = np.zeros(len(steps), dtype=np.int64)
    for i, letter in enumerate(item):
        best = cost + (around[i:i + len(steps)] != letter)
        best[:-1] = np.minimum(best[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(best - steps) + steps
        if i % 8 == 7 and cost.min() > most:
            break
    at = int(cost.argmin())
    return int(cost[at]), len(item) + low + at


def find_leaks(documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, least_bytes: int = 40,
               block_bytes: int = 8_000_000, text: str = "text") -> DataFrame:
    """Adds ``leaks`` to each document: benchmark items that it holds, with their number of edits.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared in lower case
    and without signs (see :func:`plain`); an item counts as found where at most
    ``edit_rate`` of its bytes are changed, added or missing. Items with fewer
    than ``least_bytes`` count only where all their words stand unchanged, from
    one word border to another; items without words are in no document. Items
    are sent to the tasks in blocks of about ``block_bytes``. Each block takes one
    pass over the documents, stored before the next, so that no task holds more
    than one. Null texts hold nothing.
    """
    items = benchmark.select("item_id", text_of(benchmark).cast("binary").alias("data"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("data")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    others = [c for c in documents.columns if c != "leaks"]
    rows = documents.select(F.struct(*[documents[c] for c in others]).alias("doc"),
                            text_of(documents, text).cast("binary").alias("data"),
                            F.expr("cast(array() as array<struct<item_id:bigint,edits:int,end:bigint>>)").alias("leaks"))
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id", "data"), F.lit(blocks)) == block) if blocks > 1 else items
        known = [(r.item_id, plain(bytes(r.data))) for r in some.collect()]
        long = [x for x in known if len(x[1]) >= max(least_bytes, 2 * Q)]
        short = [x for x in known if 0 < len(x[1]) < max(least_bytes, 2 * Q)]
        indexes = ([ItemIndex(long, edit_rate)] if long else []) + ([PhraseIndex(short)] if short else [])
        if indexes:
            rows = rows.mapInArrow(_search(indexes), rows.schema)
            rows = stored(rows, "searched") if block < blocks - 1 else rows
    return rows.select(*[F.col("doc").getField(c).alias(c) for c in others], "leaks")


def _search(indexes: Sequence[ItemIndex | PhraseIndex]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = []
            for data, before in zip(batch.column("data"), batch.column("leaks").to_pylist(), strict=True):
                folded = plain(data.as_py())
                found = [match for index in indexes for match in index.matches(folded)]
                leaks.append(before + [{"item_id": i, "edits": k, "end": e} for i, k, e in found])
            yield batch.set_column(2, batch.schema.field("leaks"), pa.array(leaks, batch.schema.field("leaks").type))

    return search
