"""Near duplicates: all pairs of texts that share most of their word n-grams.

1. Texts with the same set of n-grams are one *set* from here on, however many
   copies there are.
2. Sets whose MinHash values agree in any band are candidates. Their remaining
   values are compared a few at a time; a pair is dropped as soon as the
   posterior probability that it reaches the threshold is below a tolerance.
3. Surviving pairs only tell which sets belong together. Within these clusters
   the n-grams themselves are compared, which gives the exact links.

Buckets and clusters of any size are dealt out in slices, so no task holds more
than two slices, and pairs are counted where they are found instead of being
written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprofile.llm.common import stored, text_of
from tableprofile.llm.components import components
from tableprofile.llm.debruijn import word_values
from tableprofile.llm.fingerprints import OTHER_BASE, Runs, mixed
from tableprofile.llm.mixture import join_same

BANDS, ROWS = 24, 4
STEP = 16
_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def shingles(text: bytes, size: int) -> np.ndarray:
    """Names of the distinct runs of ``size`` words, sorted; all words if there are fewer."""
    words = word_values(text.translate(_LOWER))
    return np.unique(Runs(words).windows(min(size, len(words)))) if len(words) else words


def set_name(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set of n-grams."""
    pair = np.array([mixed(grams).sum(dtype=np.uint64), mixed(grams ^ np.uint64(OTHER_BASE)).sum(dtype=np.uint64)])
    a, b = pair.view(np.int64)
    return int(a), int(b)


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash values, 32 bits each."""
    best = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(grams), 4096):
        best = np.minimum(best, (_FACTORS[:, None] * grams[None, at:at + 4096]).min(axis=1))
    return (best >> np.uint64(32)).astype(np.uint32)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For each STEP of compared values: how many must agree for a pair to stay.

    With a uniform prior, after m of n values agree the similarity has a
    Beta(m + 1, n - m + 1) posterior.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            density = np.exp(m * np.log(grid) + (n - m) * np.log1p(-grid) - (m * np.log(max(m, 1) / n) if m else 0)
                             - ((n - m) * np.log((n - m) / n) if n > m else 0))
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                out.append(m)
                break
    return out


def _likely(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs of signatures survive all steps, as a matrix."""
    out = np.zeros((len(left), len(right)), dtype=bool)
    for i, one in enumerate(left):
        alive = np.arange(len(right))
        agree = np.zeros(len(right), dtype=np.int64)
        for step, need in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            agree = agree + (right[alive, part] == one[part]).sum(axis=1)
            alive, agree = alive[agree >= need], agree[agree >= need]
            if not len(alive):
                break
        out[i, alive] = True
    return out


def _alike(left: list[np.ndarray], right: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of n-gram sets reach the threshold exactly, as a matrix."""
    sizes = np.array([len(x) for x in right])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    known, numbered = np.unique(np.concatenate(right), return_inverse=True)
    present = np.zeros(len(known) + 1, dtype=np.int32)
    out = np.zeros((len(left), len(right)), dtype=bool)
    for i, one in enumerate(left):
        at = np.searchsorted(known, one)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != one)] = len(known)
        present[at] = 1
        present[-1] = 0
        shared = np.add.reduceat(present[numbered], starts)
        present[at] = 0
        # A tiny allowance keeps pairs that equal the threshold in spite of rounding.
        out[i] = shared >= threshold * (len(one) + sizes - shared) - 1e-9
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest member that each row is connected to in a symmetric matrix."""
    root = np.arange(len(linked))
    while True:
        best = np.array([root[row].min(initial=root[i]) for i, row in enumerate(linked)])
        best = np.minimum(best, best[best])
        if (best == root).all():
            return root
        root = best


def _dealt(members: DataFrame, group: str, slice_size: int) -> DataFrame:
    """``members`` once for each pair of slices (``i``, ``j``) of its group that it belongs to.

    A group of up to ``slice_size`` is one slice, with one pair.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / slice_size).cast("int").alias("slices"), F.count(F.lit(1)).alias("n"))
    rows = members.join(sizes.filter("n > 1").drop("n"), group)
    own = F.pmod(F.xxhash64("a", "b"), F.col("slices")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return rows.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("slices", "other")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group in turn, from batches sorted by ``keys``."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            key = tuple(c[a] for c in columns)
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


LINKS = "a long, b long, to_a long, to_b long, links long"


def _linked(dealt: DataFrame, group: str, value: str, compare: Callable) -> DataFrame:
    """Compares each group's members; for each member a root that it is linked to and its number of links."""
    keys = [group, "i", "j"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[list] = [[], [], [], [], []]
        for table in _groups(batches, keys):
            a, b, own = (table.column(c).to_numpy() for c in ("a", "b", "own"))
            values, weight = table.column(value).to_pylist(), table.column("texts").to_numpy()
            i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
            left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
            if not len(left) or not len(right) or len(a) < 2:
                continue
            linked = np.zeros((len(a), len(a)), dtype=bool)
            linked[np.ix_(left, right)] = compare([values[k] for k in left], [values[k] for k in right])
            linked |= linked.T
            np.fill_diagonal(linked, False)
            some = np.flatnonzero(linked.any(axis=1))
            root = _roots(linked)[some]
            for column, found in zip(rows, (a[some], b[some], a[root], b[root], linked[some] @ weight), strict=True):
                column.append(found)
            if len(rows[0]) > 500:
                yield _links(rows)
                rows = [[], [], [], [], []]
        if rows[0]:
            yield _links(rows)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, LINKS)


def _links(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in rows],
                                      ["a", "b", "to_a", "to_b", "links"])


def _joined(links: DataFrame) -> DataFrame:
    """``a, b, root`` for all linked sets; the root is the name of a set."""
    joined = components(links.select(F.struct("a", "b").alias("a"), F.struct(F.col("to_a").alias("a"), F.col("to_b").alias("b")).alias("b")))
    return joined.select("node.a", "node.b", "root")


def near_duplicates(documents: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-6,
                    slice_size: int = 500, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each document with its class of near duplicates.

    Two texts are linked when the Jaccard similarity of their sets of ``words``
    consecutive words (A to Z in lower case, split at white space; all words if
    there are fewer) is at least ``threshold``. Adds ``class_id`` (smallest
    ``doc_id`` of all texts joined by links), ``copy_id`` (smallest with the same
    set) and ``n_links`` (other texts that this one is linked to; identical texts
    count as one). Texts without words form one class without links; null counts
    as empty. The text column is left out.

    A link is missed only if no band agrees (3 in a million at 0.8, fewer above)
    or the posterior falls below ``tolerance``.
    """
    return _classified(documents, threshold, words, tolerance, slice_size, text, doc_id).select(
        "doc.*", "class_id", "copy_id", "n_links")


def _classified(documents: DataFrame, threshold: float, words: int = 5, tolerance: float = 1e-6,
                slice_size: int = 500, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The columns of :func:`near_duplicates`, with the other ones in ``doc``, and ``class``.

    ``class`` names the class by one of its sets, so it tells classes apart even
    where ids are null or used more than once.
    """
    others = [c for c in documents.columns if c not in (text, "class_id", "copy_id", "n_links")]
    rows = documents.select(F.struct(*[documents[c] for c in others]).alias("doc"),
                            text_of(documents, text).cast("binary").alias("data"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in batch.column("data"):
                grams = shingles(data.as_py(), words)
                found.append((*set_name(grams), signature(grams).tobytes() if len(grams) else None))
            a, b, values = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("same"), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(values, pa.binary())], ["doc", "same", "a", "b", "signature"])

    rows = rows.select("doc", F.xxhash64("data").alias("same"), "data")
    kind = rows.select("doc", "same").schema.add("a", "long").add("b", "long").add("signature", "binary")
    marks = stored(rows.mapInArrow(measure, kind), "marks")
    sets = marks.groupBy("a", "b", "same").agg(F.min(F.col("doc")[doc_id]).alias("id"), F.any_value("signature").alias("signature"))
    sets = stored(sets.groupBy("a", "b").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("texts"),
                                             F.any_value("signature").alias("signature")), "sets")
    known = sets.filter("signature is not null")

    width = 4 * ROWS
    bands = known.select("a", "b", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(
        k, F.substring("signature", k * width + 1, F.lit(width))))).alias("bucket"))
    shared = bands.groupBy("bucket").count().filter("count > 1").select("bucket")
    met = stored(bands.join(shared, "bucket"), "met")
    least = least_matches(threshold, tolerance)

    def likely(left: list[bytes], right: list[bytes]) -> np.ndarray:
        of = lambda side: np.frombuffer(b"".join(side), dtype=np.uint32).reshape(len(side), -1)
        return _likely(of(left), of(right), least)

    found = _linked(_dealt(met.join(known.select("a", "b", "texts", "signature"), ["a", "b"]), "bucket", slice_size),
                    "bucket", "signature", likely)
    members = stored(_joined(found).select("a", "b", F.xxhash64("root").alias("cluster")), "members").join(sets.select("a", "b", "id", "texts"), ["a", "b"])

    texts = documents.select(documents[doc_id].alias("id"), text_of(documents, text).cast("binary").alias("data"))

    def regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [shingles(x.as_py(), words) for x in batch.column("data")]
            # Rows that share an id may have other texts.
            right = [set_name(g) == own for g, own in zip(grams, zip(
                batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("a", "b", "cluster", "texts")] + [pa.array([g.tobytes() for g in grams])],
                ["a", "b", "cluster", "texts", "grams"]).filter(pa.array(right, pa.bool_()))

    full = join_same(texts, members, ["id"]).mapInArrow(
        regrouped, "a long, b long, cluster long, texts long, grams binary").dropDuplicates(["a", "b"])

    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        of = lambda side: [np.frombuffer(x, dtype=np.uint64) for x in side]
        return _alike(of(left), of(right), threshold)

    links = stored(_linked(_dealt(stored(full, "grams"), "cluster", slice_size), "cluster", "grams", alike), "links")
    counts = links.groupBy("a", "b").agg(F.sum("links").alias("links"))
    classes = sets.select("a", "b", "id", F.when(F.col("signature").isNull(), 0).otherwise(F.col("texts") - 1).alias("own")).join(
        counts, ["a", "b"], "left").join(_joined(links), ["a", "b"], "left")
    classes = stored(classes, "classes")
    lowest = classes.filter("root is not null").groupBy("root").agg(F.min("id").alias("lowest"))
    classes = classes.join(lowest, "root", "left").select(
        "a", "b", F.coalesce("root", F.struct("a", "b")).alias("class"), F.coalesce("lowest", "id").alias("class_id"), F.col("id").alias("copy_id"),
        (F.col("own") + F.coalesce("links", F.lit(0))).alias("n_links"))
    return marks.select("doc", "a", "b").join(classes, ["a", "b"]).drop("a", "b")


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8, text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """One document of each class (see :func:`near_duplicates`): the one with the smallest id.

    Of several rows with that id, the one with the smallest fingerprint of its
    text stays; rows that repeat it in id and text stay with it.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("print"))
    found = _classified(documents.select(doc_id, text, key.alias("key")), threshold, text=text, doc_id=doc_id)
    found = found.select("doc.key", "class")
    # Only the ids of documents that go are joined with the texts.
    first = found.groupBy("class").agg(F.min("key").alias("first"))
    gone = found.join(first, "class").filter("key != first").select("key").distinct()
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("doc"), key.alias("key"))
    return rows.join(stored(gone, "gone"), "key", "left_anti").select("doc.*")
