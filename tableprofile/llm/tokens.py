"""Texts as token ids and back, with the vocabulary of a tokenizer file.

Texts are encoded where they lie, run by run of characters between white space;
most runs occur again and again and are looked up. Very long texts are first cut
at white space into sections that Spark deals out. Where a tokenizer leaves a
long run of characters unsplit, as one word, that word is cut into halves, again
and again, and all pieces are encoded in parallel. Two neighbours are then joined
by encoding a window around the cut anew. The window grows until its first token
equals the left side's and its last token the right side's: every pair of
neighbouring tokens is then one that byte-pair encoding makes, so the whole is
what encoding the word in one piece would give.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from tableprofile.llm.common import text_of

#: Sections and pieces have about this many characters.
SECTION = 32_768
_SPACE = re.compile(r"[ \t-\r]")
#: Texts of one output batch.
_BATCH = 256
#: Runs of up to so many bytes are remembered, and so many of them.
_SHORT, _KNOWN = 48, 1 << 18


class Encoder:
    """A tokenizer, and its vocabulary applied to pieces of one word."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        self.whole = Tokenizer.from_str(definition)
        self.normalizer, self.splitter, self.model = self.whole.normalizer, self.whole.pre_tokenizer, self.whole.model
        self.definition = definition
        self.suffix = getattr(self.model, "end_of_word_suffix", None) or ""
        special = [re.escape(t.content) for t in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special)})") if special else None
        ids = np.arange(self.whole.get_vocab_size(), dtype="<u4").tobytes()
        self.packed = [ids[i:i + 4] for i in range(0, len(ids), 4)]
        self.runs: dict[bytes, bytes] = {}

    @cached_property
    def inner(self) -> Model:
        """The model for pieces that don't end a word; only words cut into pieces need it."""
        rules = json.loads(self.definition)
        rules["model"]["end_of_word_suffix"] = None
        return Tokenizer.from_str(json.dumps(rules)).model

    def texts(self, texts: list[str]) -> list[bytes]:
        """Packed ids of whole texts; ``bytes.split`` knows the same white space as ``_SPACE``."""
        runs = [text.encode().split() for text in texts]
        if len(self.runs) > _KNOWN:
            self.runs.clear()
        new = list(set().union(*runs).difference(self.runs))
        self.runs.update(zip(new, self._new_runs([r.decode() for r in new]), strict=True))
        found = [b"".join(map(self.runs.__getitem__, r)) for r in runs]
        for r in new:
            if len(r) > _SHORT:
                del self.runs[r]
        return found

    def _new_runs(self, runs: list[str]) -> list[bytes]:
        """Packed ids of runs without white space, all split into words in one go."""
        line = "\n".join(runs)
        line = self.normalizer.normalize_str(line) if self.normalizer else line
        lengths = [len(r) + 1 for r in _SPACE.split(line)]
        if len(lengths) != len(runs) or self.special and self.special.search("\n".join(runs)):
            if len(runs) > 1:  # the runs with special tokens or rare kinds of white space end up alone
                middle = len(runs) // 2
                return self._new_runs(runs[:middle]) + self._new_runs(runs[middle:])
            return [_packed([i for w in self.words(r) for i in ([w] if isinstance(w, int) else self.piece(w, True))])
                    for r in runs]
        words = self.splitter.pre_tokenize_str(line)
        ids = {w: b"".join([self.packed[t.id] for t in self.model.tokenize(w)]) for w in {w for w, _ in words}}
        starts = np.fromiter((start for _, (start, _) in words), np.int64, len(words))
        ends = np.searchsorted(starts, np.cumsum(lengths)).tolist()
        spelt = [ids[w] for w, _ in words]
        return [b"".join(spelt[a:b]) for a, b in zip([0, *ends], ends, strict=False)]

    def piece(self, piece: str, ends: bool) -> list[int]:
        """Ids of a piece of a word in the model's alphabet; ``ends`` if the word ends with it."""
        return [t.id for t in (self.model if ends else self.inner).tokenize(piece)]

    def spelling(self, ids: list[int], ends: bool) -> str:
        text = "".join(map(self.whole.id_to_token, ids))
        return text.removesuffix(self.suffix) if ends else text

    def words(self, run: str) -> Iterator[str | int]:
        """The words of a run of characters, and the ids of special tokens among them."""
        for part in self.special.split(run) if self.special else [run]:
            if self.special and self.special.fullmatch(part):
                yield self.whole.token_to_id(part)
            elif part:
                part = self.normalizer.normalize_str(part) if self.normalizer else part
                yield from (word for word, _ in self.splitter.pre_tokenize_str(part))


@lru_cache(maxsize=4)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


def halves(word: str, size: int) -> Iterator[str]:
    """The word cut in the middle until no piece is longer than ``size``."""
    if len(word) <= size:
        yield word
    else:
        yield from halves(word[:len(word) // 2], size)
        yield from halves(word[len(word) // 2:], size)


def sections(text: str, size: int, model: Encoder) -> Iterator[tuple[str, str]]:
    """The text's pieces in order: ``text`` up to white space, ``ids``, and of long words ``part`` and at last ``end``."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, min(len(text), start + size))
        end = space.start() if space else len(text)
        if end - start <= 2 * size:
            yield "text", text[start:end]
            start = end
            continue
        # No white space for long: first what lies before the run, then the run's words.
        run = max(text.rfind(c, start, start + size) for c in " \t\n\v\f\r") + 1
        if run > start:
            yield "text", text[start:run]
        short: list[int] = []
        for word in model.words(text[max(run, start):end]):
            if isinstance(word, int):
                short.append(word)
            elif len(word) <= size:
                short += model.piece(word, True)
            else:
                yield "ids", " ".join(map(str, short))
                short = []
                *most, last = halves(word, size)
                yield from (("part", p) for p in most)
                yield "end", last
        yield "ids", " ".join(map(str, short))
        start = end


def joined(left: list[int], right: list[int], ends: bool, model: Encoder) -> list[int]:
    """Ids of two neighbouring pieces of a word as if they had been encoded in one."""
    width = 4
    while True:
        a, b = left[-width:], right[:width]
        last = ends and width >= len(right)
        window = model.piece(model.spelling(a, False) + model.spelling(b, last), last)
        if (width >= len(left) or window[0] == a[0]) and (width >= len(right) or window[-1] == b[-1]):
            return left[:-width] + window + right[width:]
        width *= 2


def concatenated(pieces: list[list[int]], model: Encoder) -> list[int]:
    """Ids of a whole word from those of its pieces, neighbours joined in pairs until one is left."""
    while len(pieces) > 1:
        pairs = [pieces[i:i + 2] for i in range(0, len(pieces), 2)]
        pieces = [joined(*p, i == len(pairs) - 1, model) if len(p) == 2 else p[0] for i, p in enumerate(pairs)]
    return pieces[0]


def _packed(ids: list[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


def _mapped(rows: DataFrame, column: str, made: dict[str, str], change: Callable[[list], Sequence[list]]) -> DataFrame:
    """Replaces ``column`` by the columns ``made`` (name: type), computed for each batch."""
    rest = [c for c in rows.columns if c != column]
    kinds = [pa.binary() if kind == "binary" else pa.string() for kind in made.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                new = map(pa.array, change(part.column(column).to_pylist()), kinds)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), *new], [*rest, *made])

    schema = rows.select(*rest).schema
    for name, kind in made.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(run, schema)


def _long_ids(texts: DataFrame, definition: str, section: int) -> DataFrame:
    """``name, ids`` for each different text of ``texts(name, text)``, its sections encoded in parallel."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("name"), batch.column("text"), strict=True):
                kinds, pieces = zip(*sections(text.as_py(), section, encoder(definition)), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name.as_py()] * len(pieces)), pa.array(range(len(pieces)), pa.int32()),
                     pa.array(kinds), pa.array(pieces)], ["name", "place", "kind", "piece"])

    def encode(rows: list[dict]) -> list[list[bytes]]:
        model = encoder(definition)
        return [[model.texts([r["piece"]])[0] if r["kind"] == "text" else _packed(
            list(map(int, r["piece"].split())) if r["kind"] == "ids" else model.piece(r["piece"], r["kind"] == "end"))
            for r in rows]]

    def assemble(rows: list[list[dict]]) -> list[list[bytes]]:
        out = []
        for pieces in rows:
            done, word = [], []
            for p in pieces:
                if p["kind"] in ("part", "end"):
                    word.append(np.frombuffer(p["ids"], "<u4").tolist())
                    if p["kind"] == "end":
                        done.append(_packed(concatenated(word, encoder(definition))))
                        word = []
                else:
                    done.append(p["ids"])
            out.append(b"".join(done))
        return [out]

    pieces = texts.mapInArrow(cut, "name string, place int, kind string, piece string")
    # Copies of a text have the same pieces, and each is encoded once.
    once = pieces.groupBy("name", "place").agg(F.first(F.struct("kind", "piece")).alias("piece"))
    encoded = _mapped(once.select("name", "place", F.col("piece.kind").alias("kind"), "piece"), "piece", {"ids": "binary"}, encode)
    whole = encoded.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("place", "kind", "ids"))).alias("pieces"))
    return _mapped(whole, "pieces", {"ids": "binary"}, assemble)


def encode_texts(documents: DataFrame, tokenizer: str, text: str = "text", section: int = SECTION,
                 decode: bool = False) -> DataFrame:
    """``doc, ids`` for each document: all columns but the text, and the ids as little-endian 32-bit numbers.

    ``tokenizer`` is the path of a byte-pair tokenizer file whose words never
    contain white space. No special tokens are added, but those spelt out in a
    text count as such. Null texts count as empty; an empty text has no ids.
    Texts of more than ``section`` characters are cut and encoded in parallel.
    ``decode`` adds ``decoded``, as :func:`decode_ids` does, in the same pass.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rest = F.struct(*[documents[c] for c in documents.columns if c != text]).alias("doc")
    rows = documents.select(rest, text_of(documents, text).alias("text"))

    def encode(texts: list[str]) -> list[list]:
        ids = encoder(definition).texts(texts)
        return [ids, _decoded(ids, definition)] if decode else [ids]

    short = _mapped(rows.filter(F.length("text") <= section), "text",
                    {"ids": "binary"} | ({"decoded": "string"} if decode else {}), encode)
    long = rows.filter(F.length("text") > section).withColumn("name", F.sha2("text", 256))
    ids = _long_ids(long.select("name", "text"), definition, section)
    if decode:
        ids = decode_ids(ids, tokenizer)
    return short.unionByName(long.drop("text").join(ids, "name").drop("name"))


@lru_cache(maxsize=4)
def _decoder(definition: str) -> Callable[[list[int]], str]:
    whole = Tokenizer.from_str(definition)
    if whole.decoder:
        return lambda ids: whole.decode(ids, skip_special_tokens=False)
    # Without rules for decoding, the tokens themselves are the text, set apart by spaces.
    tokens = [whole.id_to_token(i) for i in range(whole.get_vocab_size())]
    return lambda ids: " ".join([tokens[i] for i in ids])


def _decoded(ids: list[bytes], definition: str) -> list[str]:
    return [_decoder(definition)(np.frombuffer(i, "<u4").tolist()) for i in ids]


def decode_ids(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Adds ``decoded``: the text that the tokenizer makes of each row's ids, special tokens included."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    return _mapped(encoded.withColumn("__ids", F.col(ids)), "__ids", {"decoded": "string"},
                   lambda found: [_decoded(found, definition)])
