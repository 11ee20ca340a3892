"""Packing documents into fixed-length token sequences."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from struct import pack
from unicodedata import is_normalized, normalize

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from estatelens.sources.workspace import cut_lineage

#: Pieces of one length are ranked in so many parts, so that a common length is no single task.
PARTS = 64


def _byte_symbols() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as they are, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_SYMBOLS = _byte_symbols()


#: Longer words are looked up anew each time, so that the table stays small.
LONGEST_KNOWN = 64
#: A comma or full stop is a token of its own unless it follows another sign.
AFTER_SIGN = re.compile(r"(?:[^\w ]|_)[.,]")


class WordTokenizer:
    """Token ids of texts, by looking words up.

    A word-level tokenizer cuts at white space, so the ids of a text are those
    of its words in turn. Words met before come from a table. Beyond ``known``
    words it shrinks to those it met first, among which are the common ones.
    """

    def __init__(self, path: str, known: int = 600_000) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known = known
        self.ids = {"": b""}

    def shrink(self) -> None:
        """Keep half of the table, and always its first entry."""
        self.ids = dict(islice(self.ids.items(), max(1, self.known // 2)))

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of some words. A word of letters alone, as the tokenizer would
        write it, is one unit to the model and goes straight to it, which saves time."""
        tokenize = self.tokenizer.model.tokenize
        out: list[bytes | None] = []
        for word in words:
            if word.isalpha() and word.islower() and (word.isascii() or word == normalize("NFC", word).lower()):
                symbols = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                ids = [x.id for x in tokenize(symbols)]
                out.append(pack(f"<{len(ids)}I", *ids))
            else:
                out.append(None)
        rest = [word for word, ids in zip(words, out) if ids is None]
        found = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [np.array(next(found).ids, "<u4").tobytes() if ids is None else ids for ids in out]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        words = _tidy(text).split(" ")
        if len(self.ids) > self.known:
            self.shrink()
        ids = self.ids
        new = list(set(words).difference(ids))
        ids.update(zip(new, self._encode(new)))
        out = b"".join(map(ids.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del ids[word]
        return out


def _tidy(text: str) -> str:
    """The text in lower case, with commas and full stops apart, so that the table holds each word once.

    The tokenizer composes characters before it lowers them. Where that isn't
    the same as to compose them again afterwards, the text keeps its case.
    """
    text = text.replace("\n", " ")
    lower = text.lower() if text.isascii() else normalize("NFC", text).lower()
    # Capital sigma has two lower-case forms.
    if AFTER_SIGN.search(lower) or "\u03a3" in text or not is_normalized("NFC", lower):
        return text
    return f"{lower} ".replace(", ", " , ").replace(". ", " . ")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's tokens and ``end_id``, cut into pieces of ``capacity`` tokens."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                ids = tokenizer.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": batch["doc_id"].dtype})
        tokenizer.shrink()  # the worker process goes on to other tasks

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        pieces, "doc_id string, piece int, start long, length long, ids_crc32 long"
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def _patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Up to three lengths that fill a sequence exactly; 0 for none."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    one, two = np.meshgrid(np.arange(capacity + 1), np.arange(capacity + 1), indexing="ij")
    three = capacity - one - two
    fits = (one >= two) & (two >= three) & (three >= 0)
    found = np.stack([one[fits], two[fits], three[fits]], axis=1)
    return found[present[found].all(axis=1)]


def _fit(patterns: np.ndarray, wanted: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern, so that
    their lengths add up to the histogram ``wanted``. Multiplicative steps
    keep the counts non-negative."""
    slots = len(wanted)
    wanted = wanted.astype(float)
    wanted[0] = 0
    real = patterns > 0
    pull = np.where(real, wanted[patterns], 0).sum(axis=1)
    count = pull / max(1.0, pull.sum()) * wanted.sum() / 2
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), np.repeat(count, 3), slots)
        made[0] = 0
        count *= pull / np.maximum(made[patterns].sum(axis=1), 1e-9)
    return count


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences there are.

    ``histogram[n]`` counts the pieces of ``n`` tokens; its last entry is the
    capacity. Exact patterns of up to three lengths are fitted to it, their
    counts are rounded so that errors cancel out, and what remains is packed
    longest first, each gap taking the longest pieces that fit. The work
    depends on the capacity, not on the number of pieces.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...], times: int) -> int:
        need = defaultdict(int)
        for n in lengths:
            need[n] += 1
        times = min([times, *(int(left[n]) // k for n, k in need.items())])
        if times > 0:
            plan.append((lengths, times))
            for n, k in need.items():
                left[n] -= k * times
        return times

    use((capacity,), int(left[capacity]))
    patterns = _patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        rounded = np.diff(np.floor(np.cumsum(_fit(patterns, left)) + 0.5), prepend=0.0).astype(np.int64)
        for at in np.flatnonzero(rounded > 0).tolist():
            use(tuple(int(n) for n in patterns[at] if n), int(rounded[at]))
    while (present := np.flatnonzero(left)).size:
        lengths, room = [], capacity
        taken = defaultdict(int)
        while True:
            fitting = present[: np.searchsorted(present, room, "right")]
            n = next((int(x) for x in fitting[::-1] if left[x] > taken[int(x)]), None)
            if n is None:
                break
            lengths.append(n)
            taken[n] += 1
            room -= n
        use(tuple(lengths), int(left.max()))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go: runs of ranks, sorted by length and first rank."""
    runs, used, sequence = [], defaultdict(int), 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            runs.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    runs.sort()
    table = np.array(runs, np.int64).reshape(-1, 4)
    return {"length": table[:, 0], "rank": table[:, 1], "sequence": table[:, 2], "offset": table[:, 3]}


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the plan finds.

    Only documents longer than a sequence are cut. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (its document's tokens before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence.

    The driver sees the histogram of lengths alone (``capacity`` times
    ``PARTS`` counts at most) and sends back runs of ranks, whose number
    depends on the capacity. A null or empty text is one ``end_id``. Repeated
    rows are packed one by one; a null id is kept. No rows in, no rows out;
    other columns are ignored.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(PARTS)).cast("int")
    pieces = pieces.withColumn("part", part)
    counts = pieces.groupBy("length", "part").count().toPandas()
    table = np.zeros((capacity + 1, PARTS), np.int64)
    table[counts["length"], counts["part"]] = counts["count"]
    before = table.cumsum(axis=1) - table
    places = _places(plan_sequences(table.sum(axis=1)))
    stride = int(table.sum()) + 1
    keys = places["length"] * stride + places["rank"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            length = batch["length"].to_numpy()
            rank = before[length, batch["part"].to_numpy()] + batch["nth"].to_numpy() - 1
            at = np.searchsorted(keys, length * stride + rank, "right") - 1
            batch["sequence_id"] = places["sequence"][at] + rank - places["rank"][at]
            batch["offset"] = places["offset"][at]
            yield batch.drop(columns=["part", "nth"])

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("nth", F.row_number().over(order)).withColumn("doc_id", F.col("doc_id").cast("string"))
    return ranked.mapInPandas(
        place,
        "doc_id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    ).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
