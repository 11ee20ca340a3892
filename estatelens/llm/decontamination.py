"""Finding benchmark passages in documents by a prefix-filtered set join."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.support import in_steps
from estatelens.sources.workspace import cut_lineage

#: Words that make a shingle; shorter windows are one shingle.
SHINGLE = 3
#: Slots of the table that tells which shingles can matter. Its size is fixed: 2 MB as bits.
SLOTS = 1 << 24
STEP_BYTES = 1 << 20

_SPACE = 32
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z in lower case.
_NORMAL = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else _SPACE for b in range(256)], np.uint8
)
_CODES = np.random.default_rng(3).integers(1, 1 << 63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Words:
    """The words of some texts in a row: where they are, whose they are, and a hash of each."""

    def __init__(self, texts: list[str | None]) -> None:
        raw = [(x or "").encode("utf-8", "surrogatepass") for x in texts]
        self.data = _NORMAL[np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)]
        word = self.data != _SPACE
        edges = np.flatnonzero(word[1:] != word[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.cumsum([1, *(len(x) + 1 for x in raw)])
        self.bounds = np.searchsorted(self.starts, offsets)
        size = int((self.ends - self.starts).max(initial=0))
        self.hashes = self._hash(max(STEP_BYTES, 2 * size))

    def _hash(self, step: int) -> np.ndarray:
        """Sums of the bytes times powers of a base, taken from running sums."""
        up, down = _powers(_BASE, min(step, len(self.data)) + 1), _powers(pow(_BASE, -1, 1 << 64), min(step, len(self.data)) + 1)
        found, at = [np.zeros(0, np.uint64)], 0
        while at < len(self.starts):
            base = self.starts[at]
            to = np.searchsorted(self.ends, base + step, "right")
            end = self.ends[to - 1]
            sums = np.r_[np.uint64(0), np.cumsum(_CODES[self.data[base:end]] * up[: end - base])]
            starts = self.starts[at:to] - base
            own = (sums[self.ends[at:to] - base] - sums[starts]) * down[starts]
            found.append((own ^ (own >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9))
            at = to
        return np.concatenate(found)

    def shingles(self, size: int) -> np.ndarray:
        """The hash of every ``size`` words in a row, texts joined."""
        count = max(0, len(self.hashes) - size + 1)
        out = self.hashes[:count] + np.uint64(size)
        for at in range(1, size):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) + self.hashes[at : at + count]
        return out

    def of(self, first: int, last: int) -> str:
        """Words ``first`` to ``last`` (not included), with single spaces."""
        return b" ".join(self.data[self.starts[first] : self.ends[last - 1]].tobytes().split()).decode("utf-8", "replace")


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes & np.uint64(SLOTS - 1), (hashes >> np.uint64(24)) & np.uint64(SLOTS - 1)


def _slot_table(shingles: DataFrame) -> bytes:
    """Marks the slots of the given hashes."""
    low = F.col("shingle").bitwiseAND(F.lit(SLOTS - 1))
    high = F.shiftrightunsigned("shingle", 24).bitwiseAND(F.lit(SLOTS - 1))
    used = shingles.select(F.explode(F.array(low, high)).alias("slot")).distinct().toPandas()
    table = np.zeros(SLOTS, bool)
    table[used["slot"].to_numpy()] = True
    return np.packbits(table).tobytes()


def _marked(words: Words, table: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each size, the marked shingles that lie in one text: places and hashes."""
    for size in sizes:
        hashes = words.shingles(size)
        low, high = _slots(hashes)
        at = np.flatnonzero(table[low])
        at = at[table[high[at]]]
        ends = words.bounds[np.searchsorted(words.bounds, at, "right")]
        at = at[at + size <= ends]
        yield size, at, hashes[at].view(np.int64)


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The distinct windows of all items: ``text``, ``size``, ``items`` and their ``shingles``."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            words = Words(batch["text"].tolist())
            shingles = {size: words.shingles(size).view(np.int64) for size in range(1, SHINGLE + 1)}
            for item, start, end in zip(batch["item_id"].tolist(), words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
                size = min(window, end - start)
                wide = min(SHINGLE, size)
                for at in range(start, end - size + 1 if size else start):
                    rows.append((item, words.of(at, at + size), size, shingles[wide][at : at + size - wide + 1].tolist()))
            yield pd.DataFrame(rows, columns=["item_id", "text", "size", "shingles"])

    return (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .mapInPandas(of_batches, "item_id string, text string, size int, shingles array<long>")
        .groupBy("text")
        .agg(F.first("size").alias("size"), F.first("shingles").alias("shingles"), F.collect_set("item_id").alias("items"))
    )


def _count_shingles(docs: DataFrame, table: bytes, sizes: list[int]) -> DataFrame:
    """How often the marked shingles occur in all documents."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.unpackbits(np.frombuffer(table, np.uint8)).astype(bool)
        for batch in batches:
            texts = batch["text"].tolist()
            found = [x for step in in_steps(texts) for _, _, x in _marked(Words(texts[step]), marks, sizes)] or [np.zeros(0, np.int64)]
            shingle, count = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"shingle": shingle, "count": count})

    return docs.select("text").mapInPandas(of_batches, "shingle long, count long").groupBy("shingle").agg(F.sum("count").alias("count"))


def _candidates(docs: DataFrame, table: bytes, sizes: list[int], window: int) -> DataFrame:
    """One row for each document, and one for each marked shingle with the words around it."""
    columns = ["doc_id", "check", "n_words", "shingle", "place", "before", "near"]
    kinds = {"shingle": "Int64", "place": "Int64", "before": "Int64", "doc_id": object, "near": object}

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.unpackbits(np.frombuffer(table, np.uint8)).astype(bool)
        for batch, step in ((batch, step) for batch in batches for step in in_steps(batch["text"].tolist())):
            texts, ids = batch["text"].iloc[step].tolist(), batch["doc_id"].iloc[step].tolist()
            words = Words(texts)
            counts = np.diff(words.bounds)
            checks = [zlib.crc32((x or "").encode("utf-8", "surrogatepass")) for x in texts]
            yield pd.DataFrame({"doc_id": ids, "check": checks, "n_words": counts}).reindex(columns=columns, fill_value=None).astype(kinds)
            rows = []
            for _, places, hashes in _marked(words, marks, sizes):
                owners = np.searchsorted(words.bounds, places, "right") - 1
                for at, shingle, own in zip(places.tolist(), hashes.tolist(), owners.tolist()):
                    start, end = int(words.bounds[own]), int(words.bounds[own + 1])
                    first = max(start, at - window)
                    near = words.of(first, min(end, at + window))
                    rows.append((ids[own], checks[own], int(counts[own]), shingle, at - start, at - first, near))
            yield pd.DataFrame(rows, columns=columns).astype(kinds)

    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        of_batches, "doc_id string, check long, n_words long, shingle long, place long, before long, near string"
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find the documents that hold ``window`` words in a row of a benchmark item.

    A window occurs in a document only if all its shingles do, so it's enough
    to look for its rarest one: counts over all documents order the shingles,
    and the join is on the first in that order. Its place tells where the
    window would start and end, and the words there decide.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence),
    ``n_items`` and ``items`` (ids of the items that occur, as sorted strings)
    and ``contaminated``. An item of fewer words is one window; one without
    words never occurs. Null and empty texts have no words. Items without an
    id hit words but aren't counted. Rows that agree in id and text are judged
    alike; null ids are kept. No documents in, no rows out; other columns are
    ignored.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window), "windows")
    shingles = windows.select("text", "size", "items", F.posexplode("shingles").alias("offset", "shingle"))
    sizes = sorted(r[0] for r in windows.select(F.least("size", F.lit(SHINGLE))).distinct().collect())
    if not sizes:
        sizes = [SHINGLE]
    counts = _count_shingles(docs, _slot_table(shingles), sizes)
    order = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    rarest = cut_lineage(
        shingles.join(counts, "shingle", "left")
        .groupBy("text")
        .agg(F.first("size").alias("size"), F.first("items").alias("items"), F.min(order).alias("m"))
        .select("text", "size", "items", "m.shingle", "m.offset"),
        "rarest",
    )
    found = cut_lineage(_candidates(docs, _slot_table(rarest), sizes, window), "candidates")
    start = F.col("before") - F.col("offset")
    there = F.array_join(F.slice(F.split("near", " "), (F.greatest(start, F.lit(0)) + 1).cast("int"), F.col("size")), " ")
    hits = (
        found.where("near is not null")
        .join(rarest, "shingle")
        .where((start >= 0) & (F.col("place") - F.col("offset") + F.col("size") <= F.col("n_words")) & (there == F.col("text")))
        .groupBy(F.col("doc_id").alias("hit_id"), F.col("check").alias("hit_check"))
        .agg(
            F.sort_array(F.collect_set(F.struct((F.col("place") - F.col("offset")).alias("start"), "size"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("end")),
        lambda sofar, s: F.struct(
            (sofar["hit"] + F.greatest(F.lit(0), s["start"] + s["size"] - F.greatest(s["start"], sofar["end"]))).alias("hit"),
            F.greatest(sofar["end"], s["start"] + s["size"]).alias("end"),
        ),
        lambda sofar: sofar["hit"],
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("check") == F.col("hit_check"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        found.where("near is null")
        .select("doc_id", "check", "n_words")
        .join(hits.withColumn("n_hit", covered), same, "left")
        .select(
            F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
            "n_words",
            n_hit.alias("n_hit"),
            F.size(items).cast("bigint").alias("n_items"),
            items.alias("items"),
            (n_hit > 0).alias("contaminated"),
        )
    )
