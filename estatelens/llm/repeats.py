"""Removal of byte strings that repeat within or across documents.

A string of ``length`` bytes is repeated if it also starts earlier in the
corpus. Comparing every position with every other is avoided in two steps:

1. Anchors. Of the 32-byte strings inside each window of ``length`` bytes,
   the one with the smallest hash is its anchor. Equal windows have equal
   anchors at equal places, so anchors that occur once rule out all their
   windows, and anchors whose whole surroundings are equal settle all of them.
2. Suffix arrays. Where an anchor repeats in differing surroundings (the ends
   of repeated passages), every window around it holds the 32 bytes to its left
   or those to its right as well. Surroundings that share either are gathered
   and sorted by all their suffixes, which shows exactly which windows are equal.
   Groups too large for that are first dealt out by more of the text beside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.support import LIST_BYTES, in_steps
from estatelens.operators.joins import broadcast_if_small
from estatelens.sources.workspace import cut_lineage, session_setting

ANCHOR = 32
#: Bytes between documents; no UTF-8 text holds this value.
GAP = 0xFF
STEP = 1 << 16
#: Text whose anchors are found and settled at once.
BATCH_BYTES = 1 << 22
#: Bytes that one suffix array covers, or one key's if those are more.
SHARD_BYTES = 60_000
#: Bytes gathered before they are dealt into shards.
GATHER_BYTES = 1 << 23
#: Surroundings that are compared as one group at most.
GROUP_ROWS = 4096
#: Rows that Python gets at once while anchors are found; a row of anchors has some 20 KB.
BATCH_ROWS = 256
NO_ID = -(1 << 63)

_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
#: A second hash of an anchor's surroundings; equal ones agree in both, that is in over 120 bits.
_WEIGHTS = np.random.default_rng(13).integers(1, 1 << 63, 1 << 12).astype(np.uint64)
_MIX = np.random.default_rng(11).integers(1 << 40, 1 << 63, 16).astype(np.uint64) | np.uint64(1)


def _join_hashes(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    """The hash of two neighbouring strings together."""
    out = left * _MIX[level]
    out ^= out >> np.uint64(29)
    out += right
    return out


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def _sides(length: int) -> list[tuple[str, int, int]]:
    """Windows by how many bytes before the anchor they start, and what all of them hold beside it."""
    reach = length - ANCHOR
    return [("before", ANCHOR, reach), ("after", 0, ANCHOR - 1)] if reach >= 2 * ANCHOR - 1 else [("before", 0, reach)]


def _sums(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each start: their sum, each weighted by its place."""
    total = np.zeros(len(starts), np.uint64)
    for at in range(size):
        total += data[starts + at] * _WEIGHTS[at % len(_WEIGHTS)]
    return total


def find_anchors(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Positions of the anchors of all valid windows, their hashes, those of the
    32 bytes before and after them, and two hashes of their surroundings.

    ``data`` has ``2 * length`` spare bytes at either end; ``valid`` marks the
    positions where a window may start. The surroundings are the bytes of all
    windows that can hold the anchor.
    """
    reach = length - ANCHOR
    found = []
    for start in range(2 * length, len(data) - 2 * length, STEP):
        end = min(start + STEP, len(data) - 2 * length)
        ok = valid[start:end]
        if not ok.any():
            continue
        codes = _BYTE_CODES[data[start - reach : end + 2 * reach + ANCHOR]]
        for level in range(5):
            codes = _join_hashes(codes[: -(1 << level)], codes[1 << level :], level)
        own = codes[reach : len(codes) - reach]
        least = _sliding(own, reach + 1, np.minimum)[: end - start]
        least = np.where(ok, least, np.uint64(0))
        held = _sliding(np.pad(least, (reach, reach)), reach + 1, np.maximum)
        at = np.flatnonzero((own[: len(held)] == held) & (held > 0))
        around = codes[at]
        for step, shift in enumerate([*range(ANCHOR, reach + length - ANCHOR, ANCHOR), reach + length - ANCHOR]):
            around = _join_hashes(around, codes[at + shift], 5 + step % 8)
        beside = [codes[at + reach + x] if len(_sides(length)) > 1 else np.zeros(len(at), np.uint64) for x in (-ANCHOR, ANCHOR)]
        found.append((at + start, own[at], *beside, around, _sums(data, at + start - reach, reach + length)))
    if not found:
        return np.zeros(0, np.int64), *(np.zeros(0, np.uint64) for _ in range(5))
    at, *hashes = (np.concatenate(x) for x in zip(*found))
    at, first = np.unique(at, return_index=True)
    return at, *(x[first] for x in hashes)


def merge_spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite spans of a document that overlap or touch. ``doc`` has a row for each span: id and digest."""
    if not len(doc):
        return doc, start, end
    order = np.lexsort((start, *doc.T[::-1]))
    doc, start, end = doc[order], start[order], end[order]
    number = np.cumsum(np.r_[0, (doc[1:] != doc[:-1]).any(axis=1)])
    base = number * (int(end.max()) + 1)
    reach = np.maximum.accumulate(base + end)
    new = np.r_[True, (base + start)[1:] > reach[:-1]]
    first = np.flatnonzero(new)
    return doc[first], start[first], (reach - base)[np.r_[first[1:] - 1, len(doc) - 1]]


_ANCHORS = np.dtype([("bucket", "<u4"), ("key", "<u4"), ("low", "<u4"), ("high", "<u4"), ("at", "<u4"), ("before", "<u4"), ("after", "<u4"), ("around", "<u8"), ("other", "<u8"), ("doc", "<i8"), ("check", "<i8")])


def _as_next(rows: np.ndarray) -> np.ndarray:
    """Whether each row equals the next in all fields."""
    return np.logical_and.reduce([rows[x][1:] == rows[x][:-1] for x in rows.dtype.names])


def _split(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first anchor of each surrounding, and those that come later than it.

    A repeated row is the same place, neither first nor later.
    """
    order = np.argsort(anchors["around"])
    same = _as_next(anchors[["around", "other"]][order])
    shared = np.r_[False, same] | np.r_[same, False] if len(order) else np.zeros(0, bool)
    alone, shared = order[~shared], anchors[order[shared]]
    shared = shared[np.lexsort([shared[x] for x in ("at", "check", "doc", "other", "around")])]
    new = np.r_[True, ~_as_next(shared[["around", "other"]])][: len(shared)]
    lead = shared[np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0))]
    later = (shared["doc"] != lead["doc"]) | (shared["check"] != lead["check"]) | (shared["at"] != lead["at"])
    return np.concatenate([anchors[np.sort(alone)], shared[new]]), shared[later]


_SENT = [x for x in _ANCHORS.names if x != "bucket"]


def _owners(anchors: np.ndarray) -> np.ndarray:
    return np.stack([anchors["doc"], anchors["check"]], axis=1)


def _spans_of(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = anchors["at"].astype(np.int64)
    return merge_spans(_owners(anchors), at - anchors["low"], at + anchors["high"])


def _batch_anchors(owners: np.ndarray, texts: list[bytes], length: int, buckets: int) -> np.ndarray:
    """All anchors of some documents of ``length`` bytes or more."""
    gap = bytes([GAP]) * (2 * length)
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    sizes = np.array([len(x) for x in texts], np.int64)
    starts = np.cumsum(np.r_[0, sizes[:-1] + 2 * length]) + 2 * length
    change = np.zeros(len(data) + 1, np.int8)
    change[starts] = 1
    change[starts + sizes - length + 1] = -1
    at, key, before, after, around, other = find_anchors(data, np.cumsum(change[:-1], dtype=np.int8).astype(bool), length)
    row = np.searchsorted(starts, at, "right") - 1
    out = np.zeros(len(at), _ANCHORS)
    place = at - starts[row]
    out["doc"], out["check"] = owners[row].T
    out["at"], out["around"], out["other"] = place, around, other
    out["key"], out["before"], out["after"] = (x >> np.uint64(32) for x in (key, before, after))
    out["low"] = np.minimum(place, length - ANCHOR)
    out["high"] = np.minimum(length, sizes[row] - place)
    out["bucket"] = (key & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
    return out


def _anchor_rows(docs: DataFrame, length: int, buckets: int) -> DataFrame:
    """Per bucket of anchor hashes, the anchors as bytes; and spans that some documents settle by themselves."""

    def cut(owners: np.ndarray, texts: list[bytes]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        for step in in_steps(texts, BATCH_BYTES):
            yield owners[step], texts[step]

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        owners, texts, size = [], [], 0
        for batch in batches:
            owners.append(batch[["doc_id", "check"]].to_numpy())
            texts += batch["text"].tolist()
            size += int(batch["text"].map(len).sum())
            if size >= BATCH_BYTES:
                yield from cut(np.concatenate(owners), texts)
                owners, texts, size = [], [], 0
        if texts:
            yield from cut(np.concatenate(owners), texts)

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for owners, texts in steps(batches):
            first, later = _split(_batch_anchors(owners, texts, length, buckets))
            spans = np.column_stack(_spans_of(later)).astype("<i8")
            first = first[np.argsort(first["bucket"], kind="stable")]
            cuts = np.flatnonzero(np.diff(first["bucket"])) + 1
            parts = [part for part in np.split(first, cuts) if len(part)]
            names = [int(part["bucket"][0]) for part in parts]
            # Field by field, so that like bytes stand together and compress well.
            blobs = [b"".join(np.ascontiguousarray(part[x]).tobytes() for x in _SENT) for part in parts]
            rows = [(name, blob, None) for name, blob in zip(names, blobs)]
            rows += [(int(s[0, 0]) % buckets, None, s.tobytes()) for s in np.array_split(spans, len(spans) // 4096 + 1) if len(s)]
            yield pd.DataFrame(rows, columns=["bucket", "anchors", "spans"])

    return docs.mapInPandas(of_batches, "bucket long, anchors binary, spans binary")


def _unpack(blob: bytes) -> np.ndarray:
    count = len(blob) // sum(_ANCHORS[x].itemsize for x in _SENT)
    out, at = np.zeros(count, _ANCHORS), 0
    for name in _SENT:
        out[name] = np.frombuffer(blob, _ANCHORS[name], count, at)
        at += count * _ANCHORS[name].itemsize
    return out


_SPAN = ["doc_id", "check", "start", "end"]
_PLACE = ["anchor", "key", "low", "high", "group_rows"]
_FOUND = ", ".join(f"{x} long" for x in _SPAN + _PLACE)


def _found(doc, start, end, **place) -> pd.DataFrame:
    frame = pd.DataFrame({"doc_id": doc[:, 0], "check": doc[:, 1], "start": start, "end": end})
    for name in _PLACE:
        frame[name] = pd.array(place.get(name, [pd.NA] * len(frame)), "Int64")
    return frame


def _settle(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Compare the anchors of each bucket.

    Yields repeated spans, and, with ``key`` set, places whose anchor repeats
    in other surroundings with the same bytes on one side. They offer the windows
    that start ``low`` to ``high`` bytes before the anchor, which hold those bytes;
    ``group_rows`` counts the places with the same key.
    """

    def settled(bucket: int, blobs: list[bytes]) -> Iterator[pd.DataFrame]:
        leads, later = _split(np.concatenate([_unpack(x) for x in blobs]))
        yield _found(*_spans_of(later))
        own = (np.uint64(bucket) << np.uint64(32)) + leads["key"]
        for side, (beside, low, high) in enumerate(_sides(length)):
            key = _join_hashes(own, leads[beside].astype(np.uint64), side).view(np.int64)
            at = leads["at"].astype(np.int64)
            start, end = at - np.minimum(leads["low"], high), at + np.minimum(leads["high"], length - low)
            order = np.argsort(key)
            order = order[(end - start)[order] >= length]
            _, group, rows = np.unique(key[order], return_inverse=True, return_counts=True)
            rows = rows[group]
            open_, rows = order[rows > 1], rows[rows > 1]
            ends = {"low": np.full(len(open_), low), "high": np.full(len(open_), high), "group_rows": rows}
            yield _found(_owners(leads[open_]), start[open_], end[open_], anchor=at[open_], key=key[open_], **ends)

    blobs: list[bytes] = []
    current = None
    for batch in batches:
        for bucket, anchors, spans in batch.itertuples(index=False):
            if spans is not None:
                spans = np.frombuffer(spans, "<i8").reshape(-1, 4)
                yield _found(spans[:, :2], spans[:, 2], spans[:, 3])
                continue
            if blobs and bucket != current:
                yield from settled(current, blobs)
                blobs = []
            current = bucket
            blobs.append(anchors)
    if blobs:
        yield from settled(current, blobs)


def window_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``length`` bytes; equal ranks mean equal bytes.

    The suffixes are sorted by their first 8 bytes. Then, after Larsson and
    Sadakane, the ranks found where the known part ends serve as the next
    keys, and only suffixes that still share a rank are sorted again. As many
    ranks as fit 64 bits make one key, so short arrays need fewer rounds.
    """
    count = len(data)
    padded = np.r_[data, np.zeros(length + 8, np.uint8)]
    values = np.ndarray((count,), ">u8", padded, strides=(1,)).astype(np.uint64)
    open_ = np.argsort(values)
    values, base = values[open_], np.zeros(count, np.uint64)
    rank, known = np.zeros(count + length, np.uint64), 8
    bits = max(1, (count - 1).bit_length())
    index = np.arange(count)
    while True:
        new = np.r_[True, values[1:] != values[:-1]]
        old = np.r_[True, base[1:] != base[:-1]]
        here = index[: len(open_)]
        first = np.maximum.accumulate(np.where(new, here, 0))
        rank[open_] = base + (first - np.maximum.accumulate(np.where(old, here, 0))).astype(np.uint64)
        if known >= length:
            return rank[:count]
        open_ = open_[~(new & np.r_[new[1:], True])]
        if not len(open_):
            return rank[:count]
        values, reach = rank[open_], known
        for _ in range(64 // bits - 1):
            if reach < length:
                step = min(reach, length - known)
                values = (values << np.uint64(bits)) | rank[open_ + step]
                reach = step + known
        order = np.argsort(values)
        open_, values, known = open_[order], values[order], reach
        base = rank[open_]


def _compare_shard(doc: np.ndarray, start: np.ndarray, texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Spans of windows that also start earlier, among some pieces of text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    gap = bytes([GAP])
    rank = window_ranks(np.frombuffer(gap.join(texts) + gap, np.uint8), length)
    windows = np.maximum(sizes - length + 1, 0)
    row = np.repeat(np.arange(len(texts)), windows)
    within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    rank = rank[(np.cumsum(sizes + 1) - sizes - 1)[row] + within]
    order = np.argsort(rank)
    same = rank[order][1:] == rank[order][:-1]
    order = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    rank, doc, at = rank[order], doc[row[order]], start[row[order]] + within[order]
    order = np.lexsort((at, *doc.T[::-1], rank))
    rank, doc, at = rank[order], doc[order], at[order]
    new = np.r_[True, rank[1:] != rank[:-1]][: len(rank)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(rank)), 0))
    later = (doc != doc[first]).any(axis=1) | (at != at[first])
    return merge_spans(doc[later], at[later], at[later] + length)


def _compare_keys(segments: pd.DataFrame, length: int) -> pd.DataFrame:
    """Compare segments sorted by key, in shards of whole keys."""
    same = segments["key"].to_numpy()[1:] == segments["key"].to_numpy()[:-1]
    segments = segments[np.r_[False, same] | np.r_[same, False]]
    if segments.empty:
        return _found(np.zeros((0, 2), np.int64), [], [])
    key, doc, start = (segments[x].to_numpy() for x in ("key", ["doc_id", "check"], "start"))
    texts = segments["text"].tolist()
    ends = np.cumsum([len(x) + 1 for x in texts])
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    shard = np.r_[0, ends[new[1:] - 1]] // SHARD_BYTES
    cuts = [*new[np.r_[True, shard[1:] != shard[:-1]]].tolist(), len(texts)]
    found = [_compare_shard(doc[a:b], start[a:b], texts[a:b], length) for a, b in zip(cuts, cuts[1:])]
    return _found(*(np.concatenate(x) for x in zip(*found)))


def _large_groups(places: DataFrame) -> DataFrame:
    large = places.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS).select("key")
    return broadcast_if_small(cut_lineage(large, "large-groups"), LIST_BYTES)


def _regroup(segments: DataFrame, length: int) -> DataFrame:
    """Deal the segments of each group into smaller groups, by text that equal windows share.

    A group compares the windows that start ``low`` to ``high`` bytes before
    the anchor, which is at ``lead`` in the segment. This range is cut into four.
    All windows of a part hold the same bytes around the anchor, more than
    those of the whole range do, so equal ones have them in common and meet
    again. Each part keeps only the text of its windows.
    """
    step = F.ceil((F.col("high") - F.col("low") + 1) / 4).cast("int")
    skip = F.greatest(F.col("lead") - F.col("high"), F.lit(0))
    shared = F.substring("text", F.col("lead") - F.col("low") + 1, length - F.col("high") + F.col("low"))
    return (
        segments.withColumn("step", step)
        .withColumn("first", F.explode(F.sequence("low", "high", "step")))
        .withColumn("high", F.least(F.col("first") + F.col("step") - 1, "high"))
        .withColumn("low", F.col("first"))
        .withColumn("skip", skip)
        .withColumn("text", F.substring("text", F.col("skip") + 1, F.col("lead") - F.col("skip") + length - F.col("low")))
        .where(F.octet_length("text") >= length)
        .withColumn("lead", F.col("lead") - F.col("skip"))
        .withColumn("start", F.col("start") + F.col("skip"))
        .withColumn("key", F.xxhash64("key", "low", shared))
        .select(segments.columns)
    )


def _equal_windows(windows: DataFrame, length: int) -> DataFrame:
    """Spans of segments of one window each that also start earlier."""
    place = F.struct("doc_id", "check", "start")
    first = windows.groupBy("text").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first.select("text", "first"), "text").where(place != F.col("first"))
    return later.withColumn("end", F.col("start") + length).select(_SPAN)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Byte spans of the documents that are covered by repeated strings.

    ``docs`` has ``doc_id`` and ``check``, a digest of the text (both bigint, not
    null), and ``text`` (binary). Documents are told apart by both, as different
    texts may share an id. Returns ``doc_id``, ``check``, ``start`` and ``end``;
    spans of a document may overlap.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    long_enough = docs.where(F.octet_length("text") >= length)
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)):
        found = cut_lineage(
            _anchor_rows(long_enough, length, buckets)
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInPandas(lambda batches: _settle(batches, length), _FOUND),
            "anchors",
        )
    open_ = found.where("key is not null")
    places = open_.groupBy("doc_id", "check").agg(F.collect_list(F.struct("start", "end", *_PLACE)).alias("places"))
    segments = (
        long_enough.join(places, ["doc_id", "check"])
        .select("doc_id", "check", "text", F.explode("places").alias("p"))
        .select(
            "doc_id",
            "check",
            F.col("p.start").alias("start"),
            F.col("p.key").alias("key"),
            (F.col("p.anchor") - F.col("p.start")).cast("int").alias("lead"),
            F.col("p.low").cast("int").alias("low"),
            F.col("p.high").cast("int").alias("high"),
            F.col("p.group_rows").alias("group_rows"),
            F.substring("text", F.col("p.start").cast("int") + 1, (F.col("p.end") - F.col("p.start")).cast("int")).alias("text"),
        )
    )

    spans = found.where("key is null").select(_SPAN)
    any_large = not open_.where(F.col("group_rows") > GROUP_ROWS).isEmpty()
    if any_large:
        segments = cut_lineage(segments, "segments")
    small, large = (segments.where(x).drop("group_rows") for x in (F.col("group_rows") <= GROUP_ROWS, F.col("group_rows") > GROUP_ROWS))
    while any_large:
        parts = cut_lineage(_regroup(large, length), "segments")
        spans = spans.union(_equal_windows(parts.where("low = high"), length))
        segments = parts.where("low < high")
        keys = _large_groups(segments)
        small = small.unionByName(segments.join(keys, "key", "left_anti"))
        large, any_large = segments.join(keys, "key", "left_semi"), not keys.isEmpty()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, size = [], 0
        for batch in batches:
            kept.append(batch)
            size += int(batch["text"].map(len).sum())
            if size > GATHER_BYTES:
                whole = pd.concat(kept, ignore_index=True)
                last = whole["key"] == whole["key"].iloc[-1]  # its other places may follow
                if not last.all():
                    yield _compare_keys(whole[~last], length)
                    kept, size = [whole[last]], int(whole["text"][last].map(len).sum())
        if kept and size:
            yield _compare_keys(pd.concat(kept, ignore_index=True), length)

    edges = small.select("key", "doc_id", "check", "start", "text").repartition("key").sortWithinPartitions("key").mapInPandas(compare, _FOUND)
    return spans.union(edges.select(_SPAN))


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, own in zip(texts.tolist(), spans.tolist()):
        if text is None or own is None or not len(own):
            rows.append((None, 0, 0))
            continue
        start, end = np.array([(x["start"], x["end"]) for x in own], np.int64).T
        _, start, end = merge_spans(np.zeros((len(start), 2), np.int64), start, end)
        edges = [0, *np.stack([start, end], axis=1).ravel().tolist(), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        rows.append((kept, int((end - start).sum()), len(start)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means a smaller doc_id, or an earlier place in the same document;
    different texts that share an id come in the order of a digest.
    Strings are judged on the input, overlaps count, and matches never cross
    documents. All columns stay, and ``kept`` (the remaining bytes, which may
    start or end inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (removed runs) are added, in place of columns of these names.

    A null text counts as empty. Texts under ``length`` bytes lose nothing.
    Rows that share both doc_id and text are taken for the same document and
    don't repeat each other; a null doc_id counts as the smallest. No rows in,
    no rows out.
    """
    own = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    number = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    check = F.xxhash64(data)
    spans = (
        repeated_spans(docs.select(number.alias("doc_id"), check.alias("check"), data.alias("text")), length)
        .groupBy(F.col("doc_id").alias("_spans_of"), F.col("check").alias("_spans_in"))
        .agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    )
    # Else a later filter on these columns would cut every text a second time.
    cut = F.pandas_udf(_cut, "kept binary, n_removed long, n_spans long").asNondeterministic()
    return (
        own.join(spans, (number == F.col("_spans_of")) & (check == F.col("_spans_in")), "left")
        .withColumn("_cut", cut(F.when(F.col("_spans").isNotNull(), data), "_spans"))
        .select(
            *(F.col(f"`{x}`") for x in own.columns),
            F.coalesce("_cut.kept", data).alias("kept"),
            F.octet_length(data).cast("bigint").alias("n_bytes"),
            F.col("_cut.n_removed").alias("n_removed"),
            F.col("_cut.n_spans").alias("n_spans"),
        )
    )
