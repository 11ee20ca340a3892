"""URL rules in Bloom filter cascades."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.sources.workspace import cut_lineage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Level:
    """A Bloom filter. ``seed`` sets its hashes apart from those of other levels."""

    def __init__(self, seed: int, keys: int, false_share: float) -> None:
        self.seed = seed
        self.size = max(64, math.ceil(-keys * math.log(false_share) / math.log(2) ** 2))
        self.hashes = max(1, round(self.size / max(keys, 1) * math.log(2))) if keys * 40 > self.size else 24
        self.bits = np.zeros(0, np.uint8)

    def places(self, key: str) -> list[int]:
        from xxhash import xxh3_128_intdigest

        data = key.encode("utf-8", "surrogatepass")
        value = xxh3_128_intdigest(data, self.seed)
        one, two = value & 0xFFFFFFFFFFFFFFFF, value >> 64 | 1
        return [(one + i * two) % self.size for i in range(self.hashes)]

    def holds(self, key: str) -> bool:
        return all(self.bits[at >> 3] >> (at & 7) & 1 for at in self.places(key))

    def fill(self, keys: DataFrame) -> None:
        """Set the bits of all keys. Only places come back, at most one for each bit."""

        def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"at": np.unique([x for key in batch["key"] for x in self.places(key)])}, dtype=np.int64)

        used = keys.mapInPandas(of_batches, "at long").distinct().toPandas()["at"].to_numpy(np.int64)
        table = np.zeros(self.size, bool)
        table[used] = True
        self.bits = np.packbits(table, bitorder="little")


class Cascade:
    """Exact membership for every key of a known universe.

    The first level holds the listed keys, the second those others that the
    first takes for listed, the third the listed ones that the second takes
    for others, and so on, until no key is taken wrongly.
    """

    def __init__(self) -> None:
        self.levels: list[Level] = []

    def __contains__(self, key: str) -> bool:
        for number, level in enumerate(self.levels):
            if not level.holds(key):
                return number % 2 == 1
        return len(self.levels) % 2 == 1


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the ``listed`` keys from all others in ``universe``.

    The first level is sized so that about as many other keys pass it as are
    listed. Filters therefore grow with the list and the logarithm of the
    universe, and each level works on what the one before left over.
    """
    cascade = Cascade()
    keys = cut_lineage(listed.join(universe, "key", "left_semi"), "listed")
    others = universe.join(listed, "key", "left_anti")
    count, against = keys.count(), others.count()
    while count:
        share = min(0.5, max(count, 1) / max(against, 1)) / 2
        level = Level(len(cascade.levels), count, share)
        level.fill(keys)
        cascade.levels.append(level)
        holds = F.pandas_udf(lambda s, level=level: s.map(level.holds).astype(bool), "boolean")
        wrong = cut_lineage(others.where(holds("key")), "passed")
        keys, others, count, against = wrong, keys, wrong.count(), count
    return cascade


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, A-Z in lower case, and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(url, pattern, n), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def rule_keys(host: str, path: str, lengths: list[int], labels: int) -> list[str]:
    """Every rule that would fit a URL, longest first: the host and the domains
    above it, each with a start of the path. ``lengths`` are those that rules' paths
    have, and no rule's host has more than so many ``labels``."""
    last = host.rsplit(".", labels)[-labels:] if host else []
    hosts = [".".join(last[i:]) for i in range(len(last))]
    keys = [(len(h) + n, len(h), h + path[:n]) for h in hosts for n in lengths if n <= len(path)]
    return [key for _, _, key in sorted(keys, reverse=True)]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Judge each URL by the longest rule that fits.

    ``rules`` are (verdict, host, path), with a path that starts with ``/``. A
    rule fits its host and all subdomains, if the URL's path starts with the
    rule's. Every rule that could fit a URL of the corpus is a key; a cascade
    over all these keys for each verdict says which of them exist, so URLs are
    judged where they are read, without a join.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``otherwise`` if none fits: what no list names stays in). A
    null URL, or one without ``://``, has neither host nor path and fits no
    rule. Repeated rows and null ids stay; other columns are ignored.
    """
    spark = pages.sparkSession
    rules = sorted(set(rules))
    lengths = sorted({len(path) for _, _, path in rules})
    labels = max((host.count(".") + 1 for _, host, _ in rules), default=1)
    host, path = split_url(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))

    def all_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {key for h, p in zip(batch["host"], batch["path"]) for key in rule_keys(h, p, lengths, labels)}
            yield pd.DataFrame({"key": list(found)}, dtype=object)

    universe = cut_lineage(urls.select("host", "path").mapInPandas(all_keys, "key string").distinct(), "keys")
    cascades = {}
    for verdict in sorted({v for v, _, _ in rules}):
        listed = spark.createDataFrame([(h + p,) for v, h, p in rules if v == verdict], "key string").distinct()
        cascades[verdict] = build_cascade(listed, universe)

    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        rows = []
        for h, p in zip(hosts, paths):
            fits = ((key, v) for key in rule_keys(h, p, lengths, labels) for v, cascade in cascades.items() if key in cascade)
            rows.append(next(fits, (None, otherwise)))
        return pd.DataFrame(rows, columns=["rule", "verdict"])

    judged = F.pandas_udf(judge, "rule string, verdict string")("host", "path")
    return urls.withColumn("judged", judged).select("page_id", "host", "path", "judged.rule", "judged.verdict")
