"""Language identification by logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.support import in_steps

#: N-grams of one to this many characters are features.
ORDERS = 4
SLOT_BITS = 16
STEP = 1 << 17
#: Features are shares of a text's n-grams, and so small; this brings them near 1.
SCALE = 100.0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


class Grams:
    """The n-grams of some texts as slots of a fixed-size table.

    Texts are lower-cased, and what stands between letters counts as one space.
    """

    def __init__(self, texts: list[str | None]) -> None:
        parts = [(x or "").lower() for x in texts]
        codes = np.frombuffer("\n".join(["", *parts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        bounds = np.cumsum([1, *(len(x) + 1 for x in parts)])
        keep = letter | np.r_[letter[1:], False]
        keep[bounds - 1] = True  # each text starts with a space
        before = np.r_[0, np.cumsum(keep)]
        self.codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
        self.starts = before[bounds[:-1] - 1]
        self.sizes = before[bounds[1:] - 1] - self.starts
        inside = np.r_[0, np.cumsum(letter)]
        self.has_letter = inside[bounds[1:] - 1] > inside[bounds[:-1]]

    def slots(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Steps of n-grams: the number of the text and the slot. None crosses texts."""
        ends = self.starts + self.sizes
        for at in range(0, int(ends[-1]) if len(ends) else 0, STEP):
            to = min(at + STEP, int(ends[-1]))
            codes = self.codes[at : to + ORDERS]
            own = np.searchsorted(self.starts, np.arange(at, to), "right") - 1
            room = ends[own] - np.arange(at, to)
            hashes = np.zeros(to - at, np.uint64)
            for order in range(1, ORDERS + 1):
                fits = room >= order
                own, room, hashes = own[fits], room[fits], hashes[fits]
                place = np.flatnonzero(fits) if order == 1 else place[fits]
                hashes = (hashes + codes[place + order - 1] + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
                hashes ^= hashes >> np.uint64(32)
                yield own, ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def totals(self) -> np.ndarray:
        return np.maximum(sum(np.maximum(self.sizes - order, 0) for order in range(ORDERS)), 1)


def _document_counts(docs: DataFrame) -> np.ndarray:
    """In how many of the documents each slot occurs."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            steps = [range(len(texts))[step] for step in in_steps(texts)]
            for part in (step[at : at + 128] for step in steps for at in range(0, len(step), 128)):
                grams = Grams(texts[part.start : part.stop])
                seen = np.zeros((len(grams.starts), 1 << SLOT_BITS), bool)
                for own, slot in grams.slots():
                    seen[own, slot] = True
                total += np.add.reduce(seen, axis=0, dtype=np.int32)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "count": total[used]})

    counts = docs.select("text").mapInPandas(of_batches, "slot int, count long").groupBy("slot").agg(F.sum("count").alias("count"))
    out = np.zeros(1 << SLOT_BITS, np.int64)
    table = counts.toPandas()
    out[table["slot"].to_numpy(np.int64)] = table["count"]
    return out


def _sample(docs: DataFrame, languages: list[tuple[str, int]], size: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``size`` documents, as many of each language: language, slots and their shares."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, text in zip(batch["lang"], batch["text"]):
                grams = Grams([text])
                found = [slot for _, slot in grams.slots()]
                if grams.has_letter[0]:
                    slots, counts = np.unique(np.concatenate(found), return_counts=True)
                    shares = (counts / grams.totals()[0]).astype("<f4")
                    rows.append((lang, slots.astype("<i4").tobytes(), shares.tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "slots", "shares"])

    drawn = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    shares = F.create_map(*(F.lit(x) for lang, count in languages for x in (lang, size / count / len(languages))))
    rows = (
        docs.where(drawn < shares[F.col("lang")])
        .select("doc_id", "lang", "text")
        .dropDuplicates(["doc_id"])
        .select("lang", "text")
        .mapInPandas(of_batches, "lang string, slots binary, shares binary")
        .toPandas()
    )
    rows = rows.sort_values(["slots", "lang"])  # the same order in every run
    return [
        (lang, np.frombuffer(slots, "<i4"), np.frombuffer(shares, "<f4").astype(float))
        for lang, slots, shares in rows.itertuples(index=False)
    ]


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return out / out.sum(axis=-1, keepdims=True)


def follow_the_leader(
    rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, rate: float, l1: float, l2: float, passes: int
) -> np.ndarray:
    """Weights of a multinomial logistic regression, by FTRL-proximal.

    Each weight follows its own learning rate. The elastic-net penalty keeps
    weights at exactly zero whose gradients don't add up to more than ``l1``.
    """
    lead = np.zeros((1 << SLOT_BITS, classes))
    squares = np.zeros_like(lead)

    def weights(lead: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return np.where(np.abs(lead) > l1, (np.sign(lead) * l1 - lead) / ((1 + np.sqrt(squares)) / rate + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for at in order.permutation(len(rows)).tolist():
            label, slots, values = rows[at]
            z, n = lead[slots], squares[slots]
            now = weights(z, n)
            error = _softmax(values @ now)
            error[label] -= 1
            gradient = values[:, None] * error
            more = n + gradient**2
            lead[slots] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / rate * now
            squares[slots] = more
    return weights(lead, squares)


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the true labels are most likely."""
    tries = np.geomspace(0.05, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tries]
    return float(tries[int(np.argmin(loss))])


class LanguageModel:
    """Languages, and a weight of each slot for each of them."""

    def __init__(self, languages: list[str], weights: np.ndarray) -> None:
        self.languages = languages
        self.weights = weights.astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 without letters."""
        names: list[str] = []
        chances: list[float] = []
        for step in in_steps(texts):
            more = self._predict(texts[step])
            names += more[0]
            chances += more[1]
        return names, chances

    def _predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        grams = Grams(texts)
        scores = np.zeros((len(texts), len(self.languages)))
        for own, slot in grams.slots():
            if len(own):
                cuts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                scores[own[cuts]] += np.add.reduceat(self.weights[slot], cuts, axis=0)
        chance = _softmax(scores / grams.totals()[:, None]) if self.languages else np.zeros((len(texts), 1))
        names = np.array([*self.languages, UNKNOWN], object)
        best = np.where(grams.has_letter & bool(self.languages), chance.argmax(axis=1), len(self.languages))
        return names[best].tolist(), np.where(best < len(self.languages), chance.max(axis=1), 0.0).tolist()


def train_language_model(
    docs: DataFrame, sample: int = 2000, rate: float = 0.5, l1: float = 0.01, l2: float = 0.01, passes: int = 4
) -> LanguageModel:
    """Learn the languages that ``lang`` names from ``text``.

    N-grams are weighted by how few of all documents have them. The weights
    are fitted to about ``sample`` documents, as many of each language, of
    which a fifth is kept aside to calibrate the probabilities.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    names = sorted((r["lang"], r["count"]) for r in docs.groupBy("lang").count().collect())
    if not names:
        return LanguageModel([], np.zeros((1 << SLOT_BITS, 0)))
    rarity = SCALE * np.log((1 + sum(n for _, n in names)) / (1 + _document_counts(docs)) + 1)
    number = {name: i for i, (name, _) in enumerate(names)}
    rows = [(number[lang], slots, shares * rarity[slots]) for lang, slots, shares in _sample(docs, names, sample)]
    aside, rest = rows[::5], [x for i, x in enumerate(rows) if i % 5]
    weights = follow_the_leader(rest, len(names), rate, l1, l2, passes)
    if aside:
        scores = np.stack([values @ weights[slots] for _, slots, values in aside])
        weights = weights / _temperature(scores, np.array([label for label, _, _ in aside]))
    return LanguageModel([name for name, _ in names], weights * rarity[:, None])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the likeliest language of the text and its probability.

    Only the text is looked at, and all of it. Null texts and those without a
    letter give ``und`` and 0, as does a model that had nothing to learn from.
    Other columns and repeated rows stay; columns of these two names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    own = docs.drop("lang_pred", "score")
    # Else a later filter on these columns would read every text a second time.
    found = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(F.col("text"))
    return own.withColumn("_language", found).select(
        *(F.col(f"`{x}`") for x in own.columns), F.col("_language.lang_pred"), F.col("_language.score")
    )
