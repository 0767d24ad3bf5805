"""Log-probabilities of texts under a log-bilinear model trained with noise-contrastive estimation.

Thousands of frequent words are *units* with vectors of their own; all other
words share a unit with those of the same ending.  The vectors of the preceding
units, each weighted by its distance, add up to a prediction.  Its products with
output vectors give the probability of the next unit in two levels: first the
unit's class (the very most frequent words are classes of their own, the other
units belong to the class of their ending), normalised over all classes, then
the unit, normalised over its class.  Within a unit of many words, a word's
share follows its count in the training texts, with one unit of mass kept for
words never seen.

All training texts take part with every word: each task runs stochastic
gradient steps over its own texts, and the parameters of all tasks are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import as_strided
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from candlewick.llm.tables import stored, whole_text

#: Written for the end of a text; no word holds white space.
END = "\n"

#: Tasks hand over their parameters in so many parts, which are averaged apart.
PARTS = 128


@dataclass(frozen=True)
class Shape:
    """Sizes of the model.

    ``vectors`` most frequent words are units of their own and ``endings`` units
    share the rest; the ``frequent`` first words are classes of their own.  The
    ``context`` preceding units predict the next through vectors of ``width``
    numbers.  ``known`` most frequent words travel with the model; counts of
    rarer ones are joined.  Gradient steps take ``batch`` words at a time; the
    texts are dealt over ``passes``, between which tasks share what they learned.
    """

    vectors: int = 8192
    frequent: int = 64
    endings: int = 64
    context: int = 8
    width: int = 16
    known: int = 50_000
    passes: int = 2
    batch: int = 256
    noise: int = 64
    rate: float = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Frequent words by rank with their counts, each unit's class and mass, the corpus totals and the trained parameters."""

    shape: Shape
    ranks: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray
    classes: np.ndarray
    mass: np.ndarray
    tokens: int
    distinct: int
    parameters: np.ndarray

    @property
    def own(self) -> int:
        """Number of words that are units of their own; the units of endings follow them."""
        return len(self.mass) - self.shape.endings

    def arrays(self, flat: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and distance weights, as views of the flat parameters.

        The vectors are those of the units as context, of the units as next
        ones, and of the classes; the last number of the latter two is a bias.
        """
        s, p = self.shape, self.parameters if flat is None else flat
        cut = s.context * s.width
        return p[cut:].reshape(-1, s.width + 1), p[:cut].reshape(s.context, s.width)


def ending_of(word: bytes, shape: Shape) -> int:
    """Number of a word's ending, its last two bytes."""
    return zlib.crc32(word[-2:]) % shape.endings


def words_of(text: str) -> list[bytes]:
    """Words of a whole text, A-Z in lower case, and the end."""
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END.encode()]


def count_words(documents: DataFrame) -> DataFrame:
    """``(word, c)`` over all texts, the end of each text included."""
    lower = F.translate(whole_text(), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.array_append(F.array_remove(F.split(lower, r"[\x20\x09-\x0D]+"), ""), F.lit(END))
    return documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c"))


class _Learner:
    """Noise-contrastive gradient steps (AdaGrad) from a shared start."""

    def __init__(self, model: LanguageModel, seed: int) -> None:
        self.model, self.flat = model, model.parameters.copy()
        self.vectors, self.distance = model.arrays(self.flat)  # views, changed in place
        self.squares, self.distance_squares = (np.full_like(x, 1e-6) for x in (self.vectors, self.distance))
        noise = model.mass / model.mass.sum()
        self.shares = np.cumsum(noise)
        of_classes = np.bincount(model.classes, noise)
        self.shift = np.log(model.shape.noise * np.concatenate([noise, noise, of_classes])).astype(np.float32)
        self.random = np.random.default_rng(seed)

    def learn(self, row: np.ndarray, end: bool = False) -> np.ndarray:
        """Take steps over texts in a row, each after ``context`` times -1; returns what is left for the next row.

        The first ``context`` places of a row only serve as context.
        """
        s = self.model.shape
        at = np.flatnonzero(row[s.context:] >= 0) + s.context
        whole = len(at) if end else len(at) - len(at) % s.batch
        for i in range(0, whole, s.batch):
            places = at[i:min(i + s.batch, whole)]
            first = places[0] - s.context
            self.step(row[first:places[-1] + 1], places - first)
        return row[at[whole] - s.context:] if whole < len(at) else row[:0]

    def step(self, row: np.ndarray, at: np.ndarray) -> None:
        """Tell the true units at the places ``at`` of ``row``, and their classes, from noise that the whole batch shares."""
        s, units = self.model.shape, len(self.model.mass)
        drawn = np.minimum(np.searchsorted(self.shares, self.random.random(s.noise), "right"), units - 1)
        true_at, drawn_at = (np.concatenate([units + x, 2 * units + self.model.classes[x]]) for x in (row[at], drawn))
        near = np.ascontiguousarray(self.vectors.take(row, 0, mode="wrap")[:, :-1].T) * (row >= 0)  # before a text stands nothing
        before = _windows(near, s.context)[:, :-1]  # farthest first
        h = np.ones((len(at), s.width + 1), np.float32)  # the last number takes the bias
        h[:, :-1] = np.einsum("wpk,kw->wp", before, self.distance[::-1]).take(at - s.context, 1).T
        outputs, others = self.vectors.take(true_at, 0), self.vectors.take(drawn_at, 0)
        outputs[:, -1] -= self.shift[true_at]
        others[:, -1] -= self.shift[drawn_at]
        outputs = outputs.reshape(2, len(at), -1)
        true = _sigmoid(np.einsum("cpw,pw->cp", outputs, h)) - 1
        false = _sigmoid(h @ others.T)
        g_total = np.zeros((s.width, len(row) + s.context), np.float32)
        g_total[:, at] = (np.einsum("cp,cpw->pw", true, outputs) + false @ others)[:, :-1].T
        g_distance = np.einsum("wpk,wp->kw", before, g_total[:, s.context:len(row)])[::-1] / len(at)
        g_near = np.zeros((len(row), s.width + 1), np.float32)
        g_near[:, :-1] = (np.einsum("wpk,kw->wp", _windows(g_total, s.context)[:, 1:], self.distance) * (row >= 0)).T
        gradients = np.concatenate([g_near, (true[:, :, None] * h).reshape(-1, s.width + 1), false.T @ h])
        changed, gradient = _sum_by_row(np.concatenate([np.maximum(row, 0), true_at, drawn_at]), gradients)
        gradient /= len(at)
        squares = self.squares.take(changed, 0) + gradient**2
        self.squares[changed] = squares
        self.vectors[changed] -= s.rate * gradient / np.sqrt(squares)
        self.distance_squares += g_distance**2
        self.distance -= s.rate * g_distance / np.sqrt(self.distance_squares)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    half = x * np.float32(0.5)
    np.tanh(half, out=half)
    half *= np.float32(0.5)
    half += np.float32(0.5)
    return half


def _windows(x: np.ndarray, size: int) -> np.ndarray:
    """Every ``size`` neighbouring numbers in each row of ``x``, as a view."""
    return as_strided(x, (len(x), x.shape[1] - size + 1, size), (*x.strides, x.strides[1]))


def _sum_by_row(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``at`` and the sum of the ``rows`` of each."""
    order, width = at.argsort(), rows.shape[1]
    ordered = at[order]
    first = np.ones(len(at), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    cells = np.empty_like(at)
    cells[order] = (first.cumsum() - 1) * width
    total = np.bincount((cells[:, None] + np.arange(width)).ravel(), rows.ravel())
    return ordered[first], total.astype(np.float32).reshape(-1, width)


def _gradient_pass(encoded: DataFrame, model: LanguageModel) -> np.ndarray:
    """Parameters averaged over all tasks after each has learned from its share of the ``encoded`` texts."""
    s = model.shape

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner, seen, waiting, held = None, 0, [], 0
        before = np.full(s.context, -1, np.int32)
        for batch in batches:
            for doc, units in zip(batch["doc_id"], batch["units"]):
                if learner is None:
                    learner = _Learner(model, zlib.crc32(str(doc).encode()))
                units = np.frombuffer(units, np.int32)
                waiting += [before, units]
                seen, held = seen + len(units), held + len(units)
                if held >= s.batch:
                    waiting, held = [learner.learn(np.concatenate(waiting, dtype=np.int64))], held % s.batch
        if held:
            learner.learn(np.concatenate(waiting, dtype=np.int64), end=True)
        if seen:
            parts = np.array_split(learner.flat, PARTS)
            yield pd.DataFrame({"part": range(PARTS), "seen": float(seen), "flat": parts})

    def average(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        mean = np.average(np.stack(rows["flat"].tolist()), axis=0, weights=rows["seen"])
        return pd.DataFrame({"part": [key[0]], "flat": [mean.astype(np.float32)]})

    learned = encoded.select("doc_id", "units").mapInPandas(learn, "part int, seen double, flat array<float>")
    means = learned.groupBy("part").applyInPandas(average, "part int, flat array<float>").collect()  # one set of parameters
    if not means:
        return model.parameters
    return np.concatenate([np.array(r["flat"], np.float32) for r in sorted(means, key=lambda r: r["part"])])


def _most_frequent(counts: DataFrame, number: int) -> list[Row]:
    """The ``number`` most frequent words, ties in order of the word.

    How many words each order of magnitude holds tells which can be among them,
    so tasks don't each send their own best ``number`` to the driver.
    """
    level = F.floor(F.log2(F.col("c").cast("double")) * 8)
    found, lowest = 0, 0
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # a few hundred rows
        found, lowest = found + r["count"], r["level"]
        if found >= number:
            break
    return counts.filter(level >= lowest).orderBy(F.desc("c"), "word").limit(number).collect()


def untrained_model(documents: DataFrame, shape: Shape = Shape()) -> tuple[LanguageModel, DataFrame]:
    """A model of the words of ``documents`` before any gradient step, and the table of all word counts."""
    counts = stored(count_words(documents), "word-counts")
    top = _most_frequent(counts, shape.known)
    ranks = {r["word"].encode("utf-8", "surrogatepass"): i for i, r in enumerate(top)}
    known = np.array([r["c"] for r in top], np.int64)
    endings = np.array([ending_of(w, shape) for w in ranks], np.int64)
    own, alone = min(shape.vectors, len(top)), min(shape.frequent, len(top))
    ending = F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % shape.endings
    others = np.ones(shape.endings)  # a word never seen weighs 1 within its unit
    for r in counts.groupBy(ending.cast("int").alias("ending")).agg(F.sum(F.col("c") + 1).alias("mass")).collect():
        others[r["ending"]] += r["mass"]
    others -= np.bincount(endings[:own], known[:own] + 1, shape.endings)
    mass = np.concatenate([known[:own], others])
    totals = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v")).first()
    # The last entry stands at rank -1, for words without a rank; theirs is filled in later.
    units = np.array([*range(own), *(own + endings[own:]), 0], np.int64)
    classes = np.concatenate([np.arange(alone), alone + endings[alone:own], alone + np.arange(shape.endings)])
    start = np.random.default_rng(7).normal(0, 0.1, (2 * own + 2 * shape.endings + alone + shape.endings, shape.width + 1))
    shares = mass / mass.sum()
    start[len(mass):, -1] = np.log(np.concatenate([shares, np.bincount(classes, shares)]))
    distance = np.repeat(1 / np.arange(1, shape.context + 1), shape.width)
    flat = np.concatenate([distance, start.ravel()]).astype(np.float32)
    return LanguageModel(shape, ranks, known, units, classes, mass, totals["n"] or 0, totals["v"], flat), counts


def units_of_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Every whole text as its ``units`` (32-bit numbers), with what its words add to the scores whatever the vectors are.

    ``logs`` and ``within`` add up the words that travel with the model; the
    others are listed in ``rare``.  Null texts count as empty, which hold only
    their end.  Rows that share a ``doc_id`` stay apart by ``row``.
    """
    within = np.log10(model.mass)
    known = np.log10(np.append(model.counts, 0) + 1.0)  # the last entry, for rank -1, adds nothing

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, doc, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                words = words_of(text)
                ranks = np.fromiter(map(model.ranks.get, words, repeat(-1)), np.int64, len(words))
                unranked = [words[i] for i in np.flatnonzero(ranks < 0).tolist()]
                units = model.units[ranks]
                units[ranks < 0] = [model.own + ending_of(w, model.shape) for w in unranked]
                logs, shared = known[ranks], units >= model.own  # the shared ones divide their unit's mass
                rare = [w.decode("utf-8", "surrogatepass") for w in unranked]
                rows.append((row, doc, units.astype(np.int32).tobytes(), len(words), logs.sum(), (logs - within[units])[shared].sum(), rare))
            yield pd.DataFrame(rows, columns=["row", "doc_id", "units", "n_tokens", "logs", "within", "rare"])

    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text().alias("text"))
    schema = f"row long, doc_id {dict(documents.dtypes)['doc_id']}, units binary, n_tokens long, logs double, within double, rare array<string>"
    return stored(texts.mapInPandas(encode, schema), "encoded-texts")


def train_language_model(
    documents: DataFrame, shape: Shape = Shape(), start: tuple[LanguageModel, DataFrame] | None = None
) -> tuple[LanguageModel, DataFrame]:
    """Learn from all whole texts of ``documents``; returns the model and the table of all word counts.

    Counts and gradient steps cover every word.  With an untrained model and its
    counts as ``start``, ``documents`` are texts that it has encoded.
    """
    model, counts = start or untrained_model(documents, shape)
    encoded = documents if start else units_of_texts(documents, model)
    for number in range(model.shape.passes):
        share = encoded.filter(F.pmod(F.xxhash64("doc_id"), F.lit(model.shape.passes)) == number)
        model = replace(model, parameters=_gradient_pass(share, model))
    return model, counts


class _Scorer:
    """Natural log-probabilities of units in two levels: the class among all classes, the unit within its class."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, units = model, len(model.mass)
        self.vectors, self.distance = model.arrays()
        self.of_classes = np.ascontiguousarray(self.vectors[2 * units:].T)
        members = np.split(np.argsort(model.classes, kind="stable"), np.cumsum(np.bincount(model.classes))[:-1])
        self.within = [np.ascontiguousarray(self.vectors[units + m].T) for m in members]
        self.place = np.empty(units, np.int64)
        for m in members:
            self.place[m] = np.arange(len(m))

    def score(self, row: np.ndarray) -> np.ndarray:
        """Log-probability of each unit of ``row`` after those before it.

        As in training, ``context`` times -1 stands before a text, and the first ``context`` places only serve as context.
        """
        s = self.model.shape
        near = self.vectors.take(row, 0, mode="wrap")[:, :-1].T * (row >= 0)
        at = np.flatnonzero(row[s.context:] >= 0)
        h = np.ones((len(at), s.width + 1), np.float32)  # the last number takes the bias
        for d, values in enumerate(near):
            h[:, d] = np.convolve(values, self.distance[:, d])[s.context - 1:-1].take(at)
        target = row[s.context:][at]
        classes, place = self.model.classes[target], self.place[target]
        found = _log_shares(h, self.of_classes, classes)
        order = np.argsort(classes, kind="stable")
        ends = np.cumsum(np.bincount(classes, minlength=len(self.within)))
        for weights, start, end in zip(self.within, [0, *ends], ends):
            if end > start and weights.shape[1] > 1:
                chosen = order[start:end]
                found[chosen] += _log_shares(h.take(chosen, 0), weights, place[chosen])
        return found


def _log_shares(h: np.ndarray, weights: np.ndarray, true: np.ndarray) -> np.ndarray:
    """Log of the softmax of ``h @ weights`` at one column of each row."""
    large = np.abs(h).max(initial=0) * np.abs(weights).sum(axis=0).max() > 80
    found, ones = np.empty(len(h)), np.ones(weights.shape[1], np.float32)
    for i in range(0, len(h), 512):  # a batch of scores stays in the processor's cache
        scores = h[i:i + 512] @ weights
        if large:  # keep the exponentials finite
            scores -= scores.max(axis=1, keepdims=True)
        chosen = scores[np.arange(len(scores)), true[i:i + 512]]
        found[i:i + 512] = chosen - np.log(np.exp(scores, out=scores) @ ones)
    return found


def score_texts(documents: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """``(doc_id, n_tokens, n_known, base_score, score)`` of every whole text; scores are log10 probabilities.

    ``documents`` are texts, or texts that the model has encoded.  ``base_score``
    takes each word by its smoothed count alone, ``score`` is the model's.  Words
    that don't travel with the model are looked up in ``counts`` by a join.  Rows
    that share a ``doc_id`` are scored one by one.
    """
    encoded = documents if "units" in documents.columns else units_of_texts(documents, model)
    context, log_base = model.shape.context, float(np.log10(model.tokens + model.distinct + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer, before = _Scorer(model), np.full(context, -1, np.int32)
        for batch in batches:
            texts = [np.frombuffer(units, np.int32) for units in batch["units"]]
            row = np.concatenate([x for text in texts for x in (before, text)] or [before])
            parts = [scorer.score(row[i - context:i + 16384]) for i in range(context, len(row), 16384)]
            if texts:
                starts = np.cumsum([0, *map(len, texts[:-1])])
                total = np.add.reduceat(np.concatenate(parts), starts) / np.log(10)
                yield pd.DataFrame({**batch.drop(columns="units"), "model": total + batch["within"]})

    kept = encoded.select("row", "doc_id", "n_tokens", F.size("rare").alias("n_rare"), "logs", "within", "units")
    schema = ", ".join(f"{name} {kind}" for name, kind in kept.drop("units").dtypes) + ", model double"
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word")
    found = rare.groupBy("row").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log10(F.col("c") + 1)).alias("logs_rare"))
    more = F.coalesce("logs_rare", F.lit(0.0))
    return kept.mapInPandas(score, schema).join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") + F.coalesce("n", F.lit(0))).alias("n_known"),
        (F.col("logs") + more - F.col("n_tokens") * log_base).alias("base_score"),
        (F.col("model") + more).alias("score"),
    )
