"""Toxicity scores from two Kneser-Ney language models with a shared backoff."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.storage import table, written

MOST_TEXTS = 20_000  # labelled texts to learn from; the models and the words they know grow with them
SURE = 3.0  # standard errors
THRESHOLD = 0.3
RIDGE = 1e-3
BIN = 1 / 256  # width of the ratio bins that the calibration is fitted on

WORD = regex.compile(r"[\w\p{M}]+")


def word_ids(text: str | None, places: dict[str, int]) -> np.ndarray:
    """Place of each word, 0 for words outside the vocabulary; one 0 leads as the first word's context."""
    words = WORD.findall((text or "").lower())
    return np.array([0, *map(places.get, words, repeat(0))] if words else [], np.int64)


def vocabulary(labelled: DataFrame) -> dict[str, int]:
    """The words whose share of texts differs surely between toxic and ordinary texts, numbered from 1.

    A word counts if it is in three texts or more and the difference is at
    least ``SURE`` standard errors: an insult that only three toxic texts use
    does where one text in five is toxic.  With all words in the models, the
    countless ones that differ by chance outweigh the few that tell.
    """
    sizes = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).first()
    toxic, ordinary = sizes.toxic or 0, sizes.texts - (sizes.toxic or 0)
    if not toxic or not ordinary:
        return {}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0), batch.column(1)):
                words = list(set(WORD.findall((text.as_py() or "").lower())))
                yield pa.record_batch([pa.array([toxic.as_py()] * len(words), pa.int32()), pa.array(words, pa.string())], names=["toxic", "word"])

    words = labelled.select("toxic", "text").mapInArrow(found, "toxic int, word string").groupBy("word")
    words = words.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).where("texts > 2")
    overall = (F.col("texts") + 1) / (sizes.texts + 2)
    error = F.sqrt(overall * (1 - overall) * (1 / toxic + 1 / ordinary))
    sure = F.abs(F.col("toxic") / toxic - (F.col("texts") - F.col("toxic")) / ordinary) / error
    told = words.where(sure >= SURE).select("word").toArrow()["word"].to_pylist()
    return {word: i + 1 for i, word in enumerate(sorted(told))}


def pair_counts(labelled: DataFrame, places: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of neighbouring words, as context x size + word, and how often it occurs: [toxic, pair]."""
    size = len(places) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.empty(0, np.int64)]
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = word_ids(text.as_py(), places)
                keys.append((toxic * size + ids[:-1]) * size + ids[1:])
            key, n = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.record_batch([pa.array(key), pa.array(n)], names=["pair", "n"])

    sums = labelled.select("toxic", "text").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    rows = sums.toArrow()
    toxic, pair = np.divmod(rows["pair"].to_numpy(), size * size)
    pairs, at = np.unique(pair, return_inverse=True)
    counts = np.zeros((2, len(pairs)))
    counts[toxic, at] = rows["n"].to_numpy()
    return pairs, counts


@dataclass
class PairRatios:
    """log P(word | context, toxic) - log P(word | context, ordinary), for any pair of words."""

    pairs: np.ndarray
    known: np.ndarray  # of the pairs that a text has
    context: np.ndarray  # what the context and the word add up to in all others
    word: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        context, word = ids[:-1], ids[1:]
        pair = context * len(self.word) + word
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.known[at], self.context[context] + self.word[word])


def log_ratios(pairs: np.ndarray, counts: np.ndarray, size: int) -> PairRatios:
    """Compare the two classes' models.

    Each class has an interpolated Kneser-Ney model of word pairs: discounted
    counts, then the number of contexts a word has in the class, then its
    number of contexts in both classes together.  The last step is shared, so
    an expression that neither class knows speaks for neither.
    """
    context, word = np.divmod(pairs, size)

    def discounted(own: np.ndarray) -> tuple[np.ndarray, float]:
        once, twice = (own == 1).sum(), (own == 2).sum()
        discount = np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9)
        return np.maximum(own - discount, 0), discount

    shared = np.bincount(word, minlength=size) + 1.0
    shared /= shared.sum()
    known, left, lower = [], [], []
    for own in counts:
        contexts = np.bincount(word, own > 0, size)
        kept, discount = discounted(contexts)
        rest = discount * (contexts > 0).sum() / contexts.sum() if contexts.sum() else 1.0
        lower.append(kept / max(contexts.sum(), 1) + rest * shared)
        kept, discount = discounted(own)
        total, followers = np.bincount(context, own, size), np.bincount(context, own > 0, size)
        left.append(np.where(total > 0, discount * followers / np.maximum(total, 1), 1))
        known.append(np.log(kept / np.maximum(total, 1)[context] + left[-1][context] * lower[-1][word]))
    differ = lambda of_class: of_class[1] - of_class[0]
    last = np.iinfo(np.int64).max  # no pair is as large, so every search ends at a pair
    return PairRatios(np.append(pairs, last), np.append(differ(known), 0), differ(np.log(left)), differ(np.log(lower)))


@dataclass
class ToxicityModel:
    """What scoring needs: its size depends on the words that tell the classes apart."""

    places: dict[str, int]
    ratios: PairRatios
    slope: float
    offset: float
    base_rate: float

    def score(self, ratio: Column) -> Column:
        """Probability of the toxic label; the base rate for a text without words."""
        return F.coalesce(1 / (1 + F.exp(-(ratio * self.slope + self.offset))), F.lit(self.base_rate))


def with_ratios(docs: DataFrame, places: dict[str, int], ratios: PairRatios, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and toxicity_ratio: the log-likelihood ratio of every whole text per word.

    The ratio is null for a text without words.
    """
    model = docs.sparkSession.sparkContext.broadcast((places, ratios))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, ratios = model.value
        for batch in batches:
            found = []
            for text in batch.column(batch.num_columns - 1):
                ids = word_ids(text.as_py(), places)
                found.append(float(ratios.of(ids).mean()) if len(ids) else None)
            columns = [*batch.columns[:-1], pa.array(found, pa.float64())]
            yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "toxicity_ratio"])

    kept = docs.select(*keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "toxicity_ratio double"])
    return docs.select(*keep, F.col(text_col).alias("_scored_text")).mapInArrow(run, schema)


def _calibrated(scored: DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve from ratios to labels, fitted on counts per narrow bin."""
    bins = scored.where("toxicity_ratio is not null").groupBy(F.round(F.col("toxicity_ratio") / BIN).alias("bin"))
    rows = bins.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).toPandas().astype(float)
    x = np.column_stack([rows["bin"] * BIN, np.ones(len(rows))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (rows["toxic"] - rows["texts"] * p).to_numpy() - RIDGE * weights
        bend = (x * (rows["texts"] * p * (1 - p)).to_numpy()[:, None]).T @ x + RIDGE * np.eye(2)
        weights = weights + np.linalg.solve(bend, slope)
    return float(weights[0]), float(weights[1])


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_texts: int = MOST_TEXTS
) -> ToxicityModel:
    """Train on the documents of ``docs`` that ``labels`` marks as toxic (1) or not (0).

    Of more than ``most_texts`` labelled documents, about that many are taken,
    by a hash of their text; this bounds the models, which every task loads.

    Labels may repeat; a document that any of them marks as toxic is toxic.
    Null ids and null labels are left out.  With one kind of label only, every
    text scores the share of toxic labels.
    """
    marks = labels.where("toxic is not null").groupBy(F.col(id_col).alias("_id")).agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Labels grow with the documents, so they are never sent to every task, however few they are now.
    share = min(1.0, most_texts / max(marks.count(), 1))
    taken = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000
    labelled = written(texts.where(taken).hint("merge").join(marks, "_id").select("toxic", "text"), "toxicity-labelled")
    places = vocabulary(labelled)
    ratios = log_ratios(*pair_counts(labelled, places), len(places) + 1)
    sizes = labelled.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts")).first()
    base_rate = ((sizes.toxic or 0) + 0.5) / (sizes.texts + 1)
    if places:
        slope, offset = _calibrated(with_ratios(labelled, places, ratios, ["toxic"]))
    else:
        slope, offset = 0.0, float(np.log(base_rate / (1 - base_rate)))
    return ToxicityModel(places, ratios, slope, offset, base_rate)


def scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, score (0 to 1) and predicted (1 from ``THRESHOLD`` on)."""
    score = model.score(F.col("toxicity_ratio")).alias("score")
    scored = with_ratios(docs, model.places, model.ratios, [id_col], text_col).select(id_col, score)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` less the documents predicted to be toxic, all columns kept."""
    own = [f"c{i}" for i in range(len(docs.columns))]  # names that no added column has
    scored = with_ratios(docs.toDF(*own), model.places, model.ratios, own, own[docs.columns.index(text_col)])
    clean = scored.where(model.score(F.col("toxicity_ratio")) < THRESHOLD)
    return clean.select(*[F.col(c).alias(name) for c, name in zip(own, docs.columns)])


def is_held_out(id_col: Column) -> Column:
    """A quarter of all documents, told by their id alone."""
    return F.pmod(F.crc32(id_col.cast("string")), F.lit(4)) == 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by a model that has seen no held-out label."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = is_held_out(F.col("doc_id"))
    scored = scores(docs, fit(docs.where(~held_out), labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
