"""Toxicity scores on made-up texts: held-out accuracy, edge rows, the language models."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadscope.llm import toxicity
from tests.llm.helpers import SCHEMA, documents

INSULTS = ["blarg", "snorf", "grubble"]  # invented words that stand for insults


def made_up(seed: int, n: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    plain = [f"word{i}" for i in range(400)]
    texts, marks = [], []
    for i in range(n):
        words = rng.choices(plain, k=rng.randrange(10, 120))
        marks.append(int(i % 5 == 0))
        if marks[-1]:
            for _ in range(max(2, len(words) // 20)):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS).title() + ",")
        texts.append(" ".join(words))
    return texts, marks


@pytest.fixture(scope="module")
def model(spark):
    texts, marks = made_up(1, 400)
    labels = spark.createDataFrame([*enumerate(marks), (0, 1), (None, 1), (3, None), (99999, 1)], "doc_id bigint, toxic int")
    return toxicity.fit(documents(spark, texts), labels)


def test_unseen_texts_are_told_apart(spark, model):
    texts, marks = made_up(2, 300)
    got = {r.doc_id: r for r in toxicity.scores(documents(spark, texts), model).collect()}
    assert set(INSULTS) <= set(model.places)
    assert np.mean([got[i].predicted == m for i, m in enumerate(marks)]) > 0.98
    clean = toxicity.without_toxic(documents(spark, texts), model)
    assert clean.columns == documents(spark, []).columns
    assert {r.doc_id for r in clean.collect()} == {i for i, r in got.items() if not r.predicted}


def test_texts_without_words_score_the_base_rate(spark, model):
    texts = [None, "", " .. !", "word1 " * 100_000]
    got = [r.score for r in toxicity.scores(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert got[:3] == [model.base_rate] * 3 and 0 <= got[3] < toxicity.THRESHOLD
    assert toxicity.scores(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_without_toxic_labels_every_text_is_ordinary(spark):
    labels = spark.createDataFrame([(0, 0), (1, 0)], "doc_id bigint, toxic int")
    docs = documents(spark, ["a b", "c", None])
    got = toxicity.scores(docs, toxicity.fit(docs, labels)).collect()
    assert len(got) == 3 and not any(r.predicted for r in got)
    none = toxicity.fit(docs, labels.where("toxic > 5"))
    assert all(r.score == 0.5 for r in toxicity.scores(docs, none).collect())


def test_pairs_no_class_knows_speak_for_neither():
    ratios = toxicity.log_ratios(np.array([1, 2]), np.array([[0, 50], [50, 0]]), 3)
    assert ratios.of(np.array([0, 1])) > 2 and ratios.of(np.array([0, 2])) < -2
    assert np.allclose(ratios.of(np.array([0, 0])), 0, atol=0.1)


def test_ratios_are_those_of_two_kneser_ney_models():
    rng = np.random.default_rng(6)
    grid = rng.poisson(0.4, (2, 12, 12)) * rng.integers(0, 4, (2, 12, 12))
    pairs = np.flatnonzero(grid.sum(axis=0))
    ratios = toxicity.log_ratios(pairs, grid.reshape(2, -1)[:, pairs], 12)
    discount = lambda counts: min(max((counts == 1).sum() / max((counts == 1).sum() + 2 * (counts == 2).sum(), 1), 0.1), 0.9)
    shared = (grid.sum(axis=0) > 0).sum(axis=0) + 1

    def probability(own: np.ndarray, context: int, word: int) -> float:
        contexts = (own > 0).sum(axis=0)
        d = discount(contexts)
        lower = max(contexts[word] - d, 0) / contexts.sum() + d * (contexts > 0).sum() / contexts.sum() * shared[word] / shared.sum()
        d, total = discount(own), own[context].sum()
        return lower if not total else max(own[context, word] - d, 0) / total + d * (own[context] > 0).sum() / total * lower

    for context in range(12):
        for word in range(12):
            expected = np.log(probability(grid[1], context, word) / probability(grid[0], context, word))
            assert np.isclose(ratios.of(np.array([context, word]))[0], expected)


def test_rare_insults_and_words_with_marks_are_learnt(spark):
    # Invented insults, each in three toxic texts out of 2,000; some are written with combining marks.
    rng = random.Random(8)
    insults = [f"{a}{i}" for i in range(33) for a in ("zorg", "हिन्दी", "e\u0301k")]
    plain = [f"word{i}" for i in range(400)]
    text = lambda *more: " ".join(rng.sample([*rng.choices(plain, k=30), *more], 30 + len(more)))
    toxic = [text(*[insults[(i + k * 7) % len(insults)]] * 2) for k in range(3) for i in range(len(insults))]
    toxic += [text("common", "common") for _ in range(60)]
    texts = toxic + [text() for _ in range(2000 - len(toxic))]
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id bigint, toxic int")
    model = toxicity.fit(documents(spark, texts), labels)
    new = documents(spark, [text(insult, insult) for insult in insults] + [text() for _ in range(100)]).withColumn("toxicity_ratio", F.lit(1))
    clean = toxicity.without_toxic(new, model)
    kept = {r.doc_id for r in clean.collect()}
    assert clean.columns == new.columns
    assert len(kept & set(range(99))) <= 9 and len(kept - set(range(99))) >= 95
