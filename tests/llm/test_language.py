"""Language identification on invented languages: words drawn from different syllables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fleetlens.llm import language
from fleetlens.llm.language import OUTSIDE, GatedLayer, LanguageModel, learn, train

SYLLABLES = {"aa": "ka lo mi nu pe ta".split(), "bb": "sch ung ter öl nag ich".split(), "cc": "ña ci ez do lla rr".split()}


def text_in(name: str, seed: int, words: int = 40) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES[name], 3)) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    names = [name for name in SYLLABLES for _ in range(40)]
    return train([text_in(name, i) for i, name in enumerate(names)], names, steps=80)


def test_gradients_match_small_changes_of_the_loss():
    model, rng = LanguageModel(["a", "b", "c"], states=3), np.random.default_rng(0)
    for layer in (model.forward, model.backward):
        layer.of_byte, layer.of_state = layer.of_byte.astype(float), layer.of_state.astype(float)
    model.out, model.bias = rng.normal(size=model.out.shape), model.bias.astype(float)
    symbols, target = rng.integers(60, 66, (7, 5)).astype(np.uint8), np.arange(5) % 3
    symbols[5:, 0] = OUTSIDE

    def loss() -> float:
        ahead, behind, inside = model.forward.run(symbols), model.backward.run(symbols[::-1]), symbols != OUTSIDE
        likely = [model.probabilities(np.concatenate([ahead[t + 1][0], behind[7 - t][0]]))[target, np.arange(5)] for t in range(7)]
        return -(np.log(likely) * inside).sum() / inside.sum()

    for value, gradient in zip(model.parameters(), model.gradients(symbols, target)):
        for row in range(len(value)):
            column = 60 + row % 6 if value.shape[1] == 256 else row % value.shape[1]
            kept = value[row, column]
            value[row, column] = kept + 1e-5
            above = loss()
            value[row, column] = kept - 1e-5
            assert gradient[row, column] == pytest.approx((above - loss()) / 2e-5, abs=1e-7)
            value[row, column] = kept


def test_bytes_outside_a_text_leave_the_state_alone():
    layer = GatedLayer(4, np.random.default_rng(1))
    state = np.random.default_rng(2).normal(size=(4, 3)).astype(np.float32)
    assert np.allclose(layer.advance(state, np.full(3, OUTSIDE))[0], state)


def test_unseen_texts_are_identified(model):
    names = [name for name in SYLLABLES for _ in range(30)]
    found = model.identify(pd.Series([text_in(name, 1000 + i, 5 + i % 30) for i, name in enumerate(names)], index=range(5, 95)))
    assert (found["language"].to_numpy() == names).mean() > 0.97 and found["score"].between(0.34, 1).all()


def test_whole_texts_count_wherever_they_are_cut(model, monkeypatch):
    """A text that begins in one language and goes on much longer in another, between short and odd ones."""
    long = text_in("aa", 1, 100) + " " + text_in("cc", 2, 4000)
    texts = pd.Series([None, "", "12 34 !?", long, "x", text_in("bb", 3)])
    found = model.identify(texts)
    assert found["language"].tolist()[:4] == ["und", "und", "und", "cc"] and found["score"].tolist()[:3] == [0, 0, 0]
    monkeypatch.setattr(language, "WINDOWS_AT_ONCE", 3)
    assert np.allclose(model.identify(texts)["score"], found["score"], atol=1e-5)
    monkeypatch.setattr(language, "WINDOW", 5000)
    assert np.allclose(model.identify(texts)["score"], found["score"], atol=0.01)


def test_learning_leaves_out_held_out_and_unlabelled_documents(spark):
    rows = [(i, text_in("aa", i), "aa") for i in range(40)] + [(i, None, "zz") for i in range(40, 50)] + [(i, text_in("bb", i), None) for i in range(50, 60)] + [(60, "12", "yy")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [r["doc_id"] for r in table.where(language.held_out()).collect()]
    others = table.unionByName(table.selectExpr("doc_id", "text", "'held' as lang").where(table["doc_id"].isin(kept)))
    assert learn(others.where("lang != 'aa' or lang is null")).languages == []
    model = learn(others)
    assert model.languages == ["aa"]
    assert model.identify(pd.Series(["abc"])).iloc[0].tolist() == ["aa", 1.0]
    assert learn(table.limit(0)).identify(pd.Series(["abc"])).iloc[0].tolist() == ["und", 0.0]
