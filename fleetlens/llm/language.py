"""Language identification with a bidirectional gated recurrent network over bytes.

One recurrent layer reads a text's UTF-8 bytes forwards, another backwards.  At
every position a softmax over both states gives the probability of each
language; their mean over all positions is the document's.  The network is
trained in numpy by backpropagation through time, on a bounded sample of short
pieces of labelled documents, and every document is then labelled whole.

A long text is cut into windows that advance together.  Each direction starts a
few bytes before its window, so a position sees its surroundings wherever the
text is cut.  States are held with one column per window.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import corpus_table

UNKNOWN = "und"
STATES = 6
WINDOW = 160
WARM_UP = 16
WINDOWS_AT_ONCE = 2048
PER_LANGUAGE = 400
PIECE_CHARS = 400
SHARES = 64
#: A byte that UTF-8 never uses: it stands for what lies outside a text and leaves the state as it is.
OUTSIDE = 255


def squash(x: np.ndarray) -> np.ndarray:
    """A rational function close to tanh that reaches -1 and 1 at -3 and 3, and takes a third of its time."""
    x = np.clip(x, -3, 3)
    square = x * x
    top = square + 27
    top *= x
    square *= 9
    square += 27
    top /= square
    return top


def squash_slope(x: np.ndarray) -> np.ndarray:
    square = np.clip(x, -3, 3) ** 2
    return ((9 - square) / (9 + 3 * square)) ** 2


class GatedLayer:
    """A gated recurrent layer: what each byte adds to the gates, and how the last state does.

    The rows of both matrices belong to the update gate, the reset gate and the
    proposed state, in that order.
    """

    def __init__(self, states: int, rng: np.random.Generator):
        self.states = states
        self.of_byte = rng.normal(0, 0.3, (3 * states, 256)).astype(np.float32)
        self.of_byte[:states, OUTSIDE] = 30
        self.of_state = rng.normal(0, 0.5 / np.sqrt(states), (3 * states, states)).astype(np.float32)

    def advance(self, state: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what led to it: sums and values of the gates, sum and value of the proposal, recurrent part."""
        n = self.states
        given, carried = self.of_byte.take(symbols, axis=1), self.of_state @ state
        sums = (given[:2 * n] + carried[:2 * n]) * 0.5
        gates = squash(sums) * 0.5 + 0.5
        proposal = given[2 * n:] + gates[n:] * carried[2 * n:]
        proposed = squash(proposal)
        return proposed + gates[:n] * (state - proposed), sums, gates, proposal, proposed, carried[2 * n:]

    def run(self, symbols: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """All steps over ``symbols``, which has a row per position and a column per window."""
        steps = [(np.zeros((self.states, symbols.shape[1]), dtype=np.float32),)]
        for row in symbols:
            steps.append(self.advance(steps[-1][0], row))
        return steps

    def gradients(self, symbols: np.ndarray, steps: list[tuple[np.ndarray, ...]], wanted: list[np.ndarray]) -> list[np.ndarray]:
        """Gradients of both matrices, from those of the loss by the state at each position, back through time."""
        n, later = self.states, 0.0
        by_state, by_sums = np.zeros_like(self.of_state), np.empty((3 * n, *symbols.shape), dtype=self.of_byte.dtype)
        for t in range(len(symbols) - 1, -1, -1):
            before, (_, sums, gates, proposal, proposed, carried) = steps[t][0], steps[t + 1]
            change, slope = wanted[t] + later, squash_slope(sums) * 0.25
            inner = change * (1 - gates[:n]) * squash_slope(proposal)
            by_sums[:, t] = np.concatenate([change * (before - proposed) * slope[:n], inner * carried * slope[n:], inner])
            recurrent = np.concatenate([by_sums[:2 * n, t], inner * gates[n:]])
            by_state += recurrent @ before.T
            later = change * gates[:n] + self.of_state.T @ recurrent
        by_byte = np.stack([np.bincount(symbols.ravel(), row.ravel(), 256) for row in by_sums])
        by_byte[:, OUTSIDE] = 0
        return [by_byte, by_state]


class LanguageModel:
    """Both layers and the softmax over their states; ``languages`` names its classes."""

    def __init__(self, languages: list[str], states: int = STATES, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = GatedLayer(states, rng), GatedLayer(states, rng)
        self.out = rng.normal(0, 0.1, (len(languages), 2 * states)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), dtype=np.float32)

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Probability of each language, from the forward and backward states at one position."""
        scores = self.out @ states + self.bias
        scores = np.exp(scores - scores.max(axis=0))
        return scores / scores.sum(axis=0)

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The mean over all positions of each text, as a row per text; texts must not be empty."""
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        count = -(-sizes // WINDOW)
        text = np.repeat(np.arange(len(texts)), count)
        start = (ends - sizes)[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
        total = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(text), WINDOWS_AT_ONCE):
            own = slice(first, first + WINDOWS_AT_ONCE)
            np.add.at(total, text[own], self._window_sums(data, start[own], (ends - sizes)[text[own]], ends[text[own]]).T)
        return total / sizes[:, None]

    def _window_sums(self, data: np.ndarray, start: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Summed probabilities of the positions of each window that lie inside its text."""
        place = start + np.arange(-WARM_UP, WINDOW + WARM_UP)[:, None]
        inside = (place >= first) & (place < end)
        symbols = np.where(inside, data.take(place, mode="clip"), OUTSIDE)
        state = np.zeros((self.forward.states, len(start)), dtype=np.float32)
        ahead = np.empty((WINDOW, *state.shape), dtype=np.float32)
        for t, row in enumerate(symbols[:WARM_UP + WINDOW]):
            state = self.forward.advance(state, row)[0]
            if t >= WARM_UP:
                ahead[t - WARM_UP] = state
        state, total = np.zeros_like(state), np.zeros((len(self.languages), len(start)), dtype=np.float32)
        for t in range(WINDOW + WARM_UP - 1, -1, -1):
            state = self.backward.advance(state, symbols[WARM_UP + t])[0]
            if t < WINDOW:
                total += self.probabilities(np.concatenate([ahead[t], state])) * inside[WARM_UP + t]
        return total

    def gradients(self, symbols: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, in the order of :meth:`parameters`."""
        ahead, behind = self.forward.run(symbols), self.backward.run(symbols[::-1])
        n, inside = self.forward.states, symbols != OUTSIDE
        target = np.eye(len(self.languages), dtype=np.float32)[:, language]
        by_out, by_bias = np.zeros_like(self.out), np.zeros_like(self.bias)
        wanted = []
        for t in range(len(symbols)):
            states = np.concatenate([ahead[t + 1][0], behind[len(symbols) - t][0]])
            error = (self.probabilities(states) - target) * (inside[t] / max(1, inside.sum()))
            by_out += error @ states.T
            by_bias += error.sum(axis=1, keepdims=True)
            wanted.append(self.out.T @ error)
        return [*self.forward.gradients(symbols, ahead, [w[:n] for w in wanted]),
                *self.backward.gradients(symbols[::-1], behind, [w[n:] for w in wanted[::-1]]), by_out, by_bias]

    def parameters(self) -> list[np.ndarray]:
        return [self.forward.of_byte, self.forward.of_state, self.backward.of_byte, self.backward.of_state, self.out, self.bias]

    def identify(self, texts: pd.Series) -> pd.DataFrame:
        """Language and probability of each whole text; ``und`` and 0 for NULL, for texts without a letter and without a trained language."""
        found = pd.DataFrame({"language": UNKNOWN, "score": 0.0}, index=texts.index)
        known = texts.map(lambda text: text is not None and bool(self.languages) and any(map(str.isalpha, text)))
        if known.any():
            likely = self.document_probabilities([text.encode() for text in texts[known]])
            found.loc[known, "language"] = np.array(self.languages, dtype=object)[likely.argmax(axis=1)]
            found.loc[known, "score"] = likely.max(axis=1).clip(0, 1)
        return found


def train(pieces: list[str], languages: list[str], steps: int = 300, length: int = 64, batch: int = 256, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Fits a model to pieces of text, by Adam over random windows of them; every language is drawn equally often."""
    model = LanguageModel(sorted(set(languages)))
    data = [np.frombuffer(piece.encode(), dtype=np.uint8) for piece in pieces]
    of_language = [np.flatnonzero(np.array(languages) == name) for name in model.languages]
    rng = np.random.default_rng(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parameters()]
    for step in range(1, steps + 1 if len(model.languages) > 1 else 1):
        symbols, language = np.full((length, batch), OUTSIDE, dtype=np.uint8), np.arange(batch) % len(of_language)
        for column, name in enumerate(language):
            piece = data[rng.choice(of_language[name])]
            start = rng.integers(0, max(1, len(piece) - length + 1))
            symbols[:len(piece[start:start + length]), column] = piece[start:start + length]
        for value, gradient, (mean, square) in zip(model.parameters(), model.gradients(symbols, language), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            size = rate * min(1.0, 2 - 2 * step / steps)
            value -= size * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def held_out(id_column: str = "doc_id") -> Column:
    """The quarter of all documents whose languages are never learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def learn(docs: DataFrame, per_language: int = PER_LANGUAGE, piece_chars: int = PIECE_CHARS) -> LanguageModel:
    """Trains on one piece of at most ``piece_chars`` characters from up to ``per_language`` documents of each language.

    Documents and the places of their pieces are chosen by a hash of the id.
    Held-out documents, NULL languages and pieces without a letter take no part.
    The choice is made among shares of the input first, so that no task sorts
    the candidates of all files.
    """
    place = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.greatest(F.lit(1), F.length("text") - piece_chars + 1)).cast("int") + 1
    pieces = (docs.where(~F.coalesce(held_out(), F.lit(False)) & F.col("lang").isNotNull())
              .select("doc_id", "lang", F.substring("text", place, F.lit(piece_chars)).alias("piece")).where(F.col("piece").rlike(r"\p{L}")))
    pieces = pieces.withColumn("share", F.spark_partition_id() % SHARES)
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id", "piece")
        pieces = pieces.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    sample = pieces.orderBy("lang", "rank").toPandas()
    return train(sample["piece"].tolist(), sample["lang"].tolist())


def identified(text: Column | str, model: LanguageModel) -> Column:
    """Struct of language and score of the whole text."""
    @F.pandas_udf("language string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return model.identify(texts)

    return identify(text)


def run_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a mark on those held out from training."""
    docs = corpus_table(spark, root, "documents", "doc_id", "text", "lang")
    found = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), identified("text", learn(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
