"""Text quality from labelled lines: a linear-chain conditional random field.

Each line of a text is described by a few yes/no features.  The field scores how well a label
(content or boilerplate) fits a line and how well it follows the label of the line before;
Viterbi decoding finds the best labels of all lines together, so that one odd line inside good
prose does not count against it.  A text is retained when enough of its characters stand in
content lines.

The weights are learned from texts of a known quality, whose lines have no labels of their own.  These
are estimated: lines are first judged one by one, then by the field learned from them, and in every
text the lines most typical of its quality, more than half of it, must agree with that quality.  So a
good text may hold boilerplate lines and a bad one lines of content.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.llm.texts import BLANKS, per_text

SYMBOLS = "#*$%&|<>"
FEATURES = ("always", "symbols", "many_symbols", "shouting", "repeated_line", "short", "sentence_end", "digits", "few_distinct_words", "marks")
N_FEATURES = len(FEATURES)
MIN_WORDS = 50
#: Share of a text of known quality whose lines surely have that quality, when learning.
LEAST_TYPICAL = 0.6

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def line_features(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Features (one row a line) and lengths of the lines that hold a word, and the number of
    those lines that equal an earlier one."""
    seen: set[str] = set()
    rows, lengths, repeated = [], [], 0
    for line in text.split("\n"):
        body = line.strip(BLANKS)
        if not body:
            continue
        again = line in seen
        seen.add(line)
        repeated += again
        n = len(body)
        words = body.split()
        symbols = sum(map(body.count, SYMBOLS))
        upper = body.isupper()
        few = len(words) >= 8 and 3 * len(set(words)) < len(words)
        digits = sum(map(body.count, "0123456789"))
        marks = body.count("!") + body.count("?")
        rows.append((1, symbols > 0, 20 * symbols > n, upper and n > 12, again, len(words) < 3, body[-1] in ".!?", 5 * digits > n, few, 20 * marks > n))
        lengths.append(n)
    return np.array(rows, np.float64).reshape(-1, N_FEATURES), np.array(lengths, np.int64), repeated


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """Words in windows of ``width`` words that occur at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + n] |= twice
    return int(covered.sum())


def measures(text: str, n_dup_lines: int) -> tuple[int, int, int, int, int]:
    """The fields of ``MEASURES``."""
    words = text.encode().split()
    word_chars = len(text) - sum(map(text.count, BLANKS))
    return len(words), word_chars, sum(map(text.count, SYMBOLS)), n_dup_lines, repeated_window_words(words)


@dataclass
class LineModel:
    """Scores of the labels 0 (boilerplate) and 1 (content)."""

    emission: np.ndarray  # (feature, label)
    transition: np.ndarray  # (label before, label)

    def labels(self, features: np.ndarray) -> np.ndarray:
        """Viterbi decoding: the best sequence of labels for consecutive lines."""
        scores = features @ self.emission
        (a, b), (c, d) = self.transition.tolist()
        back = []
        x, y = scores[0].tolist()
        for u, v in scores[1:].tolist():
            back.append((x + a < y + c, x + b < y + d))
            x, y = max(x + a, y + c) + u, max(x + b, y + d) + v
        out = [int(y >= x)]
        for came in reversed(back):
            out.append(int(came[out[-1]]))
        return np.array(out[::-1])

    def margins(self, features: np.ndarray) -> np.ndarray:
        """How much better the best sequence with label 1 at each line is than the best with 0."""
        scores = features @ self.emission
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(scores)):
            ahead[t] += (ahead[t - 1][:, None] + self.transition).max(axis=0)
            behind[-t - 1] = (self.transition + scores[-t] + behind[-t]).max(axis=1)
        best = ahead + behind
        return best[:, 1] - best[:, 0]

    def content_share(self, features: np.ndarray, lengths: np.ndarray) -> float:
        return float(lengths[self.labels(features) == 1].sum() / lengths.sum()) if len(lengths) else 0.0


def line_labels(margin: np.ndarray, lengths: np.ndarray, quality: int, least: float = LEAST_TYPICAL) -> np.ndarray:
    """Labels of the lines of a text by ``margin``, how much better the label 1 fits each than 0.  The lines
    that fit the quality of the text best, ``least`` of its characters, take that quality in any case."""
    labels = (margin > 0).astype(int)
    order = np.argsort(-margin if quality else margin, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    labels[order[before < least * lengths.sum()]] = quality
    return labels


def learn_lines(texts: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 2) -> LineModel:
    """A field from line features, line lengths and the quality (0 or 1) of each text."""
    single = fit_lines([(f, np.full(len(f), q), q) for f, _, q in texts], span=1)
    margins = [f @ (single.emission[:, 1] - single.emission[:, 0]) for f, _, _ in texts]
    for _ in range(rounds):
        labelled = [(f, line_labels(m, n, q), q) for (f, n, q), m in zip(texts, margins)]
        model = fit_lines(labelled)
        margins = [model.margins(f) for f, _, _ in texts]
    return model


def fit_lines(texts: list[tuple[np.ndarray, np.ndarray, int]], steps: int = 300, rate: float = 0.1, shrink: float = 1e-3, span: int = 32) -> LineModel:
    """Maximum likelihood weights by gradient ascent (Adam) with forward-backward expectations.

    ``texts``: features and labels of the lines of each text, and its quality; both qualities weigh the
    same.  Long texts are cut into runs of ``span`` lines.
    """
    runs = [(f[i : i + span], y[i : i + span], q) for f, y, q in texts for i in range(0, len(f), span)]
    x = np.zeros((len(runs), span, N_FEATURES))
    there = np.zeros((len(runs), span))
    label = np.zeros((len(runs), span), int)
    quality = np.array([q for _, _, q in runs])
    for i, (f, y, _) in enumerate(runs):
        x[i, : len(f)] = f
        there[i, : len(f)] = 1
        label[i, : len(f)] = y
    each_quality = np.where(quality == 1, 0.5 / max((quality == 1).sum(), 1), 0.5 / max((quality == 0).sum(), 1))
    truth = np.eye(2)[label]
    pairs = there[:, 1:]
    weights = np.zeros(2 * N_FEATURES + 4)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        emission, transition = weights[: 2 * N_FEATURES].reshape(-1, 2), weights[2 * N_FEATURES :].reshape(2, 2)
        s = x @ emission
        ahead, behind = np.zeros_like(s), np.zeros_like(s)
        ahead[:, 0] = s[:, 0]
        for t in range(1, span):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + transition, axis=1) + s[:, t]
            ahead[:, t] = np.where(there[:, t, None] > 0, new, ahead[:, t - 1])
        for t in range(span - 2, -1, -1):
            new = np.logaddexp.reduce(transition + (s[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(there[:, t + 1, None] > 0, new, behind[:, t + 1])
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        single = np.exp(ahead + behind - total) * there[:, :, None]
        double = np.exp(ahead[:, :-1, :, None] + transition + (s + behind)[:, 1:, None, :] - total[..., None]) * pairs[:, :, None, None]
        off = (truth * there[:, :, None] - single) * each_quality[:, None, None]
        off_pairs = (truth[:, :-1, :, None] * truth[:, 1:, None, :] * pairs[:, :, None, None] - double) * each_quality[:, None, None, None]
        slope = np.concatenate([np.einsum("ntf,ntl->fl", x, off).ravel(), off_pairs.sum((0, 1)).ravel()]) - shrink * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return LineModel(weights[: 2 * N_FEATURES].reshape(-1, 2), weights[2 * N_FEATURES :].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, per_quality: int = 500) -> LineModel | None:
    """Learn from the texts of at most ``per_quality`` documents of each quality (the first by a
    hash of ``doc_id``).  None without documents of both qualities."""
    sample = None
    for quality in (0, 1):
        own = labels.where(F.col("quality") == quality).select("doc_id", "quality").distinct()
        own = own.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_quality)
        sample = own if sample is None else sample.unionAll(own)

    def make():
        return lambda text: tuple(part.ravel().tolist() for part in line_features(text)[:2])

    lines = per_text(make, "features array<double>, lengths array<long>")("text")
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most 2 * per_quality labels
    rows = sorted((r.doc_id, r.quality, r.lines.features, r.lines.lengths) for r in chosen.select("doc_id", "quality", lines.alias("lines")).collect())
    texts = [(np.array(f).reshape(-1, N_FEATURES), np.array(n), int(q)) for _, q, f, n in rows if f]
    return learn_lines(texts) if len({q for _, _, q in texts}) == 2 else None


def judge(text: Column | str, model: LineModel | None, least_content: float = 0.5) -> Column:
    """Struct with the fields of ``MEASURES``, ``content_share`` (of the characters in lines) and
    the verdicts ``failed`` (under ``MIN_WORDS`` words, or over half of them in repeated windows)
    and ``kept`` (not failed, and at least ``least_content`` content).

    A null or empty text has zeros and fails.  Without a model all lines count as content.
    """

    def make() -> Callable[[str], tuple]:
        def one(t: str) -> tuple:
            features, lengths, repeated = line_features(t)
            found = measures(t, repeated)
            share = model.content_share(features, lengths) if model else float(len(lengths) > 0)
            failed = found[0] < MIN_WORDS or 100 * found[4] > 50 * found[0]
            return (*found, share, failed, not failed and share >= least_content)

        return one

    return per_text(make, MEASURES + ", content_share double, failed boolean, kept boolean")(text)
