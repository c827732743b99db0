"""Language identification by the nearest of several TF-IDF centroids per language.

A text becomes a unit vector of TF-IDF weighted letter trigrams (UTF-8 bytes, lower case, hashed
to a fixed number of dimensions).  Each language is described by a few centroids, found by
spherical k-means over labelled texts, so that differing kinds of text in one language do not
blur into one average.  A text takes the language of the centroid with the highest cosine and is
*rejected* when it lies farther from that centroid than nearly all texts of the language do from the
centroids of the others.  Texts with few trigrams lie farther from any centroid, which is allowed for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropspark.llm.texts import has_letter, per_text

DIMENSIONS = 4096
HALF_SEEN = 200  # distinct trigrams of a text whose squared cosines come half as far as those of an endless text
UNKNOWN = "und"

# Lower-case ASCII letters and all non-ASCII bytes stand for themselves, the rest for a blank.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte trigrams; runs of blanks do not count."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    codes = codes[codes & 0xFFFF != 0x2020]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS).astype(np.float32)


def reach(counts: np.ndarray) -> np.ndarray:
    """How far the cosines of texts can come by their distinct trigrams (short and repetitive texts
    have few); near 1 for a text with very many."""
    distinct = np.maximum((counts > 0).sum(-1), 1)
    return np.sqrt(distinct / (distinct + HALF_SEEN))


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # unit vectors, one row each
    idf: np.ndarray
    floor: np.ndarray  # lowest accepted cosine with each centroid, as a share of the text's reach

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weights = np.log1p(counts) * self.idf
        return weights / max(float(np.linalg.norm(weights)), 1e-9)

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is too far to accept."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = trigram_counts(text)
        cosines = self.centroids @ self.vector(counts)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.floor[best] * reach(counts))


def cluster(vectors: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """Spherical k-means; starts from the rows farthest from those already taken."""
    centres = [vectors.mean(0)]
    while len(centres) <= min(k, len(vectors)):
        centres.append(vectors[np.argmin(np.max(vectors @ np.array(centres).T, axis=1))])
    centres = np.array(centres[1:])
    for _ in range(passes):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[nearest == i].sum(0) for i in range(len(centres)) if (nearest == i).any()])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def unseen_cosines(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of each vector to its nearest centre, had the vector not been part of any."""
    cosines = vectors @ centres.T
    nearest = np.argmax(cosines, axis=1)
    sums = np.array([vectors[nearest == i].sum(0) for i in range(len(centres))])
    others = sums[nearest] - vectors
    cosines[np.arange(len(vectors)), nearest] = (others * vectors).sum(1) / np.maximum(np.linalg.norm(others, axis=1), 1e-3)
    return cosines.max(1)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 500, clusters: int = 4, outliers: float = 0.01, slack: float = 0.7) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, chosen by a hash of the text.

    Rows without a text, a letter or a language are left out.  A text is rejected
    below ``slack`` times the cosine that all but the share ``outliers`` of the language's texts
    come to, both taken as shares of ``reach``.  Without any labelled row the model
    knows no language and rejects every text.
    """
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = known.groupBy("lang").count()
    sample = known.join(F.broadcast(sizes), "lang").where(F.expr(f"pmod(xxhash64(text), count) < {int(per_language)}"))
    rows = sorted((r.lang, r.text) for r in sample.select("lang", "text").collect() if has_letter(r.text))
    if not rows:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), np.zeros(0))
    names = np.array([r[0] for r in rows])
    counts = np.array([trigram_counts(r[1]) for r in rows])
    idf = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    vectors = np.log1p(counts) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    languages, centroids, floor = [], [], []
    for name in sorted(set(names)):
        own = vectors[names == name]
        centres = cluster(own, clusters)
        shares = unseen_cosines(own, centres) / reach(counts[names == name])
        lowest = float(np.quantile(shares, outliers, method="lower")) * slack
        languages += [str(name)] * len(centres)
        centroids.append(centres)
        floor += [lowest] * len(centres)
    return LanguageModel(languages, np.concatenate(centroids).astype(np.float32), idf, np.array(floor))


def identify(text: Column | str, model: LanguageModel) -> Column:
    """Struct ``lang, score, rejected`` of a text column.

    ``lang`` is a learned language, or ``und`` for a null text and one without letters (both are
    rejected, with score 0); ``score`` is the cosine to the nearest centroid.
    """
    return per_text(lambda: model.classify, "lang string, score double, rejected boolean")(text)
