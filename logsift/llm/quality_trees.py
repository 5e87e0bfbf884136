"""Document quality scores from gradient-boosted trees over simple statistics of the text.

Statistics are cut into at most 64 bins at their quantiles.  Each tree is grown level by level from histograms of
gradients per leaf, statistic and bin.  A finished model is a handful of arrays, so whole columns of documents walk down a tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most about this many labelled documents are used for fitting; more are thinned by a hash of their id.
FIT_ROWS = 20_000
STATISTICS = ["log_chars", "log_words", "upper", "lower", "digit", "space", "newline", "other_bytes", "stops",
              "marks", "symbols", "pipes", "exclaims", "word_length", "distinct_words", "distinct_lines",
              "line_length", "mark_words", "upper_words", "worst_symbols", "worst_upper", "longest_line"]

_BYTES = np.arange(256)
_KINDS = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57), _BYTES == 32,
    _BYTES == 10, _BYTES >= 128, np.isin(_BYTES, list(b".,;:?")), np.isin(_BYTES, list(b"'\"()-!")),
    np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")), _BYTES == 124, _BYTES == 33]).T.astype(np.float64)


def statistics(texts: pd.Series) -> np.ndarray:
    """One row of ``STATISTICS`` per text; null counts as empty."""
    out = np.zeros((len(texts), len(STATISTICS)), np.float32)
    for i, text in enumerate(texts):
        data = (text or "").encode()
        if not data:
            continue
        kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _KINDS
        words, lines = data.split(), data.split(b"\n")
        n = max(1, len(words))
        pieces = [data[a:a + 400] for a in range(0, len(data), 400)]
        worst_symbols = max(sum(p.count(c) for c in (b"#", b"$", b"%", b"&", b"*", b"|", b"!")) for p in pieces)
        worst_upper = max(len(p.translate(None, _NOT_UPPER)) for p in pieces)
        out[i] = [np.log1p(len(data)), np.log1p(len(words)), *(kinds / len(data)), (len(data) - kinds[3]) / n,
                  len(set(words)) / n, len(set(lines)) / len(lines), n / len(lines),
                  sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n, sum(w.isupper() for w in words) / n,
                  worst_symbols, worst_upper, np.log1p(max(map(len, lines)))]
    return out


_NOT_UPPER = bytes(b for b in range(256) if not 65 <= b <= 90)


@dataclass
class Trees:
    """Complete binary trees, flattened: node ``i`` of a tree has children ``2 i + 1`` and ``2 i + 2``."""
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The chance of class 1 for each row of statistics."""
        depth = (self.feature.shape[1] + 1).bit_length() - 1
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, penalty: float = 1.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss.  Without rows, or with one class only, all scores are that class's smoothed share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner, n_stats = (1 << depth) - 1, rows.shape[1]
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                  np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for j in range(n_stats)]
    binned = np.stack([np.searchsorted(c, rows[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    spread = binned + np.arange(n_stats) * bins
    total = np.full(len(rows), model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            width, first = 1 << level, (1 << level) - 1
            place = ((node - first)[:, None] * (n_stats * bins) + spread).ravel()
            left = [np.bincount(place, np.repeat(x, n_stats), width * n_stats * bins).reshape(width, n_stats, bins).cumsum(2)
                    for x in (slope, bend)]
            (g, h), (sum_g, sum_h) = left, [x[:, :, -1:] for x in left]
            gain = g**2 / (h + penalty) + (sum_g - g)**2 / (sum_h - h + penalty) - sum_g**2 / (sum_h + penalty)
            gain[(h < 1) | (sum_h - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, at in enumerate(best):
                j, cut = divmod(int(at), bins)
                if gain[k, j, cut] > 1e-6 and cut < len(cuts[j]):
                    model.feature[t, first + k], model.threshold[t, first + k] = j, cuts[j][cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + penalty)
        total += model.value[t, leaf]
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from fitting: every fifth, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Trees:
    """A model of ``labels.quality`` fitted on labelled documents that are not held out.

    Where more than ``fit_rows`` are labelled, a hash of the id picks about so many; their statistics, some hundred
    bytes a document, go to the driver.  Null labels and null ids take no part.
    """
    marked = labels.filter(F.col("quality").isNotNull() & ~held_out()).select("doc_id", F.col("quality").alias("wanted"))
    share = fit_rows / max(1, marked.count())
    if share < 1:
        marked = marked.filter(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < int(share * 1_000_000))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"wanted": rows.wanted, "doc_id": rows.doc_id, "stats": list(statistics(rows.text))})

    rows = (docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id")
            .mapInPandas(measured, "wanted int, doc_id long, stats array<float>").toPandas().sort_values("doc_id"))
    stats = np.stack(rows.stats) if len(rows) else np.zeros((0, len(STATISTICS)), np.float32)
    return fit_trees(stats.astype(np.float32), rows.wanted.to_numpy(np.float64))


def score_quality(docs: DataFrame, model: Trees, column: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that a document is of good quality, judged by its whole text alone."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(statistics(texts)))

    return docs.withColumn(column, score("text"))
