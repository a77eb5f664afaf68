"""Text quality by compression with two dictionaries.

One zstandard dictionary holds excerpts of good texts, the other excerpts of
bad ones. A text is cut into blocks, and each block is compressed with both:
the closer a dictionary is to the text, the smaller the result. The difference
of the sizes, divided by their sum, tells good from bad; the compressed size
per byte adds what neither dictionary explains, such as a text that repeats
itself. A logistic curve over both, fitted on labelled texts that are in
neither dictionary, gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.sample import labelled_sample, logistic, probability
from topicpulse.llm.texts import part_of_five, per_text, text_or_empty

#: Bytes of a dictionary, of one text's excerpt in it, and of a block.
DICTIONARY, EXCERPT, BLOCK = 100_000, 400, 1024
LEVEL = 3


@dataclass
class QualityModel:
    """Two dictionaries (good, bad) and the curve over their features."""

    dictionaries: tuple[bytes, bytes]
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)
    _ready: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.dictionaries, self.curve

    def __setstate__(self, state):
        self.dictionaries, self.curve = state
        self._ready = []

    def features(self, text: str) -> tuple[float, float]:
        """(difference of the sizes over their sum, mean size per byte); zeros for an empty text."""
        if not self._ready:
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                self._ready.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False))
        data, (good, bad) = text.encode("utf-8", "replace"), self._ready
        sizes = np.zeros(2)
        for at in range(0, len(data), BLOCK):
            block = data[at : at + BLOCK]
            sizes += len(good.compress(block)), len(bad.compress(block))
        total = sizes.sum()
        return ((sizes[1] - sizes[0]) / total, total / 2 / len(data)) if data else (0.0, 0.0)

    def score(self, text: str) -> float:
        return float(probability(np.dot(self.curve, [*self.features(text), 1.0])))


def _dictionary(texts: list[str]) -> bytes:
    """An excerpt of each text, from a place that differs by text, up to the dictionary's size."""
    parts = []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        at = (i * 7919) % max(1, len(data) - EXCERPT)
        parts.append(data[at : at + EXCERPT])
    return b"\n".join(parts)[:DICTIONARY].ljust(8, b" ")


def fit(texts: list[str], good: np.ndarray, weights: np.ndarray) -> QualityModel:
    """Every other text feeds a dictionary, the rest the curve. One class alone gives a constant score."""
    turn = np.arange(len(texts)) % 2 == 0
    model = QualityModel(tuple(_dictionary([t for t, g, k in zip(texts, good, turn) if k and g == label]) for label in (1, 0)))
    rest = [i for i in range(len(texts)) if not turn[i]]
    if len({good[i] for i in rest}) < 2:
        share = float(good.mean()) if len(good) else 0.5
        model.curve = (0.0, 0.0, float(np.log((share + 0.01) / (1.01 - share))))
        return model
    model.curve = tuple(logistic(np.array([model.features(texts[i]) for i in rest]), good[rest], weights[rest]).tolist())
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, **bounds) -> QualityModel:
    """Build both dictionaries and the curve from a bounded sample of labelled texts (see ``labelled_sample``)."""
    return fit(*labelled_sample(docs, labels, "quality", **bounds))


def with_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1) of each whole text; null counts as empty."""
    run = per_text(lambda text: (model.score(text),), "score double", pa.struct([("score", pa.float64())]))
    return docs.withColumn(score, run(text_or_empty("text"))["score"])


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (0 or 1), one row per row of ``docs``."""
    scored = with_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (part_of_five("doc_id") == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
