"""Language identification by compression.

Each language has a dictionary of raw excerpts of its texts. A text is
compressed with every dictionary, and the one that makes it smallest names the
language. Only words count: a text is reduced to its lower-cased words without
immediate repeats, so capitals, signs and a word said a hundred times don't
decide. If two languages come out nearly equal, the answer isn't certain.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.texts import per_text, text_or_empty

#: The answer for texts without a letter.
UNDETERMINED = "und"
#: Texts drawn of each language on average, characters taken of each, and bytes of a dictionary.
PER_LANGUAGE, EXCERPT, DICTIONARY = 1_000, 400, 100_000
#: Bytes that are compressed at once: a text's own words must not replace the dictionary.
BLOCK, LEVEL = 1024, 9
#: Below this margin over the second language, an answer isn't certain.
MARGIN = 0.02

_LETTERS = regex.compile(r"\p{L}+")


def plain_words(text: str) -> bytes:
    """The text's lower-cased words, each between spaces, without immediate repeats; nothing if it has no letter."""
    words = _LETTERS.findall(text.lower())
    kept = [word for before, word in zip([None, *words], words) if word != before]
    return (" " + " ".join(kept) + " ").encode("utf-8", "replace") if kept else b""


@dataclass
class LanguageModel:
    """A dictionary for each language, the most frequent language first."""

    dictionaries: dict[str, bytes]
    _ready: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.dictionaries

    def __setstate__(self, state):
        self.dictionaries, self._ready = state, []

    def sizes(self, text: str) -> np.ndarray:
        """Compressed size of the text with each language's dictionary."""
        if not self._ready:
            for content in self.dictionaries.values():
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(level=LEVEL)
                self._ready.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
        data, total = plain_words(text), np.zeros(len(self._ready))
        for at in range(0, len(data), BLOCK):
            block = data[at : at + BLOCK]
            total += [len(one.compress(block)) for one in self._ready]
        return total

    def predict(self, text: str) -> tuple[str, float]:
        """(language, margin): by what share the text is smaller than with the second language.

        On equal sizes the more frequent language wins, with a margin of 0. A
        model of a single language is always certain.
        """
        if not self.dictionaries or not _LETTERS.search(text):
            return UNDETERMINED, 0.0
        sizes = self.sizes(text)
        best = int(np.argmin(sizes))
        others = np.delete(sizes, best)
        return list(self.dictionaries)[best], float(1 - sizes[best] / others.min()) if len(others) else 1.0


def fit_languages(docs: DataFrame, learn: Column | None = None, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fill a dictionary for each value of ``lang`` from the rows where ``learn`` holds.

    About ``per_language`` texts of each language are drawn by a hash of the
    text, and an excerpt from anywhere in each goes into the dictionary, until
    it is full. Texts without a letter and rows without a language are left out.
    """
    text = text_or_empty("text")
    known = docs.filter(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
    known = known if learn is None else known.filter(learn)
    counts = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel({})
    shares = docs.sparkSession.createDataFrame([(lang, per_language / n) for lang, n in counts.items()], "lang string, share double")
    order = F.xxhash64(text, "doc_id")
    start = F.pmod(order, F.greatest(F.length(text) - EXCERPT, F.lit(1))) + 1
    drawn = (
        known.join(F.broadcast(shares), "lang")
        .filter(F.pmod(order, F.lit(1_000_000)) < F.col("share") * 1_000_000)
        .select("lang", order.alias("order"), text.substr(start.cast("int"), F.lit(EXCERPT)).alias("excerpt"))
        .collect()
    )
    excerpts: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts, key=lambda lang: (-counts[lang], lang))}
    for row in sorted(drawn, key=lambda r: (r["order"], r["excerpt"])):
        excerpts[row["lang"]].append(plain_words(row["excerpt"]))
    return LanguageModel({lang: b"".join(parts)[:DICTIONARY].ljust(8, b" ") for lang, parts in excerpts.items()})


def with_language(docs: DataFrame, model: LanguageModel, made: str = "language") -> DataFrame:
    """``docs`` with a struct of each whole text's ``lang`` and ``margin`` (0 to 1).

    ``lang`` is null where the margin is below ``MARGIN``; ``best`` always
    names the closest language. Null and empty texts, and those without a
    letter, are undetermined.
    """
    def run(text: str) -> tuple:
        best, margin = model.predict(text)
        return best, margin, best if margin >= MARGIN or best == UNDETERMINED else None

    fields = pa.struct([("best", pa.string()), ("margin", pa.float64()), ("lang", pa.string())])
    return docs.withColumn(made, per_text(run, "best string, margin double, lang string", fields)(text_or_empty("text")))


def quarter_of(column: str) -> Column:
    """crc32 of the id as text, modulo 4: 2 marks the held-out rows."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % 4


def predict_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and certain, one row per row of ``docs`` (doc_id, text, lang).

    The model learns from three quarters of the ids and predicts all texts.
    ``score`` is the margin; ``certain`` tells whether it is wide enough.
    """
    model = fit_languages(docs, quarter_of("doc_id") != 2)
    found = with_language(docs.select("doc_id", "text"), model, "found")
    return found.select(
        "doc_id",
        (quarter_of("doc_id") == 2).alias("held_out"),
        F.col("found.best").alias("lang_pred"),
        F.col("found.margin").alias("score"),
        (F.col("found.margin") >= MARGIN).alias("certain"),
    )
