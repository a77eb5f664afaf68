"""Toxic texts: a support vector machine on a gappy subsequence kernel.

Two words are alike by the sequences of four symbols that they share, in
order but not necessarily side by side; each skipped symbol costs a factor.
So ``iddiot`` or ``i-d-i-o-t`` still resembles ``idiot``. Symbols are the
letters a to z, a few shared by all other letters and one for the start of a
word; punctuation and digits are left out at no cost.

Labels say only that a text holds something toxic, not where. Training
therefore alternates between picking the most suspicious word of each toxic
text and fitting the machine on these words against words of clean texts. The
kernel is approximated by its values against a few hundred landmark words
(Nyström). As the machine is linear in these values, it folds into one weight
per sequence of symbols, with which whole texts are scored in a few passes.

There are two such machines. One knows words that no clean text holds: a
single one of them makes a text toxic. The other also knows words that clean
texts hold now and then, so there the share of such words in the text counts.
"""

from __future__ import annotations

import itertools
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.sample import labelled_sample, logistic, probability
from topicpulse.llm.texts import part_of_five, per_text, text_or_empty

#: Factor for each skipped symbol, and the longest stretch a sequence may span.
DECAY, SPAN = 0.5, 6
START, OTHER, SYMBOLS = 27, 28, 36
LANDMARKS = 300
#: Texts are scored in stretches of this many characters, so memory doesn't grow with them; this much is looked at across borders.
STRETCH, BORDER = 200_000, 100
#: Words picked from a toxic text for the share of suspicious words, how far (in standard errors) a word must stand
#: out to be picked at first, and the largest part of its occurrence that may be in clean texts.
PICKS, STANDS_OUT, MOSTLY_TOXIC = 4, 4.0, 0.25
#: Words added to a text's length, so that one word doesn't decide on a very short text.
LENGTH_FLOOR = 20

#: Where the 2nd to 4th symbol stand after the 1st, and what the skipped ones cost.
STEPS = [(s, DECAY ** (s[2] - 3)) for s in itertools.combinations(range(1, SPAN), 3)]

_CODES = np.full(0x3000, OTHER, np.int32)
for _c in range(0x3000):
    _t = chr(_c)
    _CODES[_c] = ord(_t) - 96 if "a" <= _t <= "z" else START if _t.isspace() else OTHER + _c % (SYMBOLS - OTHER) if _t.isalpha() else 0


def symbols(text: str) -> np.ndarray:
    """One symbol per character; the space between lone letters is dropped (``i d i o t``)."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    codes = _CODES[np.minimum(points, 0x2FFF)]
    codes = np.concatenate([[START], codes[codes > 0], [START]]).astype(np.int32)
    start = codes == START
    codes, start = (a[~(start & np.r_[False, start[:-1]])] for a in (codes, start))
    between = start.copy()
    between[:2] = between[-2:] = False
    between[2:-2] &= start[:-4] & start[4:]
    return codes[~between]


def sequences(codes: np.ndarray):
    """(index of each first symbol's sequence, factor) for each way to skip; 0 where a symbol can't be used."""
    n = len(codes)
    padded = np.concatenate([codes, np.zeros(SPAN, np.int32)])
    for (a, b, c), factor in STEPS:
        parts = padded[:n], padded[a : a + n], padded[b : b + n], padded[c : c + n]
        index = ((parts[0] * SYMBOLS + parts[1]) * SYMBOLS + parts[2]) * SYMBOLS + parts[3]
        # A start of a word counts only as the first symbol.
        usable = (parts[0] > 0) & (parts[1] > 0) & (parts[2] > 0) & (parts[3] > 0)
        yield np.where(usable & (parts[1] != START) & (parts[2] != START) & (parts[3] != START), index, 0), factor


@dataclass
class WordMachine:
    """A weight per sequence of symbols; words with a value above ``-bias`` are suspicious."""

    weights: np.ndarray
    bias: float = 0.0

    def words(self, codes: np.ndarray) -> np.ndarray:
        """The machine's value for each word of the symbols."""
        return _word_values(codes, self)[0]


def _word_values(codes: np.ndarray, *machines: WordMachine) -> list[np.ndarray]:
    """Each machine's values for each word of the symbols."""
    padded = np.concatenate([codes, np.zeros(SPAN, np.int32)])
    n = len(codes)
    totals = [np.zeros(n, np.float32) for _ in machines]
    pairs = padded[:-1] * SYMBOLS + padded[1:]
    for (a, b, c), factor in STEPS:
        first = (pairs[:n] if a == 1 else padded[:n] * SYMBOLS + padded[a : a + n]) * (SYMBOLS * SYMBOLS)
        index = first + (pairs[b : b + n] if c == b + 1 else padded[b : b + n] * SYMBOLS + padded[c : c + n])
        for total, machine in zip(totals, machines):
            total += machine.weights[index] * np.float32(factor)
    starts = np.flatnonzero(codes == START)
    return [np.add.reduceat(total, starts) for total in totals]


@dataclass
class ToxicityModel:
    """``worst`` judges a text by its most suspicious word, ``many`` by the share of suspicious ones."""

    worst: WordMachine
    many: WordMachine
    worst_curve: tuple[float, float] = (1.0, -3.0)
    many_curve: tuple[float, float] = (0.0, -35.0)

    def decision(self, text: str) -> tuple[float, float]:
        """The highest value of any word, and the share of suspicious words in the whole text; 0 without words."""
        best, suspicious, words, at = 0.0, 0, 0, 0
        while at < len(text):
            end = at + STRETCH
            if end < len(text):
                end = max(at + STRETCH // 2, text.rfind(" ", at, end))
                # An insult in lone letters may lie across the border.
                best = max(best, float(self.worst.words(symbols(text[end - BORDER : end + BORDER])).max()))
            worst, many = _word_values(symbols(text[at:end]), self.worst, self.many)
            best = max(best, float(worst.max()))
            suspicious += int((many + self.many.bias > 0).sum())
            words += len(many) - 1  # the last start has no word
            at = end
        return best, suspicious / (words + 1 + LENGTH_FLOOR)

    def score(self, text: str) -> float:
        curves = zip(self.decision(text), (self.worst_curve, self.many_curve))
        return max(float(probability(slope * value + constant)) for value, (slope, constant) in curves)


def _words(codes: np.ndarray) -> list[bytes]:
    """The text's distinct words as bytes of their symbols, each led by its start."""
    return list({b"\x1b" + w for w in codes.astype(np.uint8).tobytes().split(b"\x1b") if len(w) > 2})


def _matrix(words: list[bytes], columns: np.ndarray) -> np.ndarray:
    """The words' kernel features on the given sequences (words x columns)."""
    place = np.full(SYMBOLS**4, -1, np.int32)
    place[columns] = np.arange(len(columns))
    out = np.zeros((len(words), len(columns)), np.float32)
    codes = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    of_word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    for index, factor in sequences(codes):
        at = place[index]
        used = (index > 0) & (at >= 0)
        # A sequence ends where the next word starts.
        np.add.at(out, (of_word[used], at[used]), factor)
    return out


def _likeness(words: list[bytes], marks: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The words' kernel values against the marks' features on the given sequences (words x marks)."""
    place = np.full(SYMBOLS**4, len(columns), np.int32)
    place[columns] = np.arange(len(columns))
    features = np.ascontiguousarray(np.r_[marks.T, np.zeros((1, len(marks)), np.float32)])
    codes = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
    total = np.zeros((len(codes), len(marks)), np.float32)
    for index, factor in sequences(codes):
        total += features[place[index]] * np.float32(factor)
    return np.add.reduceat(total, np.flatnonzero(codes == START))


def _squared_hinge(x: np.ndarray, y: np.ndarray, c: np.ndarray, steps: int = 30) -> np.ndarray:
    """A linear support vector machine (last weight: constant), by Newton steps on the violated rows."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        active = y * (x @ w) < 1
        a, ca = x[active], c[active]
        new = np.linalg.solve((a * ca[:, None]).T @ a + np.eye(len(w)), a.T @ (ca * y[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _first_guess(codes: list[np.ndarray], toxic: np.ndarray) -> WordMachine:
    """Weights for the side-by-side sequences that stand out in toxic texts."""
    seen = np.zeros((2, SYMBOLS**4), np.float32)
    for own, label in zip(codes, toxic.astype(int)):
        seen[label, np.unique(next(sequences(own))[0])] += 1
    n = np.maximum(1, [(toxic == 0).sum(), (toxic == 1).sum()])
    clean, found = seen / n[:, None]
    mean = seen.sum(0) / n.sum()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9) * (1 / n).sum())
    guess = np.where(clean <= 0.1 * found, (found - clean) / spread, 0)
    guess[0] = 0
    return WordMachine(guess.astype(np.float32))


def _counts(bags: list[list[bytes]], toxic: np.ndarray) -> tuple[list[Counter], np.ndarray]:
    """How many clean and how many toxic texts hold each word, and the number of texts of each kind."""
    held = [Counter(), Counter()]
    for bag, label in zip(bags, toxic.astype(int)):
        held[label].update(bag)
    return held, np.maximum(1, [(toxic == 0).sum(), (toxic == 1).sum()])


def _standing_out(bags: list[list[bytes]], toxic: np.ndarray) -> dict[bytes, float]:
    """Words that more toxic texts hold than chance explains, with the distance in standard errors."""
    (clean, found), n = _counts(bags, toxic)
    out = {}
    for word, times in found.items():
        mean = (times + clean[word]) / n.sum()
        distance = (times / n[1] - clean[word] / n[0]) / np.sqrt(max(mean * (1 - mean), 1e-9) * (1 / n).sum())
        if times > 1 and distance > STANDS_OUT:
            out[word] = distance
    return out


def _values(machine: WordMachine, words: list[bytes]) -> np.ndarray:
    return machine.words(np.frombuffer(b"".join(words), np.uint8).astype(np.int32)) if words else np.zeros(0)


def _machine(chosen: list[bytes], clean: list[bytes], before: WordMachine, landmarks: int, cleanness: dict[bytes, float]) -> WordMachine:
    """Fit the words picked from toxic texts against clean words: those hardest for the machine before, and others.

    ``cleanness`` is the part of a word's occurrence that is in clean texts: the weight of a clean word.
    """
    if not chosen:
        return WordMachine(np.zeros(SYMBOLS**4, np.float32))
    weight = np.array([cleanness.get(w, 1.0) for w in clean])
    hard = [clean[i] for i in np.argsort(-_values(before, clean) * weight, kind="stable")[:2_000]]
    others = clean[:: max(1, len(clean) // 3_000)]
    distinct, times = np.unique(np.array(chosen, object), return_counts=True)
    words = [*distinct, *hard, *others]
    y = np.r_[np.ones(len(distinct)), -np.ones(len(hard) + len(others))]
    cost = np.r_[np.sqrt(times) * [1 - cleanness.get(w, 0.0) for w in distinct], [cleanness.get(w, 1.0) for w in hard + others]]
    most = np.argsort(-times, kind="stable")[: landmarks * 2 // 3]
    marks = [*(distinct[i] for i in most), *hard[: landmarks // 3]]
    columns = np.unique(np.concatenate([i for i, _ in sequences(np.frombuffer(b"".join(marks), np.uint8).astype(np.int32))]))
    columns = columns[columns > 0]
    of_marks = _matrix(marks, columns)
    of_marks /= np.maximum(np.linalg.norm(of_marks, axis=1, keepdims=True), 1e-9)
    # Nyström: kernel values against the landmarks, whitened by the landmarks' own kernel.
    size, turn = np.linalg.eigh((of_marks @ of_marks.T).astype(float))
    kept = size > 1e-4
    white = turn[:, kept] / np.sqrt(size[kept])
    machine = _squared_hinge(_likeness(words, of_marks, columns) @ white, y, cost)
    folded = np.zeros(SYMBOLS**4, np.float32)
    folded[columns] = of_marks.T @ (white @ machine[:-1])
    return WordMachine(folded, float(machine[-1]))


def fit(texts: list[str], toxic: np.ndarray, weights: np.ndarray, landmarks: int = LANDMARKS, turns: int = 3) -> ToxicityModel:
    """Train on whole labelled texts. Without both classes the model scores all texts alike.

    Words of one half of the texts are picked with what the other half
    taught, so that a word which merely happens to be in one toxic text isn't
    picked; the curves from values to scores are fitted across the halves too.
    """
    if len(set(toxic.tolist())) < 2:
        share = float(toxic.mean()) if len(toxic) else 0.5
        nothing = WordMachine(np.zeros(SYMBOLS**4, np.float32))
        return ToxicityModel(nothing, nothing, (0.0, float(np.log((share + 0.01) / (1.01 - share)))))
    codes = [symbols(t) for t in texts]
    half = np.zeros(len(texts), int)
    for label in (0, 1):
        half[toxic == label] = np.arange((toxic == label).sum()) % 2
    bags = [_words(own) for own in codes]
    held, n = _counts(bags, toxic)
    clean = sorted(held[0])
    cleanness = {w: float(held[0][w] / n[0] / (held[0][w] / n[0] + times / n[1])) for w, times in held[1].items()}
    guesses = [_first_guess([c for c, h in zip(codes, half) if h != k], toxic[half != k]) for k in (0, 1)]
    outstanding = [_standing_out([b for b, h in zip(bags, half) if h != k], toxic[half != k]) for k in (0, 1)]

    def trained(most_clean: float, picks: int, known: list[dict[bytes, float]], cleanness_of: dict[bytes, float]) -> tuple[WordMachine, list[WordMachine]]:
        """The machine of all texts and those of each half's other half."""
        suspects = [[w for w in bag if cleanness[w] <= most_clean] if t == 1 else [] for bag, t in zip(bags, toxic)]
        machines = guesses
        for _ in range(turns):
            chosen: list[list[bytes]] = [[], []]
            for own, k in zip(suspects, half):
                v = _values(machines[k], own) + machines[k].bias
                picked = {own[i] for i in np.argsort(-v, kind="stable")[:picks] if v[i] > 0}
                picked.update(sorted((w for w in own if w in known[k]), key=lambda w: (-known[k][w], w))[:picks])
                chosen[k] += sorted(picked)
            machines = [_machine(chosen[1 - k], clean, machines[k], landmarks, cleanness_of) for k in (0, 1)]
        return _machine(chosen[0] + chosen[1], clean, machines[0], landmarks, cleanness_of), machines

    worst, worst_halves = trained(0.0, 1, [{}, {}], {})
    many, many_halves = trained(MOSTLY_TOXIC, PICKS, outstanding, cleanness)
    halves = [ToxicityModel(*machines) for machines in zip(worst_halves, many_halves)]
    values = np.array([halves[k].decision(t) for t, k in zip(texts, half)])
    curves = [tuple(map(float, logistic(values[:, [i]], toxic, weights))) for i in (0, 1)]
    return ToxicityModel(worst, many, *curves)


def fit_toxicity(docs: DataFrame, labels: DataFrame, **bounds) -> ToxicityModel:
    """Train on a bounded sample of labelled texts outside the held-out fifth (see ``labelled_sample``)."""
    return fit(*labelled_sample(docs, labels, "toxic", **bounds))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (0 or 1) of each row's whole text.

    Null and empty texts hold no word and get the score of a text without
    suspicious words. Rows are scored each for itself, repeated or not.
    """
    score = per_text(lambda text: (model.score(text),), "score double", pa.struct([("score", pa.float64())]))
    return docs.select(
        "doc_id", (part_of_five("doc_id") == 0).alias("held_out"), score(text_or_empty("text"))["score"].alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
