"""Toxicity behind disguised spelling: restore the text with a noisy-channel decoder, then score it.

Writers hide words as ``1d10t``, ``i d i o t`` or ``idiooot``.  Every suspicious span is a
lattice: each written sign may stand for several letters, a separator for nothing or for a real
space, and a run of one letter for one or two.  A Viterbi search picks the likeliest letters under a
character language model whose n-gram counts are gathered over all documents.  The restored
words are scored by how strongly their beginnings mark labelled toxic texts, so inflected
forms of a marked stem count too.

Null and empty texts hold no words and get the score of a text without any marked word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.labelled import held_out, training_texts
from lodestar.llm.shingles import values

BUCKETS = 1 << 18  # size of the hashed count tables; bounds what is sent to every task
ORDER = 4
STEMS = (3, 4, 5, 6, 7, 8)

# What a written sign may stand for, beside itself.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "¡": "i",
}
_SIGNS = re.escape("".join(LEET))
_DISGUISED = re.compile(rf"(?:[^\W\d_][{_SIGNS}*]|[{_SIGNS}][^\W\d_])")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_SPACED = re.compile(r"(?<![^\s])[^\W_](?:[ ._*-]{1,2}[^\W_]){2,}(?![^\s.,;:!?])")
_EDGES = ".,;:?\"'()[]{}<>#%&*=/\\~^`-_ "
_TAIL = re.compile(r"([^\w\s])\1*$")
_ALPHABETIC = np.array([chr(i).isalpha() for i in range(0x10000)])
_ALPHABETIC[0xFFFF] = False
_ALPHANUMERIC = np.array([chr(i).isalnum() for i in range(0x10000)])
_SIGN = np.zeros(0x10000, bool)
_SIGN[[ord(c) for c in LEET]] = True
_SPACE_COST = 1.0  # of reading a separator between lone letters as the end of a word
_MIX = np.uint32(2654435761)


def _codes(text: str) -> np.ndarray:
    """Lower-case letters as numbers; everything else is 0, with a 0 at both ends."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.minimum(codes, 0xFFFF)
    return np.where(_ALPHABETIC[codes], codes, 0).astype(np.uint32)


def _bucket(h: np.ndarray, salt: int) -> np.ndarray:
    h = (h ^ np.uint32(salt * 0x9E3779B1 & 0xFFFFFFFF)) * _MIX
    return (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(14)


def ngram_buckets(codes: np.ndarray) -> list[np.ndarray]:
    """Hashed n-grams of orders 1 to ``ORDER`` within one word, its beginning and end included."""
    out, h, inside = [], codes, codes > 0
    for n in range(1, ORDER + 1):
        if n > 1:
            h = h[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
            before = inside[:-1]
            inside = before & (codes[n - 1 :] > 0) if n > 2 else codes[1:] > 0
            out.append(_bucket(h[inside | before], n))
        else:
            out.append(_bucket(h[:-1][inside[:-1] | inside[1:]], n))  # a 0 before a letter stands for the word
    return out


def stem_buckets(codes: np.ndarray) -> np.ndarray:
    """Hashed beginnings of every word, one row per word and stem length; -1 where it is shorter."""
    letters = codes > 0
    starts = np.flatnonzero(letters[1:] & ~letters[:-1]) + 1
    out = np.full((len(starts), len(STEMS)), -1, np.int64)
    padded = np.concatenate([codes, np.zeros(max(STEMS), np.uint32)])
    h = np.zeros(len(starts), np.uint32)
    whole = np.ones(len(starts), bool)
    for k in range(max(STEMS)):
        c = padded[starts + k]
        whole &= c > 0
        h = h * np.uint32(0x01000193) + c
        if k + 1 in STEMS:
            column = STEMS.index(k + 1)
            out[whole, column] = _bucket(h[whole], 16 + k)
    return out


def _looks_disguised(text: str) -> bool:
    """A fast test that misses no span: signs beside letters, tripled letters, or lone letters in a row."""
    codes = np.minimum(np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32), 0xFFFF)
    if len(codes) < 3:
        return False
    letter = _ALPHABETIC[codes]
    sign = _SIGN[codes]
    if (sign[:-1] & letter[1:]).any() or (letter[:-1] & sign[1:] & (codes[1:] != ord("!"))).any():
        return True
    if (letter[2:] & (codes[2:] == codes[1:-1]) & (codes[1:-1] == codes[:-2])).any():
        return True
    # Three lone letters with at most two separators between them.
    gap = np.diff(np.flatnonzero(_ALPHANUMERIC[codes]), prepend=-9, append=len(codes) + 9)
    apart, close = gap > 1, (gap == 2) | (gap == 3)
    return bool((apart[:-3] & close[1:-2] & close[2:-1] & apart[3:]).any())


class Decoder:
    """Viterbi search over the letters a disguised span may stand for."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.total = float(max(counts.sum() / ORDER, 1))
        self.known: dict[tuple[str, str], float] = {}
        self.words: dict[str, str] = {}

    def _count(self, gram: str) -> float:
        h = np.uint32(0)
        with np.errstate(over="ignore"):
            for i, ch in enumerate(gram):
                code = np.uint32(0 if ch == " " else min(ord(ch), 0xFFFF))
                h = code if i == 0 else h * np.uint32(0x01000193) + code
            return float(self.counts[int(_bucket(np.array([h], np.uint32), len(gram))[0])])

    def _cost(self, history: str, letter: str) -> float:
        """Negative log probability of a letter after up to ``ORDER - 1`` letters, with back-off."""
        key = (history, letter)
        if key not in self.known:
            penalty = 0.0
            value = None
            for start in range(len(history)):
                context = history[start:]
                seen = self._count(context + letter)
                if seen > 0:
                    value = penalty - np.log(seen / max(self._count(context), seen))
                    break
                penalty += 0.9
            if value is None:
                value = penalty - np.log((self._count(letter) + 0.1) / (self.total + 1))
            self.known[key] = float(value)
        return self.known[key]

    def decode(self, written: str) -> str:
        """The likeliest letters behind one written span."""
        runs = [(m[1], len(m[0])) for m in re.finditer(r"(.)\1*", written.lower(), re.S)]
        paths: dict[str, tuple[float, str]] = {" ": (0.0, "")}
        for sign, length in runs:
            options: list[tuple[str, float]] = []
            if sign.isalpha():
                options = [(sign, 0.0)] if length == 1 else [(sign, 0.5 if length == 2 else 0.1), (sign * 2, 0.0 if length == 2 else 0.7)]
            elif sign in LEET:
                options = [(x * k, 0.5 * k) for x in LEET[sign] for k in range(1, min(length, 2) + 1)]
            if not sign.isalnum():
                options.append(("", 2.0 if sign in LEET else 0.0))
            if sign == " ":
                options.append((" ", _SPACE_COST))
            if not options:
                options = [("", 4.0)]
            grown: dict[str, tuple[float, str]] = {}
            for history, (cost, text) in paths.items():
                for letters, price in options:
                    h, c = history, cost + price
                    for letter in letters:
                        c += self._cost(h, letter)
                        h = (h + letter)[-(ORDER - 1) :] if letter != " " else " "
                    if h not in grown or c < grown[h][0]:
                        grown[h] = (c, text + letters)
            paths = grown
        return min(paths.values())[1]

    def _word(self, word: str) -> str:
        core = word.strip(_EDGES)
        tail = _TAIL.search(core)
        if tail and (len(tail[0]) > 2 or tail[1] == "!"):
            core = core[: tail.start()].rstrip(_EDGES)
        if not (_DISGUISED.search(core) or _STRETCHED.search(core)):
            return word
        return self.decode(core)

    def restore(self, text: str) -> str:
        """The text with every disguised span replaced by its likeliest letters."""
        if not _looks_disguised(text):
            return text
        if _SPACED.search(text):
            text = _SPACED.sub(lambda m: self.decode(m[0]), text)
        stretched = _STRETCHED.search(text) is not None
        changed = {}
        for word in set(text.split()):
            if stretched or not word.isalpha():
                if word not in self.words:
                    if len(self.words) > 200_000:
                        self.words.clear()
                    self.words[word] = self._word(word)
                if self.words[word] != word:
                    changed[word] = self.words[word]
        return " ".join(changed.get(w, w) for w in text.split()) if changed else text


def _batch_counts(texts: Iterator[str | None], decoder: Decoder) -> Iterator[np.ndarray]:
    """Distinct hashed stems of each text, after restoring it."""
    for text in texts:
        stems = np.unique(stem_buckets(_codes(decoder.restore(text or ""))))
        yield stems[stems >= 0]


def _totals(rows: DataFrame, columns: list[str]) -> dict[str, np.ndarray]:
    """Sum partial counts by bucket over all tasks; the result has ``BUCKETS`` + 1 places at most."""
    table = rows.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    out = {c: np.zeros(BUCKETS + 1) for c in columns}
    for c in columns:
        out[c][table["bucket"].to_numpy()] = table[c].to_numpy()
    return out


def letter_model(docs: DataFrame) -> np.ndarray:
    """Hashed letter n-gram counts over all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in values(batch["text"]):
                if text:
                    np.add.at(total, np.concatenate(ngram_buckets(_codes(text))), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    return _totals(docs.select("text").mapInArrow(counted, "bucket int, n long"), ["n"])["n"][:BUCKETS]


@dataclass(frozen=True)
class ToxicityModel:
    """Letter counts for the decoder, the marked stems' weights and the offset of the score."""

    letters: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, texts: pa.Array, decoder: Decoder) -> np.ndarray:
        weights = np.append(self.weights, 0.0)  # place -1: a stem longer than its word
        evidence = np.zeros(len(texts))
        for i, text in enumerate(values(texts)):
            stems = stem_buckets(_codes(decoder.restore(text or "")))
            evidence[i] = weights[np.unique(stems[weights[stems] > 0])].sum()
        return 1.0 / (1.0 + np.exp(-np.clip(evidence + self.offset, -40, 40)))


def fit_stem_weights(
    row: np.ndarray, stem: np.ndarray, label: np.ndarray, stems: int, ridge: float = 3e-4, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Logistic regression of the label on which stems occur, with weights of at least 0.

    ``row`` and ``stem`` list the occurrences.  Accelerated projected gradient steps.
    """
    n = max(len(label), 1)
    share = (label.sum() + 0.5) / (n + 1.0)
    weights, offset = np.zeros(stems), float(np.log(share / (1 - share)))
    ahead, ahead_offset, momentum = weights, offset, 1.0
    most = np.bincount(row, minlength=1).max() + 1 if len(row) else 1
    rate = 4.0 / min(most, 50)
    for _ in range(steps):
        z = np.bincount(row, ahead[stem], minlength=len(label)) + ahead_offset
        error = 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30))) - label
        slope = np.bincount(stem, error[row], minlength=stems) / n + ridge * ahead
        new = np.maximum(ahead - rate * slope, 0)
        new_offset = ahead_offset - rate * error.sum() / n
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        ahead_offset = new_offset + (momentum - 1) / following * (new_offset - offset)
        weights, offset, momentum = new, new_offset, following
    return weights, float(offset)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, stems: int = 512) -> ToxicityModel:
    """Learn the letter model from all documents and the marked stems from labelled ones.

    ``labels``: doc_id, toxic.  The ``stems`` stems whose occurrence departs most from chance
    towards toxic texts enter a logistic regression; held-out ids are not used.
    """
    letters = letter_model(docs)
    sample = training_texts(docs, labels, "toxic")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, total = Decoder(letters), np.zeros((2, BUCKETS + 1), np.int64)
        for batch in batches:
            stems = _batch_counts(values(batch["text"]), decoder)
            for found, label in zip(stems, batch["label"].to_pylist(), strict=True):
                total[label, found] += 1
                total[label, BUCKETS] += 1
        used = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(total[0, used]), pa.array(total[1, used])], ["bucket", "clean", "toxic"]
        )

    sums = _totals(sample.mapInArrow(counted, "bucket int, clean long, toxic long"), ["clean", "toxic"])
    clean, toxic = sums["clean"], sums["toxic"]
    expected = (clean + toxic) * toxic[BUCKETS] / max(clean[BUCKETS] + toxic[BUCKETS], 1)
    surprise = ((toxic - expected) * np.abs(toxic - expected) / (expected + 1))[:BUCKETS]
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:stems])
    chosen = chosen[surprise[chosen] > 0]
    place = np.full(BUCKETS, -1, np.int64)
    place[chosen] = np.arange(len(chosen))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(letters)
        for batch in batches:
            hits = [place[found] for found in _batch_counts(values(batch["text"]), decoder)]
            column = pa.array([h[h >= 0] for h in hits], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([column, batch["label"]], ["stems", "label"])

    table = sample.mapInArrow(occurrences, "stems array<int>, label int").toArrow()
    hits = table["stems"].to_pylist()
    row = np.repeat(np.arange(len(hits)), [len(h) for h in hits]).astype(np.int64)
    stem = np.array([s for h in hits for s in h], np.int64)
    fitted, offset = fit_stem_weights(row, stem, table["label"].to_numpy().astype(float), len(chosen))
    weights = np.zeros(BUCKETS)
    weights[chosen] = fitted
    return ToxicityModel(letters, weights, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1: toxic)."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model.letters)
        for batch in batches:
            score = model.score(batch["text"], decoder)
            columns = [batch["doc_id"], batch["held_out"], pa.array(score), pa.array((score >= threshold).astype("i4"))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, held_out boolean, score double, predicted int")
