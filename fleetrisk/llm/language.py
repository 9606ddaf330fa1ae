"""Language identification in two steps: the family first, then the language.

Texts are described by the hashed three-byte sequences of their letters.  A
linear support vector machine per family tells it from all others; inside it,
one machine per pair of languages separates the closely related ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrisk.session import ship_package

UNDETERMINED = "und"
DIMS_BITS = 13
SAMPLE_PER_LANGUAGE = 500
#: Texts learned from in all; with very many languages each has fewer than its share above.
SAMPLE = 100_000
#: Texts of other families that the machine of one family learns from.
SAMPLE_OF_REST = 6000
CHUNK = 1 << 20
#: ISO 639-1 codes by language family; any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nl no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "indic": "bn gu hi mr ne pa ur",
}
_LETTER = regex.compile(r"\p{L}")
#: ASCII bytes that are no letters part words.
_WORDS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


REST = -1


class Machines(NamedTuple):
    """Linear machines: ``weights[i]`` is positive for class ``pairs[i][0]`` and
    negative for ``pairs[i][1]``, or for all others where that is ``REST``."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray

    def best(self, x: np.ndarray) -> tuple[str, float]:
        """The class with the most support and its share of it, 0 to 1."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        support = np.zeros(len(self.classes))
        for (a, b), margin in zip(self.pairs, self.weights[:, :-1] @ x + self.weights[:, -1]):
            p = 1 / (1 + np.exp(-np.clip(4 * margin, -30, 30)))
            support[a] += p
            if b != REST:
                support[b] += 1 - p
        top = int(support.argmax())
        return self.classes[top], float(support[top] / (1 if self.pairs[0][1] == REST else len(self.classes) - 1))


def has_letter(text: Column) -> Column:
    """Whether a text has what :func:`identify` counts as a letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def family(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes.split()), lang)


def features(text: str) -> np.ndarray:
    """Unit vector of the damped counts of a whole text's hashed byte trigrams."""
    total = np.zeros(1 << DIMS_BITS)
    for at in range(0, len(text), CHUNK):
        raw = np.frombuffer(b" " + text[at : at + CHUNK].lower().encode().translate(_WORDS) + b" ", np.uint8).astype(np.uint32)
        raw = raw[np.append(True, (raw[1:] != 32) | (raw[:-1] != 32))]
        code = (raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]) * np.uint32(2654435761) >> np.uint32(32 - DIMS_BITS)
        total += np.bincount(code, minlength=1 << DIMS_BITS)
    total = np.log1p(total)
    return total / max(np.linalg.norm(total), 1e-12)


def fit_machine(x: np.ndarray, y: np.ndarray, steps: int = 100, ridge: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss; ``y`` is 1 or -1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    w = np.zeros(x.shape[1], x.dtype)
    ahead, pace = w.copy(), 1.0
    for _ in range(steps):  # accelerated gradient steps; the loss bends by 4 at most
        slack = np.maximum(0, 1 - y * (x @ ahead)) * y * share
        new = ahead - 0.25 * (ridge * ahead - 2 * slack @ x)
        new_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead, w, pace = new + (pace - 1) / new_pace * (new - w), new, new_pace
    return w


def fit_pairs(x: np.ndarray, labels: np.ndarray) -> Machines:
    """A machine for every two classes."""
    classes = sorted(set(labels.tolist()))
    pairs = [(a, b) for a in range(len(classes)) for b in range(a + 1, len(classes))]
    fits = []
    for a, b in pairs:
        own = np.isin(labels, [classes[a], classes[b]])
        fits.append(fit_machine(x[own], np.where(labels[own] == classes[a], 1, -1).astype(x.dtype)))
    return Machines(classes, pairs, np.array(fits).reshape(len(pairs), x.shape[1] + 1))


def fit_each(rows: Callable[[np.ndarray], np.ndarray], labels: np.ndarray) -> Machines:
    """A machine for every class against texts of all others; ``rows`` gives the features at some places."""
    classes = sorted(set(labels.tolist()))
    by_class, fits = np.argsort(labels, kind="stable"), []
    for name in classes if len(classes) > 1 else []:
        own, rest = np.flatnonzero(labels == name), by_class[labels[by_class] != name]
        rest = rest[np.linspace(0, len(rest) - 1, min(len(rest), SAMPLE_OF_REST)).astype(int)]
        y = np.repeat(np.array([1, -1], np.float32), [len(own), len(rest)])
        fits.append(fit_machine(rows(np.concatenate([own, rest])), y))
    return Machines(classes, [(i, REST) for i in range(len(fits))], np.array(fits))


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, Machines]:
    """Machines learned from ``labelled(doc_id, text, lang)``.

    Learns every language that occurs, from about ``per_language`` texts each
    and ``SAMPLE`` in all, chosen by a hash of their id (the documented bound
    of what reaches the driver; at least one text of each is expected); the
    result maps "" to the family machines and each family to its own.  Rows
    without text or label are left out.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.filter("text is not null and lang is not null")
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return {}
    per_language = max(1, min(per_language, SAMPLE // len(counts)))
    chance = labelled.sparkSession.createDataFrame([(lang, min(1.0, per_language / n)) for lang, n in counts], "lang string, chance double")
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) / (1 << 20)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [features(t.as_py()) for t in b.column(1)]
            at = [np.flatnonzero(v).astype(np.int16) for v in x]
            cols = [b.column(0), pa.array(at, pa.list_(pa.int16())), pa.array([v[i].astype("f4") for v, i in zip(x, at)], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(cols, ["lang", "at", "value"])

    chosen = rows.join(F.broadcast(chance), "lang").filter(draw < F.col("chance")).select("lang", "text")
    sample = chosen.mapInArrow(run, "lang string, at array<short>, value array<float>").limit(2 * per_language * len(counts)).toArrow()

    def dense(places: np.ndarray) -> np.ndarray:
        some = sample.take(pa.array(places))
        x = np.zeros((len(places), 1 << DIMS_BITS), np.float32)
        for row, at, value in zip(x, some.column("at"), some.column("value")):
            row[at.values.to_numpy()] = value.values.to_numpy()
        return x

    lang = np.array(sample.column("lang").to_pylist(), object)
    if not len(lang):
        return {}
    families = np.array([family(v) for v in lang], object)
    own = {f: np.flatnonzero(families == f) for f in set(families)}
    return {"": fit_each(dense, families)} | {f: fit_pairs(dense(at), lang[at]) for f, at in own.items()}


def identify(docs: DataFrame, machines: dict[str, Machines], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every whole text.

    ``score`` is the product of the family's and the language's support.
    Texts that are null or have no letter, and all texts when nothing was
    learned, are ``und`` with score 0.  Repeated rows are judged as often as
    they come; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def one(text: str | None) -> tuple[str, float]:
        if not machines or text is None or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        x = features(text)
        group, p = machines[""].best(x)
        lang, q = machines[group].best(x)
        return lang, p * q

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [one(t.as_py()) for t in b.column(1)]
            cols = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([b.column(0), *cols], ["doc_id", "lang_pred", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
