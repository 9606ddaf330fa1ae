"""Grouping the spelling variants of a corpus's words.

Two words are near when one inserted, deleted or replaced character parts
them, which is so when their common prefix and common suffix together cover all
but one character of the longer word.  Words are compared densely, as padded
matrices of code points, one tile of words against another.

An edit leaves the first or the second half of the longer word whole, so only
words that share a half can be near.  They meet under it; a half that very many
words share is cut into tiles, and each pair of tiles is a group of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm import checksums
from fleetrisk.llm.common import blocks, numbered, whole_keys, written
from fleetrisk.session import ship_package

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIN_LENGTH, MIN_COUNT = 6, 5
#: A variant's form occurs at least so many times as often.
RATIO = 5
#: One in so many runs of letters loses a character, chosen by checksum; 0 leaves all as they are.
TYPO_RATE = 199
TILE = 4096
ROWS = 128


def word_counts(docs: DataFrame, typo_rate: int = TYPO_RATE, min_length: int = MIN_LENGTH) -> DataFrame:
    """``(word, n)`` of the lower-cased runs of letters in ``docs(doc_id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, 1):
            found = [LETTERS.findall(x.translate(LOWER)) if x else [] for x in b.column(1).to_pylist()]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            at, distinct = numbered(chain.from_iterable(found), int(sizes.sum()))
            words = list(distinct)
            counts = np.bincount(at, minlength=len(words))
            extra: dict[str, int] = {}
            if typo_rate:
                crc, length = (x[at] for x in checksums.of_distinct([w.encode() for w in words]))
                ids = checksums.of_distinct([f"{i}:".encode() for i in b.column(0).to_pylist()])[0]
                drawn = checksums.joined(np.repeat(ids, sizes), crc, length)
                hit = np.flatnonzero(drawn % np.uint32(typo_rate) == 0)
                counts -= np.bincount(at[hit], minlength=len(words))
                for i, h in zip(at[hit].tolist(), drawn[hit].tolist()):
                    gap = h % len(words[i])
                    word = words[i][:gap] + words[i][gap + 1 :]
                    extra[word] = extra.get(word, 0) + 1
            rows = [(w, n) for w, n in chain(zip(words, counts.tolist()), extra.items()) if n and len(w) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())], ["word", "n"])

    return docs.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of each word from the left and from the right, padded with zeros, and the lengths."""
    wide = np.array(words, np.str_)
    points = wide.view(np.uint32).reshape(len(words), -1)
    points = points.astype(np.min_scalar_type(points.max()))
    length = np.fromiter(map(len, words), np.int64, len(words))
    at = length[:, None] - 1 - np.arange(points.shape[1])
    return points, np.where(at >= 0, np.take_along_axis(points, np.maximum(at, 0), 1), 0).astype(points.dtype), length


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading code points each row of ``a`` shares with each row of ``b``."""
    same, total = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.uint16)
    for i in range(a.shape[1]):
        same &= (a[:, i, None] == b[None, :, i]) & (a[:, i, None] != 0)
        if not same.any():
            break
        total += same
    return total


def near_pairs(key: np.ndarray, case: np.ndarray, words: list[str], longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of words one edit apart, both ways round.

    Rows come sorted by ``key``; only rows of one key and one ``case`` are
    compared.  They share the first half of a longer word of ``longer``
    characters or, where ``case`` is odd, the second; pairs that share both
    halves count under the first."""
    left, right, length = _matrix(words)
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    ends = np.append(starts[1:], len(key))
    group = np.repeat(np.arange(len(starts)), ends - starts)
    found = []
    for at in range(0, len(words), ROWS):
        end = min(at + ROWS, len(words))
        rows, others = slice(at, end), slice(starts[group[at]], ends[group[end - 1]])
        prefix, suffix = _common(left[rows], left[others]), _common(right[rows], right[others])
        mine, its = length[rows, None], length[None, others]
        near = (prefix + suffix >= longer - 1) & (np.maximum(mine, its) == longer) & ((prefix < mine) | (mine != its))
        near &= (case[rows, None] == case[None, others]) & ((prefix < longer // 2) == (case[rows, None] & 1))
        r, c = np.nonzero(near)
        found.append((r + at, c + others.start))
    return tuple(np.concatenate(x) for x in zip(*found))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each asking word of a group: how many answering ones are near, and the most frequent of them."""
    for table in whole_keys(batches):
        longer = table.column("longer").to_numpy()
        cuts = np.flatnonzero(np.diff(longer, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(longer)]):
            t = table.slice(start, end - start)
            words, n = t.column("word").to_pylist(), t.column("n").to_numpy()
            a, b = near_pairs(t.column("key").to_numpy(), t.column("case").to_numpy(), words, int(longer[start]))
            kept = t.column("asks").to_numpy()[a] & t.column("answers").to_numpy()[b]
            a, b = a[kept], b[kept]
            place = np.empty(len(words), np.int64)
            place[np.lexsort((np.array(words), -n))] = np.arange(len(words))
            by = np.lexsort((place[b], a))
            a, b = a[by], b[by]
            first = np.flatnonzero(np.diff(a, prepend=-1))
            cols = [[words[i] for i in a[first]], np.diff(first, append=len(a)), [words[i] for i in b[first]], n[b[first]]]
            kinds = pa.string(), pa.int64(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cols, kinds)], ["word", "n_near", "near", "near_n"])


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """``(word, n_near, near, near_n)`` of each of ``words(word, n)`` that has near
    words: their number and the most frequent one (ties: the smallest in code-point order)."""
    size = F.length("word")
    halves = (
        words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
        .select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("second"))
        .withColumn("half", F.xxhash64("longer", "second", F.expr("if(second = 1, right(word, longer - longer div 2), left(word, longer div 2))")))
    )
    crowded = halves.groupBy("half").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles")).filter("tiles > 1")
    # a word asks the tiles of its half one by one, and answers the words of every tile
    dealt = (
        halves.join(crowded, "half", "left").fillna(1, ["tiles"])
        .withColumn("mine", F.pmod(F.xxhash64("word"), "tiles"))
        .select("*", F.explode(F.expr("sequence(0L, tiles - 1L)")).alias("other"))
        .select("*", F.inline(F.expr("""if(mine = other, array(struct(mine as i, mine as j, true as asks, true as answers)),
            array(struct(mine as i, other as j, true as asks, false as answers), struct(other as i, mine as j, false as asks, true as answers)))""")))
    )
    groups = dealt.select(
        F.expr("shiftleft(least(longer, 32767L), 48) | (xxhash64(half, i, j) & 281474976710655L)").alias("key"),
        F.expr("(i << 32) + (j << 1) + second").alias("case"), "longer", "word", "n", "asks", "answers",
    )
    found = groups.repartition("key").sortWithinPartitions("key", "longer").mapInArrow(_compare, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.n")).alias("near_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms(word, form)`` ends.  Every round doubles the steps taken."""
    found = written(forms.select("word", F.col("form").alias("root")))
    while True:
        on = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = written(found.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        found = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return found


def variants(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", typo_rate: int = TYPO_RATE,
    min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO, tile: int = TILE,
) -> DataFrame:
    """The frequent words of all texts, each with the word it is probably a variant of.

    Words are runs of Latin letters, lower-cased in A-Z, of ``min_length``
    characters and ``min_count`` occurrences or more.  Returns ``(word, form, root,
    n, n_near, form_n)``: ``form`` is the most frequent near word (ties: the
    smallest in code-point order) if it occurs at least ``ratio`` times as often
    as the word, else null, and ``root`` is where following the forms ends.
    ``typo_rate`` drops a character from one in so many runs, which measures
    how well dropped characters are found again; 0 turns it off.

    Null and empty texts have no words, repeated rows count as often as they
    come, and an empty table gives an empty result.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("doc_id"), F.col(text_col).alias("text"))
    words = written(word_counts(texts, typo_rate, min_length).filter(F.col("n") >= min_count))
    found = words.join(near_words(words, tile), "word", "left")
    often = F.col("near_n") >= ratio * F.col("n")
    formed = written(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("near")).alias("form"), F.when(often, F.col("near_n")).alias("form_n"))
    )
    ends = roots(formed.filter("form is not null"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
