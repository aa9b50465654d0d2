"""Language identification by rank-order profiles of frequent character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
CODE_POINTS = 0x110000


def letter_table() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(CODE_POINTS)), dtype=bool, count=CODE_POINTS)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """All n-grams of one to three letters in lower case, each as one integer.

    Anything but a letter separates words.  An n-gram may hold the separator
    at a word's start or end, but none reaches over two words.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").astype(np.int64)
    points = np.where(letters[points], points, 0)
    points = np.concatenate([[0], points, [0]])
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    if not points.any():
        return points[:0]
    one, two, three = points[:-2], points[1:-1], points[2:]
    inner = two != 0
    pairs = points[:-1] * CODE_POINTS + points[1:]
    return np.concatenate(
        [
            two[inner] + CODE_POINTS**3,
            pairs + 2 * CODE_POINTS**3,
            ((one * CODE_POINTS + two) * CODE_POINTS + three)[inner] + 3 * CODE_POINTS**3,
        ]
    )


def most_frequent(grams: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties in code order."""
    found, counts = np.unique(grams, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """Ranked n-grams of each learned language."""

    size: int
    languages: dict[str, list[int]]

    def identifier(self):
        """A function from text to (language, score), for use inside a task."""
        letters = letter_table()
        ranked = []
        for name in sorted(self.languages):
            grams = np.array(self.languages[name], dtype=np.int64)
            order = np.argsort(grams)
            ranked.append((name, grams[order], order))

        def identify(text: str | None) -> tuple[str, float]:
            own = most_frequent(ngrams(text or "", letters), self.size)
            if not len(own) or not ranked:
                return UNKNOWN, 0.0
            places = np.arange(len(own))
            distances = []
            for _, grams, ranks in ranked:
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                distances.append(np.where(grams[at] == own, np.minimum(np.abs(ranks[at] - places), self.size), self.size).sum())
            best = int(np.argmin(distances))
            return ranked[best][0], 1.0 - float(distances[best]) / (self.size * len(own))

        return identify


def learn_profiles(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 300, sample_rows: int = 5000
) -> Profiles:
    """Fit one profile for each language from labelled documents.

    Rows without a text or label don't count.  About ``sample_rows``
    documents of each language are used, chosen by the hash of their text:
    the profiles settle after a few hundred.  The driver receives the count
    and ``size`` n-grams of each language.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    rates = [F.when(F.col("lang") == lang, F.lit(sample_rows / n)) for lang, n in rows.groupBy("lang").count().collect()]
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    chosen = rows.where(draw < F.coalesce(*rates, F.lit(0.0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                by_language.setdefault(lang, []).append(ngrams(text.as_py(), letters))
            for lang, grams in by_language.items():
                found, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(counts)], ["lang", "gram", "n"])

    counted = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= size)
    languages: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        languages.setdefault(row["lang"], []).append(row["gram"])
    return Profiles(size, languages)


def identify_language(text: str | Column, profiles: Profiles) -> Column:
    """Column of ``struct<lang_pred, score>`` for a text column.

    A document's most frequent n-grams are compared with each profile: the
    distance adds up how far each n-gram is out of its place, or the
    profile's size where the profile lacks it.  The nearest language wins,
    the first by name on ties.  ``score`` runs from 0 (nothing in common) to
    1 (the same ranking).  Null texts and texts without a letter give
    ``und`` and 0.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identify = profiles.identifier()
        for texts in batches:
            found = [identify(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"]
            )

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "lang_pred string, score double")(text)
