"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) of lowercased words padded with a space on each side.
A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreduel.errors import DataError
from scoreduel.llm.documents import TEXT, utf8_bytes

UNDETERMINED = "und"
PROFILE_SIZE = 800
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 500
MIN_SCORE = 0.1

_BLANK = ord(" ")
_CHARACTER_BITS = 21
_SHIFTS = (2 * _CHARACTER_BITS, _CHARACTER_BITS, 0)
_CHARACTERS_PER_BATCH = 1 << 16
_LABELLED_BYTES_PER_BATCH = 1 << 21

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(
    labelled: DataFrame, label_column: str = "lang", size: int = PROFILE_SIZE
) -> Profiles:
    """Return the ``size`` most frequent n-grams per language in the labelled texts, breaking ties by code point.

    Rows with no label or no words are ignored, and duplicate rows count each time. Raises ``DataError`` if the result
    exceeds ``MAX_LANGUAGES`` full profiles, which bounds the data collected to the driver and sent to the tasks.
    """
    texts = labelled.select(
        F.col(label_column).cast("string").alias("lang"), utf8_bytes().alias(TEXT)
    )
    partial_counts = texts.dropna().mapInArrow(
        _count_by_language, "lang string, ngram bigint, count bigint"
    )
    counts = partial_counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "ngram")
    )
    ranked = counts.select("lang", rank.alias("rank"), "ngram").filter(
        F.col("rank") <= size
    )
    entries = ranked.orderBy("lang", "rank").limit(MAX_LANGUAGES * size + 1).collect()
    if len(entries) > MAX_LANGUAGES * size:
        raise DataError(f"{label_column} names more than {MAX_LANGUAGES} languages")
    profiles = defaultdict(list)
    for language, _, ngram in entries:
        profiles[language].append(_unpack_ngram(ngram))
    return dict(profiles)


def identify_language(
    profiles: Profiles, text: Column | str = TEXT, size: int = DOCUMENT_PROFILE_SIZE
) -> Column:
    """Return a struct of the predicted ``lang`` and a ``score`` from 0 (no shared n-grams) to 1 (identical ranks).

    Compares the ``size`` most frequent n-grams of the full, untruncated text. Ties go to the language that sorts
    first. Returns "und" with score 0 if the text is null or has no letters, or if ``profiles`` is empty.
    """

    @F.arrow_udf("lang string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(profiles, size)
        for texts in batches:
            predictions = [
                classifier.nearest(text.as_py().decode(errors="replace"))
                for text in texts
            ]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "score": pa.float64()})
            )

    return predict_language(utf8_bytes(text))


def filter_by_language_score(
    documents: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least ``min_score`` for a known language.

    Texts with no letters are always dropped. If ``profiles`` is empty, no score is available and the rest are kept.
    """
    if not profiles:
        return documents.filter(F.col(TEXT).rlike(r"\p{L}"))
    prediction = identify_language(profiles)
    return documents.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


class _NgramCounter:
    """Counts n-grams packed into order-preserving integers, and caches which code points are word characters."""

    def __init__(self) -> None:
        self._symbols = np.zeros(1 << _CHARACTER_BITS, np.int64)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams of a non-empty text in ascending order, and their counts."""
        padded = f" {text.lower()} "
        starts = range(0, len(padded) - 2, _CHARACTERS_PER_BATCH)
        partial_counts = [
            self._count_inner(padded[start : start + _CHARACTERS_PER_BATCH + 2])
            for start in starts
        ]
        if len(partial_counts) == 1:
            return partial_counts[0]
        ngrams, counts = map(np.concatenate, zip(*partial_counts))
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)

    def _count_inner(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        symbols = self._blanked(np.frombuffer(text.encode("utf-32-le"), np.uint32))
        letter_indices = np.flatnonzero(symbols[1:-1] != _BLANK)
        prev_chars = symbols[letter_indices]
        chars = symbols[1:][letter_indices]
        next_chars = symbols[2:][letter_indices]
        unigrams = chars << _SHIFTS[0]
        bigrams = prev_chars << _SHIFTS[0] | chars << _SHIFTS[1]
        word_end_bigrams = unigrams[next_chars == _BLANK] | _BLANK << _SHIFTS[1]
        return np.unique(
            np.concatenate([unigrams, bigrams, word_end_bigrams, bigrams | next_chars]),
            return_counts=True,
        )

    def _blanked(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self._symbols.take(code_points)
        if symbols.all():
            return symbols
        for code_point in np.unique(code_points[symbols == 0]).tolist():
            self._symbols[code_point] = (
                code_point
                if unicodedata.category(chr(code_point))[0] in "LM"
                else _BLANK
            )
        return self._symbols.take(code_points)


class _Classifier:
    """Classifies texts using a rank matrix indexed by n-gram and language, where -1 marks a missing n-gram."""

    def __init__(self, profiles: Profiles, size: int) -> None:
        self._counter = _NgramCounter()
        self._size = size
        self._languages = sorted(profiles)
        packed = [
            [_pack_ngram(ngram) for ngram in profiles[language]]
            for language in self._languages
        ]
        self._penalty = max([size, *map(len, packed)])
        self._ngrams = np.array(sorted({np.iinfo(np.int64).max}.union(*packed)))
        self._ranks = np.full(
            (len(self._ngrams), len(packed)), -1, np.min_scalar_type(-self._penalty)
        )
        for column, ngrams in enumerate(packed):
            self._ranks[np.searchsorted(self._ngrams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def nearest(self, text: str) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance, and its score: 1 - distance / max possible."""
        if not self._languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = self._counter.count(text)
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[: self._size]]
        row_indices = np.searchsorted(self._ngrams, doc_profile)
        ranks = self._ranks[
            np.where(self._ngrams[row_indices] == doc_profile, row_indices, -1)
        ].T
        distances = np.where(
            ranks < 0, self._penalty, np.abs(ranks - np.arange(len(doc_profile)))
        ).sum(axis=1)
        best = distances.argmin()
        return self._languages[best], 1 - distances[best] / (
            self._penalty * len(doc_profile)
        )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = _NgramCounter()
    for batch in batches:
        buffers = defaultdict(lambda: [bytearray()])
        for language, text in zip(batch["lang"].to_pylist(), batch[TEXT]):
            if len(buffers[language][-1]) > _LABELLED_BYTES_PER_BATCH:
                buffers[language].append(bytearray())
            buffers[language][-1] += text.as_py() + b" "
        for language, chunks in buffers.items():
            for chunk in chunks:
                ngrams, counts = counter.count(chunk.decode(errors="replace"))
                labels = pa.repeat(pa.scalar(language, batch["lang"].type), len(ngrams))
                yield pa.record_batch(
                    {"lang": labels, "ngram": ngrams, "count": counts}
                )


def _pack_ngram(ngram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(ngram, _SHIFTS))


def _unpack_ngram(ngram: int) -> str:
    return "".join(
        chr(ngram >> shift & (1 << _CHARACTER_BITS) - 1) for shift in _SHIFTS
    ).rstrip("\0")
