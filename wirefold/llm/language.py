"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
stored with one bit per language in each slot, so a few lookups return all the languages that contain an n-gram.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirefold.llm.tables import map_lookup, sample_per_label, scratch_tables
from wirefold.llm.texts import (
    SLICE_BYTES,
    LazyTranslationTable,
    code_points,
    iter_slices,
    window_hashes,
    with_text_analysis,
)

UNDETERMINED = "und"
_NGRAM_SIZES = (2, 3, 4)
_BLOOM_INDEX_BITS = 20
_BLOOM_NUM_HASHES = 3
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _letter_or_space(character: str) -> str:
    return character.lower() if unicodedata.category(character)[0] in "LM" else " "


_LETTER_NORMALIZER = LazyTranslationTable(_letter_or_space)


def _normalize_text(text: str) -> str:
    """Return the lower-cased words with one space around each, or an empty string if the text has no letters."""
    words = " ".join(text.translate(_LETTER_NORMALIZER).split())
    return f" {words} " if any(map(str.isalpha, words)) else ""


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the source text index and the hash of every n-gram."""
    normalized = [_normalize_text(text) for text in texts.to_pylist()]
    letters = code_points(normalized).astype(np.uint64)
    text_indices = np.repeat(
        np.arange(len(normalized), dtype=np.int32), [len(text) for text in normalized]
    )
    for size in _NGRAM_SIZES:
        hashes = window_hashes(letters, range(size))
        start_text_indices = text_indices[: len(hashes)]
        within_text = start_text_indices == text_indices[size - 1 :]
        yield start_text_indices[within_text], hashes[within_text].view(np.int64)


def _bloom_indices(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for probe in range(1, _BLOOM_NUM_HASHES + 1):
        yield (hashes >> (64 - probe * _BLOOM_INDEX_BITS)) & (
            (1 << _BLOOM_INDEX_BITS) - 1
        )


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``: bit ``n % 8`` of ``planes[n // 8, slot]`` belongs to ``languages[n]``.

    They use one megabyte per eight languages, regardless of the training data.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray]) -> "LanguageFilters":
        """Build the filters from each language's n-gram hashes."""
        planes = np.zeros((-(-len(profiles) // 8), 1 << _BLOOM_INDEX_BITS), np.uint8)
        rates = np.zeros(len(profiles))
        for lang_id, hashes in enumerate(profiles.values()):
            slots = np.unique(np.concatenate(list(_bloom_indices(hashes))))
            planes[lang_id // 8, slots] |= 1 << lang_id % 8
            rates[lang_id] = (len(slots) / planes.shape[1]) ** _BLOOM_NUM_HASHES
        return cls(tuple(profiles), planes, rates)

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and that language's n-gram hit rate, corrected for false positives."""
        hits = np.zeros((len(texts), len(self.planes), 8))
        ngram_counts = np.zeros(len(texts))
        for text_indices, hashes in _hash_ngrams(texts):
            ngram_counts += np.bincount(text_indices, minlength=len(texts))
            slots = list(_bloom_indices(hashes))
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                histogram = np.bincount(
                    text_indices * 256 + masks, minlength=len(texts) * 256
                )
                hits[:, plane_index] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
        hit_rates = (
            hits.reshape(len(texts), -1)[:, : len(self.languages)]
            / np.maximum(ngram_counts, 1)[:, None]
        )
        # Correct for each filter's known false positive rate.
        corrected_rates = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        scores = np.column_stack([corrected_rates.clip(0, 1), np.zeros(len(texts))])
        best_lang_ids = np.where(
            ngram_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        return np.array([*self.languages, UNDETERMINED], dtype=object)[
            best_lang_ids
        ], scores.max(axis=1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang_ids = batch["language"].to_numpy()
        for lang_id in np.unique(lang_ids):
            for texts in iter_slices(
                batch["text"].filter(lang_ids == lang_id), SLICE_BYTES
            ):
                for _, hashes in _hash_ngrams(texts):
                    ngrams, counts = np.unique(hashes, return_counts=True)
                    yield pa.record_batch(
                        {
                            "language": np.full(len(ngrams), lang_id),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )


def train_language_filters(
    docs: DataFrame,
    documents_per_language: int = 10_000,
    min_frequency: float = 1e-5,
    max_frequency_ratio: float = 4.0,
    max_languages: int = 512,
) -> LanguageFilters:
    """Train filters on a sample of about ``documents_per_language`` texts for each non-null ``lang``.

    A language's filter includes the n-grams whose relative frequency in its sample is at least ``min_frequency``,
    unless they are over ``max_frequency_ratio`` times as frequent in another language. Each filter therefore holds
    at most ``1 / min_frequency`` n-grams. Duplicate texts count once.
    """
    labelled = docs.select("lang", "text").dropna()
    ranked_languages = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    doc_counts = dict(ranked_languages.take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"The documents are labelled with more than {max_languages} languages"
        )
    lang_id = map_lookup(
        F.col("lang"), {lang: lang_id for lang_id, lang in enumerate(doc_counts)}
    )
    sample = sample_per_label(
        labelled, "lang", doc_counts, documents_per_language
    ).distinct()
    indexed_sample = sample.select(
        lang_id.cast("int").alias("language"), F.make_valid_utf8("text").alias("text")
    )
    partial_counts = indexed_sample.mapInArrow(
        _count_ngrams, "language int, gram long, count long"
    )
    with scratch_tables(docs.sparkSession) as scratch:
        counts = scratch.keep(
            partial_counts.groupBy("language", "gram").agg(
                F.sum("count").alias("count")
            )
        )
        totals = dict(
            counts.groupBy("language").agg(F.sum("count").cast("double")).collect()
        )
        frequency = F.col("count") / map_lookup(F.col("language"), totals)
        profile_ngrams = (
            counts.filter(frequency >= min_frequency)
            .withColumn(
                "typical",
                frequency * max_frequency_ratio
                >= F.max(frequency).over(Window.partitionBy("gram")),
            )
            .filter("typical")
            .select("language", "gram")
            .toArrow()
        )
    lang_ids = profile_ngrams["language"].to_numpy()
    ngrams = profile_ngrams["gram"].to_numpy()
    return LanguageFilters.of(
        {lang: ngrams[lang_ids == lang_id] for lang_id, lang in enumerate(doc_counts)}
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, in one scan without a shuffle.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the filters contain no languages.
    Ties go to the language with the most training documents. Duplicate rows each get the same prediction.
    """
    return with_text_analysis(
        docs, filters.identify, "lang_pred string, score double", SLICE_BYTES // 4
    )
