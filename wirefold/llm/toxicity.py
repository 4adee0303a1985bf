"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on text normalized to undo obfuscation.

A term is a word, a phrase or, with a trailing ``*``, a word prefix. The lexicon can be written by hand, learned
from labelled documents, or both.
"""

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.llm.tables import sample_per_label, scratch_tables, unique_column_name
from wirefold.llm.texts import LazyTranslationTable, with_text_analysis
from wirefold.operators.columns import alias_columns

TOXICITY_THRESHOLD = 0.7

# Common English insults, weighted by how rarely they are used harmlessly.
INSULTS = {
    **dict.fromkeys(
        (
            "asshole*",
            "bastard*",
            "bitch*",
            "dumbass*",
            "fuck*",
            "kill yourself",
            "scumbag*",
        ),
        1.0,
    ),
    **dict.fromkeys(("cretin*", "idiot*", "imbecile*", "moron*", "shit*"), 0.8),
    **dict.fromkeys(("dumb", "jerk", "loser", "losers", "shut up", "stupid"), 0.5),
}
# Common phrases in which an offensive word is harmless.
HARMLESS_PHRASES = (
    "class clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "shitake",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)
# Cyrillic and Greek homoglyphs of Latin letters. "l" maps to "i" because leetspeak uses "1" for both.
_HOMOGLYPHS = dict(zip("авеѕіјкмнорстухԁαβεικνορτυχl", "abesijkmhopctyxdabeikvoptuxi"))
_LEETSPEAK_TABLE = str.maketrans("0134578@$!|", "oieastbasii")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!|]+")

_STEM_LENGTHS = (4, 8)
_WORDS_PER_STEM = 3
_MIN_DISTINCT_CONTEXTS = 3
# Added to every text's length, so a single word cannot dominate the score of a very short text.
_SMOOTHING_CHARACTERS = 500
_BINS_PER_DOUBLING = 8


def _normalize_character(character: str) -> str:
    """Normalize a character to lowercase letters. Drop invisible characters and stray marks, and map the rest to a space."""
    parts = unicodedata.normalize("NFKC", character).casefold()
    visible = (part for part in parts if unicodedata.category(part) not in ("Mn", "Cf"))
    return "".join(
        _HOMOGLYPHS.get(part, part) if unicodedata.category(part)[0] in "LM" else " "
        for part in visible
    )


def _strip_accent(letter: str) -> str:
    base, *marks = unicodedata.normalize("NFD", letter)
    return (
        _HOMOGLYPHS.get(base, base)
        if all(map(unicodedata.combining, marks))
        else letter
    )


_PLAIN = LazyTranslationTable(_normalize_character)
_BARE = LazyTranslationTable(_strip_accent)


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run of digits and symbols to letters, unless it is a number or punctuation."""
    start, end = run.span()
    at_word_start = not run.string[start - 1 : start].isalpha()
    at_word_end = not run.string[end : end + 1].isalpha()
    if at_word_start and at_word_end:
        return " "
    symbols = (
        f" {run[0].lstrip('@!|')}"
        if at_word_start
        else f"{run[0].rstrip('@$!|')} " if at_word_end else run[0]
    )
    return symbols.translate(_LEETSPEAK_TABLE)


def normalize_words(text: str) -> list[str]:
    """Split a text into words after normalizing case, homoglyphs and leetspeak."""
    return (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, unicodedata.normalize("NFC", text))
        .translate(_PLAIN)
        .split()
    )


def _spelling_variants(text: str) -> set[str]:
    """Return the normalized, space-padded text with and without accents, which can distinguish or obfuscate words."""
    normalized = f" {' '.join(normalize_words(text))} "
    return {normalized, normalized.translate(_BARE)}


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus ``exceptions``: phrases inside which matches are ignored.

    A text's density is the total weight of its hits divided by the square root of its length in thousands of
    characters. A density of ``threshold`` maps to a score of 0.7, at or above which the text is classified as toxic.
    """

    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: tuple[str, ...] = HARMLESS_PHRASES
    threshold: float = 0.75

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(self.weights.items(), key=lambda entry: entry[::-1])
        for term, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if words := normalize_words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                automaton.add_word(pattern, (len(pattern), weight, term))
        automaton.make_automaton()
        return automaton

    def hits(self, text: str) -> list[tuple[float, str]]:
        """Return the weight and term of each hit. Of terms starting at the same word, keep the highest-weighted."""
        if not len(self._automaton):
            return []
        best_by_start = {}
        matches = {
            hit
            for variant in _spelling_variants(text)
            for hit in self._automaton.iter(variant)
        }
        # Sort by end position, then length, so an exception is processed after all the hits it contains.
        for end, (length, weight, term) in sorted(
            matches, key=lambda hit: (hit[0], hit[1][0])
        ):
            if weight is None:
                for start in range(end - length, end):
                    best_by_start.pop(start, None)
            else:
                best_by_start[end - length] = max(
                    (weight, term), best_by_start.get(end - length, (0, ""))
                )
        return list(best_by_start.values())

    def terms(self, texts: pa.Array) -> tuple[list[list[str]]]:
        """Return the distinct terms in each text, in descending order of weight."""
        return (
            [
                [term for _, term in sorted(set(self.hits(text)), reverse=True)]
                for text in texts.to_pylist()
            ],
        )

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, list[int]]:
        """Return each text's density and hit count."""
        texts = texts.to_pylist()
        weights = [[weight for weight, _ in self.hits(text)] for text in texts]
        lengths = np.array([len(text) + _SMOOTHING_CHARACTERS for text in texts]) / 1000
        return np.array(list(map(sum, weights))) / np.sqrt(lengths), list(
            map(len, weights)
        )

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return each text's score from 0 to 1, predicted label (1 if toxic) and hit count."""
        densities, hit_counts = self.measure(texts)
        scores = densities / (
            densities + self.threshold * (1 - TOXICITY_THRESHOLD) / TOXICITY_THRESHOLD
        )
        return scores, (scores >= TOXICITY_THRESHOLD).astype(np.int32), hit_counts


def _distinct_words(texts: pa.Array) -> tuple[list[list[str]]]:
    return (
        [
            list(set("".join(_spelling_variants(text)).split()))
            for text in texts.to_pylist()
        ],
    )


def _precision_lower_bound(
    toxic_count: Column, total: Column, z_score: float = 1.5
) -> Column:
    """Return the Wilson lower bound on the fraction of a term's documents that are toxic."""
    margin = z_score * F.sqrt(
        toxic_count * (total - toxic_count) / total + z_score**2 / 4
    )
    return (toxic_count + z_score**2 / 2 - margin) / (total + z_score**2)


def _candidate_terms(
    sample: DataFrame, clean_weight: float, max_terms: int
) -> dict[str, float]:
    """Return the words and stems whose precision lower bound exceeds 0.5, weighted by that bound."""
    word, min_length, max_length = F.col("word"), *_STEM_LENGTHS
    stems = [
        F.when(F.length(word) >= n, F.concat(word.substr(1, n), F.lit("*")))
        for n in range(min_length, max_length + 1)
    ]
    total = F.col("toxic") + F.col("clean") * clean_weight
    terms = (
        with_text_analysis(sample, _distinct_words, "words array<string>")
        .select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            *alias_columns(toxic=F.count_if("label"), clean=F.count_if(~F.col("label")))
        )
        .select("toxic", "clean", F.explode(F.array(word, *stems)).alias("term"))
        .dropna()
        .groupBy("term")
        .agg(
            *alias_columns(
                toxic=F.sum("toxic"),
                clean=F.sum("clean"),
                words=F.count_if(F.col("toxic") > 0),
            )
        )
        .filter(~F.col("term").endswith("*") | (F.col("words") >= _WORDS_PER_STEM))
        .select("term", _precision_lower_bound(F.col("toxic"), total).alias("weight"))
    )
    return dict(
        terms.filter("weight > 0.5").orderBy(F.desc("weight"), "term").take(max_terms)
    )


def _prune_redundant_terms(
    toxic_texts: DataFrame, candidates: Lexicon
) -> dict[str, float]:
    """Drop the candidates that are explained by co-occurrence with a higher-weighted term."""
    is_informative = F.bool_or(F.col("term") == F.col("heaviest")) | (
        F.count_distinct("heaviest") >= _MIN_DISTINCT_CONTEXTS
    )
    informative_terms = (
        with_text_analysis(toxic_texts, candidates.terms, "terms array<string>")
        .select(*alias_columns(heaviest=F.get("terms", 0), term=F.explode("terms")))
        .groupBy("term")
        .agg(is_informative.alias("is_telling"))
        .filter("is_telling")
    )
    return {
        row.term: candidates.weights[row.term] for row in informative_terms.collect()
    }


def _best_threshold(
    histogram: Iterable[tuple[int, bool, int]], clean_weight: float
) -> float | None:
    """Return the density threshold with the fewest errors, lowered halfway to the next clean text but at most by half."""
    gains = {}
    for bin_number, is_toxic, count in histogram:
        gains[bin_number] = gains.get(bin_number, 0) + (
            count if is_toxic else -count * clean_weight
        )
    bins = sorted(gains, reverse=True)
    cumulative_gains = np.cumsum([gains[bin_number] for bin_number in bins])
    if not bins or cumulative_gains.max() <= 0:
        return None
    best_index = cumulative_gains.argmax()
    gap = (
        bins[best_index] - bins[best_index + 1] - 1
        if best_index + 1 < len(bins)
        else math.inf
    )
    return 2 ** (
        (bins[best_index] - min(gap / 2, _BINS_PER_DOUBLING)) / _BINS_PER_DOUBLING
    )


def learn_lexicon(
    labelled: DataFrame,
    base: Lexicon = Lexicon(),
    documents_per_label: int = 20_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend ``base`` using a sample of about ``documents_per_label`` texts for each ``toxic`` label (1 and 0).

    At most ``max_terms`` candidates are considered. A candidate is kept only if it has the highest weight in some toxic
    text or co-occurs with several distinct higher-weighted terms, which drops words that merely accompany one. The
    threshold is then tuned on the same sample. Rows with a null text or label are ignored and texts are deduplicated.
    Returns ``base`` if either label is missing.
    """
    examples = labelled.select(
        "text", (F.col("toxic").cast("int") == 1).alias("label")
    ).dropna()
    label_counts = dict(examples.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return base
    # Reweight clean texts to correct for downsampling, with a clean-to-toxic ratio of at least 4:1.
    toxic_count, clean_count = (
        min(label_counts[label], documents_per_label) for label in (True, False)
    )
    clean_weight = (
        max(label_counts[False] / label_counts[True], 4) * toxic_count / clean_count
    )

    with scratch_tables(labelled.sparkSession) as scratch:
        sample = scratch.keep(
            sample_per_label(
                examples, "label", label_counts, documents_per_label
            ).distinct()
        )
        candidates = replace(
            base,
            weights={
                **base.weights,
                **_candidate_terms(sample, clean_weight, max_terms),
            },
        )
        lexicon = replace(
            base,
            weights={
                **base.weights,
                **_prune_redundant_terms(sample.filter("label"), candidates),
            },
        )
        matched = with_text_analysis(sample, lexicon.measure, "density double").filter(
            "density > 0"
        )
        histogram = (
            matched.groupBy(F.floor(F.log2("density") * _BINS_PER_DOUBLING), "label")
            .count()
            .collect()
        )
    return replace(
        lexicon, threshold=_best_threshold(histogram, clean_weight) or base.threshold
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add ``score`` from 0 to 1, ``predicted`` (1 if the score is at least 0.7) and ``n_hits``, without a shuffle.

    Null and empty texts score 0. Duplicate rows get identical results.
    """
    return with_text_analysis(
        docs, lexicon.score, "score double, predicted int, n_hits long"
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return the documents that score below 0.7, preserving all their columns."""
    score_col = unique_column_name(docs, "score")
    return (
        with_text_analysis(docs, lexicon.score, f"{score_col} double")
        .filter(F.col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )
