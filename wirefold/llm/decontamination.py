"""Finding benchmark passages in training documents, also where some of their words were replaced.

Both sides are hashed through spaced seeds: masks that ignore some word positions. The masks are chosen so that
every overlap that counts leaves one of them intact (Kucherov et al., "Multiseed Lossless Filtration", 2005).
Equal hashes are joined, and the words around each hit are compared.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirefold.llm.tables import materialize, unique_column_name
from wirefold.llm.texts import (
    LazyTranslationTable,
    to_list_array,
    padded_word_hashes,
    split_words,
    window_hashes,
    with_text_analysis,
)
from wirefold.operators.columns import alias_columns
from wirefold.operators.joins import (
    broadcast_if_small,
    prepare_lookup_table,
    estimate_row_bytes,
)
from wirefold.session import observe_metrics

_SEED_SCHEMA = "n_words long, seeds array<struct<seed: long, first: long, last: long, context: array<long>>>"
# The filter in front of the join has at most this many 64-bit words. A seed sets a bit for each shift.
_MAX_BLOOM_WORDS = 1 << 21
_BLOOM_HASH_SHIFTS = (58, 52, 46)
# A text in which every word is a hit yields about a hundred times its size in contexts.
_SLICE_BYTES = 1 << 18


def _normalize_character(character: str) -> str:
    """Letters and digits in one case, a wide character such as an ideograph as a word of its own, else a space."""
    if unicodedata.category(character)[0] not in "LMN":
        return " "
    return (
        f" {character} "
        if unicodedata.east_asian_width(character) == "W"
        else character.casefold()
    )


_WORD_NORMALIZER = LazyTranslationTable(_normalize_character)


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap where ``window`` consecutive words line up with at most ``substitutions`` differences.

    Case, punctuation and spacing do not matter, and a position beyond the end of either text is a difference.
    In a mask, ``1`` is a word that is hashed and ``0`` one that is ignored. An item that is too short for the rule
    must appear whole; one that is shorter than the shortest mask proves nothing and is ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self):
        if "0" in min(self.masks, key=len) or any(
            mask != mask.strip("0") for mask in self.masks
        ):
            raise ValueError(
                "Masks must start and end with 1, and the shortest must ignore nothing"
            )
        if self.margin + self.window > 63:
            raise ValueError("The window is too long")
        placements = [
            {start + place for place in self._places(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"The masks miss an overlap in which the words {replaced} are replaced"
                )

    @staticmethod
    def _places(mask: str) -> list[int]:
        return [place for place, mark in enumerate(mask) if mark == "1"]

    @property
    def margin(self) -> int:
        """How far before a hit a window that holds it can start."""
        return self.window - min(map(len, self.masks))

    def seeds(
        self, texts: pa.Array, wanted: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> tuple:
        """Each text's number of words, and its seeds with their word positions and the hashed words around them."""
        folded = [
            unicodedata.normalize("NFKC", text).translate(_WORD_NORMALIZER)
            for text in texts.to_pylist()
        ]
        words = split_words(pa.array(folded))
        hashes, starts = padded_word_hashes(words, self.window)
        found = []
        for mask in self.masks:
            seeds = window_hashes(hashes, self._places(mask)).view(np.int64)
            at = np.flatnonzero(wanted(seeds)) if wanted else np.arange(len(seeds))
            at = at[(hashes[at] != 0) & (hashes[at + len(mask) - 1] != 0)]
            found.append((seeds[at], at, at + len(mask) - 1))
        seed, first, last = map(np.concatenate, zip(*found))
        order = np.argsort(first, kind="stable")
        seed = seed[order]
        first = first[order]
        last = last[order]
        owner = np.searchsorted(starts, first, "right") - 1
        around = np.arange(-self.margin, self.window)
        context = to_list_array(
            hashes[first[:, None] + around].ravel().view(np.int64),
            np.full(len(first), len(around)),
        )
        rows = pa.StructArray.from_arrays(
            [seed, first - starts[owner], last - starts[owner], context],
            ["seed", "first", "last", "context"],
        )
        return words.counts, to_list_array(
            rows, np.bincount(owner, minlength=len(texts))
        )


def _word_match_mask(one: Column, other: Column, rule: OverlapRule) -> Column:
    """A bit for each position at which two contexts have the same word."""
    same = (
        F.when((one[n] == other[n]) & (one[n] != 0), 1 << n).otherwise(0)
        for n in range(rule.margin + rule.window)
    )
    return reduce(add, same, F.lit(0).cast("long"))


def _max_window_matches(agreeing: Column, rule: OverlapRule) -> Column:
    windows = (
        agreeing.bitwiseAND(((1 << rule.window) - 1) << start)
        for start in range(rule.margin + 1)
    )
    return F.array_max(F.array(*map(F.bit_count, windows)))


def _build_seed_bloom_filter(
    test_seeds: DataFrame, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """A Bloom filter of at most 16 MB that spares the join nearly all the training seeds that would find no partner."""
    words = np.zeros(min(2 << count.bit_length(), _MAX_BLOOM_WORDS), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    place = F.col("seed").bitwiseAND(len(words) - 1)
    filled = test_seeds.groupBy(place).agg(F.bit_or(F.expr(bits))).toArrow()
    words[filled[0].to_numpy()] = filled[1].to_numpy()

    def wanted(seeds: np.ndarray) -> np.ndarray:
        word = words[seeds & (len(words) - 1)]
        return (
            reduce(
                np.bitwise_and,
                (word >> ((seeds >> shift) & 63) for shift in _BLOOM_HASH_SHIFTS),
            )
            & 1
            != 0
        )

    return wanted


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """One row per ``doc_id`` and benchmark ``item_id`` that overlap.

    ``first_word`` and ``last_word`` enclose the document's verified hits, counting its words from 0. Null and empty
    texts overlap nothing, and rows that share an id count as one. The benchmark is broadcast only if it is small.
    """
    items = with_text_analysis(
        benchmark.select("item_id", "text").distinct(),
        rule.seeds,
        _SEED_SCHEMA,
        _SLICE_BYTES,
    )
    needed = F.least("n_words", F.lit(rule.window - rule.substitutions))
    seeds = items.select("*", F.inline("seeds")).select(
        "seed", "item_id", *alias_columns(needed=needed, expected="context")
    )
    size = estimate_row_bytes(seeds.drop("expected").schema) + 8 * (
        F.size("expected") + 3
    )
    watched, observation = observe_metrics(
        seeds.distinct(), count=F.count("*"), size=F.sum(size)
    )
    test_seeds = materialize(watched)
    count = observation.get["count"]
    test_bytes = observation.get["size"]

    likely_seeds = partial(
        rule.seeds, wanted=_build_seed_bloom_filter(test_seeds, count)
    )
    # The generator keeps the comparison from being repeated for every window.
    agreeing = F.explode(
        F.array(_word_match_mask(F.col("context"), F.col("expected"), rule))
    )
    return (
        with_text_analysis(
            docs.select("doc_id", "text"), likely_seeds, _SEED_SCHEMA, _SLICE_BYTES
        )
        .select("doc_id", F.inline("seeds"))
        .join(broadcast_if_small(test_seeds, test_bytes), "seed")
        .withColumn("agreeing", agreeing)
        .filter(_max_window_matches(F.col("agreeing"), rule) >= F.col("needed"))
        .groupBy("doc_id", "item_id")
        .agg(*alias_columns(first_word=F.min("first"), last_word=F.max("last")))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, the ``n_items`` of the benchmark that a document overlaps, and the least ``item_id``.

    Rows that share an id, even a null one, share their verdict. With an empty benchmark every document is clean.
    """
    key, count, least = (
        unique_column_name(docs, name)
        for name in ("leak_id", "leak_count", "leak_item")
    )
    leaks = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(F.count("*"), F.min("item_id"))
    )
    verdict = {
        "contaminated": F.col(count).isNotNull(),
        "n_items": F.zeroifnull(count),
        "item_id": F.col(least),
    }
    joined = docs.join(
        prepare_lookup_table(leaks.toDF(key, count, least)),
        F.col("doc_id").eqNullSafe(F.col(key)),
        "left",
    )
    return joined.withColumns(verdict).drop(key, count, least)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns."""
    key = unique_column_name(docs, "leak_id")
    leaks = find_overlaps(docs, benchmark, rule).select("doc_id").distinct().toDF(key)
    return docs.join(
        prepare_lookup_table(leaks), F.col("doc_id").eqNullSafe(F.col(key)), "anti"
    )
