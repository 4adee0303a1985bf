"""Word shingle sets and candidate-generation signatures for set similarity joins.

Signatures are the partitioned k-wise signatures of Wang et al., "Local Similarity Search for Unstructured Text"
(2016). A token is the 64-bit hash of a shingle, and a set is identified by a 64-bit hash of its tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, groupby, pairwise
from operator import itemgetter, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wirefold.llm.texts import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    padded_word_hashes,
    split_words,
    window_hashes,
)

POSTING_SCHEMA = "signature long, node long, size long, reach long"
# Prefix filtering extends the standard prefix by one token for every this many tokens in the set.
_PREFIX_EXTENSION = 8


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold: texts match if their ``width``-word shingle sets are at least ``percent`` similar.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words has
    a single shingle containing all of them, and a text without words has none.

    ``class_limits`` defines the token frequency classes and affects only performance. Tokens with a set frequency up
    to the first limit are indexed individually, up to the second limit in pairs, beyond that in triples, and so on.
    """

    percent: int = 80
    width: int = 5
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.width < 1:
            raise ValueError(
                "Similarity needs a percent from 1 to 100 and a width of at least one word"
            )

    def least_overlap(self, size):
        """Return the minimum overlap needed to match a set of ``size``, which is also the minimum size of a match."""
        return -(-size * self.percent // 100)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return the id, size and sorted tokens of each text's shingle set."""
        words = split_words(pc.ascii_lower(texts))
        hashes, starts = padded_word_hashes(words, self.width - 1)
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        tokens = window_hashes(hashes, range(self.width))[
            concat_ranges(starts, counts)
        ].view(np.int64)
        offsets = sizes_to_offsets(counts)
        for start, stop in pairwise(offsets):
            tokens[start:stop].sort()
        is_first_occurrence = np.diff(tokens, prepend=0) != 0
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        tokens, offsets = (
            tokens[is_first_occurrence],
            sizes_to_offsets(is_first_occurrence)[offsets],
        )
        set_ids = np.array(
            [xxhash.xxh3_64_intdigest(tokens[a:b]) for a, b in pairwise(offsets)],
            np.uint64,
        )
        return (
            set_ids.view(np.int64),
            np.diff(offsets),
            to_list_array(tokens, np.diff(offsets)),
        )

    def extended_prefixes(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
        """Return each set's id, size, maximum number of unmatched prefix tokens, and extended prefix.

        If two similar sets both extend their standard prefixes by at least ``n`` tokens, their first ``n`` common
        tokens appear in both prefixes. A set can therefore be pruned if the number of its prefix tokens found in no
        other prefix exceeds the maximum.
        """
        set_ids, sizes, tokens = self.sets(texts)
        min_overlap = self.least_overlap(sizes)
        lengths = (
            sizes
            - min_overlap
            + np.minimum(-(-sizes // _PREFIX_EXTENSION), min_overlap)
        )
        min_prefix_overlap = np.minimum(
            -(-min_overlap // _PREFIX_EXTENSION), self.least_overlap(min_overlap)
        )
        prefixes = tokens.values.take(
            concat_ranges(sizes_to_offsets(sizes)[:-1], lengths)
        )
        return (
            set_ids,
            sizes,
            lengths - min_prefix_overlap,
            to_list_array(prefixes, lengths),
        )

    def _lanes(self, size: int) -> int:
        """Return the number of partitions per frequent-token class, for pairs whose larger set has ``size`` tokens.

        Tokens are combined only within a partition. A partition of k-token combinations can miss ``k - 1`` common
        tokens, so the total missed must stay below the minimum overlap. Very small sets get 0 partitions and index
        every token individually.
        """
        missed_per_partition = sum(range(len(self.class_limits) + 1))
        max_partitions = (self.least_overlap(size) - 1) // max(missed_per_partition, 1)
        return (1 << max_partitions.bit_length()) // 2

    def _combinations(
        self, tokens: np.ndarray, frequencies: np.ndarray, num_partitions: int
    ) -> Iterator[list[int]]:
        """Yield the signatures ending at each token, rarest first, skipping tokens that complete no signature."""
        arity = 1 + np.searchsorted(
            self.class_limits if num_partitions else (), frequencies
        )
        partition_keys = np.where(
            arity > 1, tokens % max(num_partitions, 1), frequencies
        )
        ordered = sorted(zip(arity.tolist(), partition_keys.tolist(), tokens.tolist()))
        for (k, _), members in groupby(ordered, itemgetter(0, 1)):
            previous_tokens = []
            for _, _, token in members:
                if len(previous_tokens) >= k - 1:
                    yield [
                        reduce(xor, others, token)
                        for others in combinations(previous_tokens, k - 1)
                    ]
                if k > 1:
                    previous_tokens.append(token)

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, int]:
        """Map each of a set's signatures to its maximum candidate size (the ``reach`` column).

        ``tokens`` holds the set's tokens that also occur in other sets, and ``frequencies`` how many sets contain each.

        A candidate that shares none of the signatures ending at ``n`` tokens is missing at least ``n`` tokens. This
        bounds both the prefix length and the size of a similar set whose first match is a given signature.
        """
        min_overlap = self.least_overlap(size)
        max_sizes = {}
        num_partitions = self._lanes(size)
        max_partitions = self._lanes(size * 100 // self.percent)
        while num_partitions <= max_partitions:
            possible_overlaps = range(len(tokens), min_overlap - 1, -1)
            for overlap, signatures in zip(
                possible_overlaps,
                self._combinations(tokens, frequencies, num_partitions),
            ):
                max_size = overlap * 100 // self.percent + overlap - size
                for signature in signatures:
                    max_sizes[signature] = max(max_size, max_sizes.get(signature, 0))
            num_partitions = max(2 * num_partitions, 1)
        return max_sizes

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one posting per signature from rows of ``node``, ``size`` and ``shared`` (token, frequency) pairs."""
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256)
                set_ids, sizes = chunk["node"].to_numpy(), chunk["size"].to_numpy()
                signature_maps = [
                    self.signatures(
                        int(size),
                        *(field.to_numpy() for field in shared.values.flatten())
                    )
                    for size, shared in zip(sizes, chunk["shared"])
                ]
                counts = [len(max_sizes) for max_sizes in signature_maps]
                yield pa.record_batch(
                    {
                        "signature": np.array(
                            [key for max_sizes in signature_maps for key in max_sizes],
                            np.int64,
                        ),
                        "node": np.repeat(set_ids, counts),
                        "size": np.repeat(sizes, counts),
                        "reach": np.array(
                            [
                                max_size
                                for max_sizes in signature_maps
                                for max_size in max_sizes.values()
                            ],
                            np.int64,
                        ),
                    }
                )
