"""Executor-side text helpers: size-bounded slicing, normalization, tokenization and word hashing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from wirefold.llm.tables import unique_column_name

SLICE_BYTES = 1 << 20
# Added to the size of every text, so the byte limit also bounds the number of rows per slice.
_ROW_OVERHEAD_BYTES = 256

TextAnalyzer = Callable[[pa.Array], Iterable]


def iter_slices(
    texts: pa.Array, target_bytes: int, row_bytes: int = _ROW_OVERHEAD_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts. A slice exceeds ``target_bytes`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + row_bytes
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    for start, stop in pairwise([*starts, len(texts)]):
        yield texts[start:stop]


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain the peak memory of past tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_text_analysis(
    docs: DataFrame,
    analyzer: TextAnalyzer,
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl``. ``analyzer`` takes a slice of texts and returns one array per column.

    Only the text column is sent to Python, and only once. Null texts are passed as empty strings.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def analysis(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch, slice_bytes):
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(analyzer(texts), fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            _release_memory()

    text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    result_col = unique_column_name(docs, "analysis")
    # The generator blocks predicate pushdown, which would otherwise duplicate the UDF into each filter.
    analyzed = docs.select("*", F.explode(F.array(analysis(text))).alias(result_col))
    return analyzed.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


class LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each character's translation on first use."""

    def __init__(self, translate: Callable[[str], str]):
        super().__init__()
        self._fold = translate

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._fold(chr(code_point))
        return self[code_point]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order: each is ``vocabulary[index]`` and comes from the text at index ``owner``."""

    vocabulary: pa.Array
    index: np.ndarray
    owner: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    encoded = words.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def padded_word_hashes(
    words: TokenizedTexts, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word hashes, with ``padding`` zeros around each text, and the start offset of each text."""
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    hashes = np.zeros(len(words.index) + padding * (len(words.counts) + 1), np.uint64)
    hashes[np.arange(len(words.index)) + padding * (words.owner + 1)] = vocab_hashes[
        words.index
    ]
    return hashes, sizes_to_offsets(words.counts + padding)[:-1] + padding


def window_hashes(values: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Return one hash per sliding window over ``values``, combining the values at ``offsets`` from its start."""
    offsets = list(offsets)
    window_count = max(len(values) - max(offsets), 0)
    hashes = np.zeros(window_count, np.uint64)
    for offset in offsets:
        hashes += values[offset : offset + window_count] * np.uint64(
            xxhash.xxh3_64_intdigest(b"", offset) | 1
        )
    return hashes


def code_points(texts: Sequence[str]) -> np.ndarray:
    """Return the Unicode code points of the concatenated texts."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )
