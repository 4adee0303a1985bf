"""Text encoding and decoding with a SentencePiece vocabulary, producing the same token ids as SentencePiece."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from wirefold.llm.lattice import Lattice
from wirefold.llm.texts import (
    to_list_array,
    sizes_to_offsets,
    iter_slices,
    with_text_analysis,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "▁"
# Limits in bytes of word text: the size of each task's cache, and the lattice batch size for cache misses.
_WORD_CACHE_BYTES = 1 << 20
_LATTICE_BYTES = 1 << 18
_DECODE_BATCH_ROWS = 512


class WordCache:
    """LRU cache of token ids for up to ``limit`` bytes of words, to avoid re-encoding them across small batches."""

    def __init__(self, limit: int = _WORD_CACHE_BYTES):
        self._limit = limit
        self._table = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.int32())}
        ).empty_table()

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of ``words``, which must be distinct, calling ``encode`` only for cache misses."""
        is_requested = pc.is_in(self._table["word"], words)
        hits = self._table.filter(is_requested)
        older = self._table.filter(pc.invert(is_requested))
        miss_batches = iter_slices(
            words.filter(pc.invert(pc.is_in(words, hits["word"]))),
            _LATTICE_BYTES,
            row_bytes=1,
        )
        current = pa.concat_tables(
            [
                hits,
                *(
                    pa.table({"word": batch, "ids": encode(batch)})
                    for batch in miss_batches
                ),
            ]
        )
        entries = pa.concat_tables([current, older])
        self._table = entries.filter(
            np.cumsum(pc.binary_length(entries["word"])) <= self._limit
        ).combine_chunks()
        return current["ids"].take(pc.index_in(words, current["word"])).combine_chunks()


class Tokenizer:
    """BPE tokenizer that uses ``lattice`` to segment, ``byte_ids`` for byte fallback and ``surfaces`` to decode."""

    def __init__(
        self,
        lattice: Lattice,
        unknown_id: int,
        byte_ids: np.ndarray,
        surfaces: list[bytes],
    ):
        self._lattice = lattice
        self._unknown_id = unknown_id
        self._byte_ids = byte_ids
        self._surfaces = pa.array(surfaces, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        ids, last_code_points, counts = self._lattice.segment(
            words.to_numpy(zero_copy_only=False)
        )
        is_unknown = ids == self._unknown_id
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in last_code_points[is_unknown].tolist()
        ]
        widths = np.ones(len(ids), np.int64)
        widths[is_unknown] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(ids, widths)
        ids[ids == self._unknown_id] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return to_list_array(
            ids, np.diff(sizes_to_offsets(widths)[sizes_to_offsets(counts)])
        )

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.ListArray:
        """Return each text's token ids. Words are encoded independently, as no piece spans a word boundary."""
        text_bytes = [
            f" {text}".replace(_SPACE_MARK, " ").encode() if text else b""
            for text in texts.to_pylist()
        ]
        data = b"".join(text_bytes)
        text_starts = sizes_to_offsets([len(text) for text in text_bytes])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_start[text_starts] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        ids_by_word = (
            (cache or WordCache())
            .ids_of(words.dictionary, self._encode_words)
            .take(words.indices)
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(np.searchsorted(starts, text_starts)),
            ids_by_word.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        surfaces = to_list_array(
            self._surfaces.take(flat_ids), ids.value_lengths().fill_null(0).to_numpy()
        )
        joined = pc.binary_join(surfaces, pa.scalar(b"")).to_pylist()
        return pa.array(
            [data.decode(errors="replace").removeprefix(" ") for data in joined],
            pa.string(),
        )


def load_tokenizer(model_file: str | None = None) -> Tokenizer:
    """Load a tokenizer from a SentencePiece model file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    Requires a lossless BPE model with byte fallback, a dummy space prefix and no normalisation. Only the calling
    process reads the file; its lookup tables (a few megabytes) are serialised with the tasks.
    """
    path = (
        Path(model_file)
        if model_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model = model_format.ModelProto.FromString(path.read_bytes())
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    piece_types = model.SentencePiece
    ids = {}
    byte_ids = np.zeros(256, np.int32)
    surfaces = [b""] * len(model.pieces)
    for token_id, entry in enumerate(model.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(_SPACE_MARK, " ")
            ids[piece], surfaces[token_id] = token_id, piece.encode()
        elif entry.type == piece_types.BYTE:
            byte_value = int(entry.piece.strip("<>"), 16)
            byte_ids[byte_value], surfaces[token_id] = token_id, bytes([byte_value])
    surfaces[trainer_spec.unk_id] = trainer_spec.unk_surface.encode()

    is_lossless = (
        trainer_spec.byte_fallback and not normalizer_spec.precompiled_charsmap
    )
    has_space_prefix = (
        normalizer_spec.add_dummy_prefix
        and not normalizer_spec.remove_extra_whitespaces
    )
    pieces_within_words = not trainer_spec.user_defined_symbols and not any(
        " " in piece.lstrip(" ") for piece in ids
    )
    if not (
        trainer_spec.model_type == trainer_spec.BPE
        and is_lossless
        and has_space_prefix
        and pieces_within_words
    ):
        raise ValueError(
            f"{path} is not a lossless byte-pair model whose pieces stay within words"
        )
    _, ranks = np.unique([-entry.score for entry in model.pieces], return_inverse=True)
    return Tokenizer(
        Lattice(ids, ranks, trainer_spec.unk_id),
        trainer_spec.unk_id,
        byte_ids,
        surfaces,
    )


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    Null and empty texts have no tokens, and strings such as ``</s>`` are treated as ordinary text.

    With ``verify``, also add ``round_trip``, which is true if the ids decode to the original text. Only texts
    containing U+2581 fail this check, because SentencePiece cannot distinguish its whitespace marker from a space.
    """
    # Each task gets its own empty copy of the cache.
    cache = WordCache()

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        ids = tokenizer.encode(texts, cache)
        yield from (ids, ids.value_lengths().cast(pa.int64()))
        if verify:
            yield pc.equal(tokenizer.decode(ids), texts)

    output_schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_text_analysis(docs, encode_batch, output_schema)


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null lists decode to an empty string, and control tokens are skipped. Null and out-of-vocabulary ids map to the
    unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                yield tokenizer.decode(batch.slice(start, _DECODE_BATCH_ROWS))

    return df.withColumn("text", decode_batches("token_ids"))
