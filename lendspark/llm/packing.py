"""Best-fit packing of tokenized documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. Chunks that fill a sequence skip packing and the
shuffle. The rest are hash-partitioned into pools of bounded size, and each pool is packed by bin
completion in a separate task.
"""

import re
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendspark.llm.arrays import (
    expand_run_indices,
    flatten_list_array,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
)
from lendspark.llm.bin_completion import pack_by_bin_completion
from lendspark.llm.frames import Kernel, sliced_udf, temp_column_name, sanitized_text
from lendspark.llm.word_cache import WordCache, read_tokenizer_file
from lendspark.sources.scratch import stage

SEQUENCE_TOKENS = 2048
SLICE_BYTES = 1 << 20
CACHED_WORDS = 1 << 18
# Splitting a raw word into stem and punctuation is cheap, so the raw-word cache can be small.
MAX_CACHED_WORDS = 1 << 15

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '!"#$%&()*+,./:;?-'
_PLAIN_WORD = f"^([{_LETTERS}]+)([{_PUNCTUATION}]*)$"
_STEM = re.compile(f"[{_LETTERS}]+")
_TOKENIZER_PROBE_TEXT = (
    " Words  of\tthe\nPROBE, and\x0btheir\x0cspacing?!\r\nCafé's 42nd (end)."
)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split into chunks of up to `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document),
    `length` and `ids` (little-endian uint32). A null or empty text yields one chunk containing only
    `eos_id`. Duplicate rows yield duplicate chunks. All other columns are dropped.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive, not {capacity}")
    tokenizer_bytes = read_tokenizer_file(tokenizer_file)

    def make_kernel() -> Kernel:
        encode = _make_encoder(Tokenizer.from_buffer(tokenizer_bytes))
        return lambda texts: _chunk_documents(encode(texts), capacity, eos_id)

    return_type = "array<struct<piece: int, start: long, length: long, ids: binary>>"
    chunks = sliced_udf(make_kernel, return_type, SLICE_BYTES)(sanitized_text())
    return docs.select("doc_id", chunks.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_size: int = 16_384,
    steps_per_chunk: int = 50,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, with no gaps between chunks.

    Every `length` must be between 1 and `capacity`. Each pool holds about `pool_size` chunks,
    regardless of duplicate lengths or ids, and adds about one partially filled sequence. Its search
    stops at a proven optimum or when the `steps_per_chunk` budget runs out, and always places every
    chunk. Empty input gives an empty result.
    """
    row_id_col = temp_column_name()
    placement_col = temp_column_name()
    chunks = stage(chunks.withColumn(row_id_col, F.monotonically_increasing_id()))
    is_short = F.col("length") < capacity
    is_valid = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_short, n_invalid = chunks.agg(F.count_if(is_short), F.count_if(~is_valid)).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, steps_per_chunk)

    n_pools = max(-(-n_short // pool_size), 1)
    short_chunks = chunks.where(is_short)
    pool_id = F.pmod(F.xxhash64(row_id_col), F.lit(n_pools)).cast("int").alias("pool")
    placements = (
        short_chunks.select(F.col(row_id_col).alias("row"), "length", pool_id)
        .repartitionById(n_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack, "row long, sequence_id long, offset long")
        .select(
            F.col("row").alias(row_id_col),
            F.struct("sequence_id", "offset").alias(placement_col),
        )
    )
    packed = short_chunks.join(placements, row_id_col).withColumns(
        {name: F.col(placement_col)[name] for name in ("sequence_id", "offset")}
    )
    full_chunk_cols = {
        "sequence_id": F.col(row_id_col),
        "offset": F.lit(0).cast("long"),
    }
    return (
        chunks.where(~is_short)
        .withColumns(full_chunk_cols)
        .drop(row_id_col)
        .union(packed.drop(row_id_col, placement_col))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, `length` and source `segments`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("segments"),
    )


def _make_encoder(tokenizer: Tokenizer) -> Kernel:
    """Return the fastest batch encoder that matches the tokenizer's output on a probe text.

    If the tokenizer discards whitespace, token ids can be cached per word. If it is also
    case-insensitive and splits letters from punctuation, all variants of a plain word share one
    stem, which can be passed directly to the underlying model.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def to_kernel(encode: Callable[[str], list[int]]) -> Kernel:
        return lambda texts: pa.array(
            list(map(encode, texts.to_pylist())), pa.list_(pa.int32())
        )

    def with_word_cache(encode: Kernel, capacity: int = CACHED_WORDS) -> Kernel:
        cache = WordCache(encode, capacity)
        return lambda texts: cache.ids(pc.ascii_split_whitespace(texts))

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_stem(stem: str) -> list[int]:
        if not _STEM.fullmatch(stem):
            return encode(stem)
        return [token.id for token in model_tokenize(stem.translate(translation_table))]

    def split_and_encode(words: pa.Array) -> pa.ListArray:
        split_words = pc.replace_substring_regex(words, _PLAIN_WORD, r"\1 \2")
        return stem_encoder(
            pc.if_else(pc.equal(split_words, words), words, pc.ascii_lower(split_words))
        )

    encoders = [with_word_cache(to_kernel(encode)), to_kernel(encode)]
    if tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        translation_table = {
            ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS
        }
        model_tokenize = tokenizer.model.tokenize
        stem_encoder = with_word_cache(to_kernel(encode_stem))
        encoders.insert(0, with_word_cache(split_and_encode, MAX_CACHED_WORDS))
    return next(
        encoder
        for encoder in encoders
        if encoder(pa.array([_TOKENIZER_PROBE_TEXT]))[0].as_py()
        == encode(_TOKENIZER_PROBE_TEXT)
    )


def _chunk_documents(
    documents: pa.ListArray, capacity: int, eos_id: int
) -> pa.ListArray:
    sizes, ids = flatten_list_array(documents)
    ids = np.insert(ids, sizes_to_offsets(sizes)[1:], eos_id).astype("<u4")
    chunk_counts = sizes // capacity + 1
    doc_idx, chunk_idx = expand_run_indices(chunk_counts)
    start = chunk_idx * capacity
    length = np.minimum(sizes[doc_idx] + 1 - start, capacity)
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(length)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(length), buffers)
    chunks = to_struct_array(
        piece=chunk_idx.astype(np.int32), start=start, length=length, ids=packed_ids
    )
    return to_list_array(chunk_counts, chunks)


def _pack_pool(pool: pa.Table, capacity: int, steps_per_chunk: int) -> pa.Table:
    """Pack one pool into sequences, using each sequence's first row id as its `sequence_id`."""
    lengths = pool["length"].to_pylist()
    row_ids_by_length = defaultdict(list)
    for row_id, length in sorted(zip(pool["row"].to_pylist(), lengths), reverse=True):
        row_ids_by_length[length].append(row_id)

    placements = []
    # Budget steps for at least 1,000 chunks, since an extra sequence matters most in small pools.
    for bin_lengths in pack_by_bin_completion(
        lengths, capacity, steps_per_chunk * max(len(lengths), 1000)
    ):
        row_ids = [row_ids_by_length[length].pop() for length in bin_lengths]
        offset = 0
        for row_id, length in zip(row_ids, bin_lengths):
            placements.append(
                {"row": row_id, "sequence_id": row_ids[0], "offset": offset}
            )
            offset += length
    return pa.Table.from_pylist(placements)
