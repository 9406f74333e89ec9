"""SentencePiece encoding and decoding (Kudo and Richardson, 2018) for unigram and BPE models.

The `sentencepiece` package loads the model and normalises text. Segmentation is implemented here:
each task splits its texts at word boundary markers and runs a shared-prefix Viterbi search on the
words that are not yet cached. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendspark.llm.arrays import flatten_list_array, to_list_array, sizes_to_offsets
from lendspark.llm.frames import Kernel, sliced_udf
from lendspark.llm.piece_lattice import Lattice
from lendspark.llm.word_cache import WordCache, read_tokenizer_file

# Larger slices contain more uncached words, which then share longer prefixes.
SLICE_BYTES = 1 << 21
CACHED_WORDS = 1 << 19
WORD_BOUNDARY_MARKER = "▁"
# Protobuf field numbers and enum values that identify the model type.
TRAINER_SPEC, MODEL_TYPE, UNIGRAM, BPE = 2, 3, 1, 2


def encode_pieces(
    docs: DataFrame, model_file: str, output_col: str = "ids"
) -> DataFrame:
    """Add a column with the piece ids of each full text, without BOS or EOS tokens.

    Null text yields null and empty text yields an empty list. Identical texts get identical ids.
    """
    model_proto = read_tokenizer_file(model_file)
    encode_udf = sliced_udf(
        lambda: make_encoder(model_proto), "array<int>", SLICE_BYTES
    )
    return docs.withColumn(
        output_col, encode_udf(F.make_valid_utf8(F.col("text").cast("string")))
    )


def decode_pieces(
    encoded_df: DataFrame,
    model_file: str,
    ids: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded text of each id list, or null for a null list.

    The result is the normalised original, except that a literal word boundary marker decodes to a
    space. Control ids produce no output, null and out-of-vocabulary ids are treated as unknown,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_proto = read_tokenizer_file(model_file)
    decode_udf = sliced_udf(lambda: make_decoder(model_proto), "binary")
    return encoded_df.withColumn(
        output_col, F.make_valid_utf8(decode_udf(F.col(ids)).cast("string"))
    )


def make_encoder(model_proto: bytes) -> Kernel:
    """Return a function that encodes texts as id lists and caches the ids of each word."""
    processor = SentencePieceProcessor(model_proto=model_proto)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    regular_ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    vocab = dict(zip(processor.id_to_piece(regular_ids), regular_ids))
    model_type = dict(_fields(dict(_fields(model_proto))[TRAINER_SPEC])).get(
        MODEL_TYPE, UNIGRAM
    )
    if model_type not in (UNIGRAM, BPE) or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in vocab
    ):
        raise ValueError(
            "a unigram or BPE model is needed, whose pieces do not span words"
        )
    lattice = Lattice(
        {piece: processor.get_score(i) for piece, i in vocab.items()}, model_type == BPE
    )
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    has_byte_fallback = processor.is_byte(byte_ids[0])
    unk_id = processor.unk_id()
    split_on_newlines = has_byte_fallback and not any("\n" in piece for piece in vocab)

    def encode_words(words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        ids, sizes = [], []
        for pieces in lattice.segment(words.take(order).to_numpy(zero_copy_only=False)):
            start = len(ids)
            for piece in pieces:
                if piece in vocab:
                    ids.append(vocab[piece])
                elif has_byte_fallback:
                    ids += [byte_ids[byte] for byte in piece.encode()]
                elif len(ids) == start or ids[-1] != unk_id:
                    ids.append(unk_id)
            sizes.append(len(ids) - start)
        return to_list_array(sizes, pa.array(ids, pa.int32())).take(
            pc.sort_indices(order)
        )

    def pretokenize(text: str) -> str:
        """Normalise text, which leaves no spaces, then add spaces at boundaries no piece spans."""
        words = (
            processor.normalize(text)
            .replace(WORD_BOUNDARY_MARKER, f" {WORD_BOUNDARY_MARKER}")
            .replace(f"{WORD_BOUNDARY_MARKER} ", WORD_BOUNDARY_MARKER)
        )
        return words.replace("\n", " \n ") if split_on_newlines else words

    cache = WordCache(encode_words, CACHED_WORDS)

    def encode(texts: pa.Array) -> pa.ListArray:
        pretokenized = pa.array(
            [pretokenize(text or "") for text in texts.to_pylist()], pa.string()
        )
        ids = cache.ids(pc.split_pattern(pretokenized, " "))
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    return encode


def make_decoder(model_proto: bytes) -> Kernel:
    """Return a function that decodes id lists to bytes."""
    processor = SentencePieceProcessor(model_proto=model_proto)
    vocab_size = len(processor)
    unk_id = processor.unk_id()
    is_control = np.array([processor.is_control(i) for i in range(vocab_size)])

    def decode_piece(piece_id: int, is_first: bool) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        use_processor = is_first or is_control[piece_id] or piece_id == unk_id
        return (
            processor.decode([piece_id])
            if use_processor
            else piece.replace(WORD_BOUNDARY_MARKER, " ")
        ).encode()

    # The first piece of a text is decoded without the boundary marker that encoding prepended.
    decode_table = pa.array(
        [
            decode_piece(i, is_first)
            for is_first in (False, True)
            for i in range(vocab_size)
        ]
    )

    def decode(encoded: pa.ListArray) -> pa.Array:
        sizes, ids = flatten_list_array(encoded)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id).astype(np.int32)
        content_indices = np.flatnonzero(~is_control[ids])
        content_offsets = np.searchsorted(content_indices, sizes_to_offsets(sizes))
        ids[
            content_indices[content_offsets[:-1][np.diff(content_offsets) > 0]]
        ] += vocab_size
        texts = pc.binary_join(to_list_array(sizes, decode_table.take(ids)), b"")
        return pc.if_else(encoded.is_valid(), texts, None)

    return decode


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs; `sentencepiece` doesn't expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            yield field_number, message[offset : offset + length]
            offset += length
