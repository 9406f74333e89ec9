"""Test SentencePiece encoding and decoding against `sentencepiece` and with round trips."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lendspark.llm import pieces, queries, word_cache
from lendspark.llm.piece_lattice import Lattice
from tests.llm.corpus import EDGE_CASE_TEXTS, read_corpus_texts, write_corpus
from tests.support import collect_by_key, column, create_df


def load_pretrained_model():
    return word_cache.read_tokenizer_file(queries.PIECE_MODEL)


def generate_random_model(kind, seed=0):
    """Generate a serialized model with random pieces and scores and no byte fallback."""
    rng = random.Random(seed)

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type=1):
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(1, encode_field(1, text.encode()) + score_and_type)

    def generate_piece_text():
        return rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))

    vocabulary = sorted({*"▁abc", *(generate_piece_text() for _ in range(80))})
    piece_protos = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, -rng.uniform(1, 9)) for text in vocabulary),
    ]
    return (
        b"".join(piece_protos)
        + encode_field(2, bytes([0x18, kind]))
        + encode_field(3, encode_field(1, b"identity"))
    )


def generate_random_strings(alphabet, count=400):
    return ["".join(random.Random(n).choices(alphabet, k=n % 50)) for n in range(count)]


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("kind", [pieces.UNIGRAM, pieces.BPE])
def test_random_model_segmentation_matches_sentencepiece(kind, seed):
    model = generate_random_model(kind, seed)
    texts = generate_random_strings("aaabbbccc  ?")
    processor = SentencePieceProcessor(model_proto=model)

    encoded = pieces.make_encoder(model)(pa.array(texts))

    # Ignore order for unigram models, since permutations of the same pieces tie on score.
    canonicalize = sorted if kind == pieces.UNIGRAM else list
    ids = encoded.to_pylist()
    assert list(map(canonicalize, ids)) == list(
        map(canonicalize, processor.encode(texts))
    )
    decoded = pieces.make_decoder(model)(encoded).cast(pa.string()).to_pylist()
    assert decoded == [processor.decode(token_ids) for token_ids in ids]


def test_pretrained_model_ids_match_sentencepiece_when_cache_overflows(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_WORDS", 50)
    texts = generate_random_strings(["the", "ing", "aa", "    ", *"a \n=▁é😀梦9\r"])
    encode = pieces.make_encoder(load_pretrained_model())

    ids = [
        token_ids
        for n in range(0, 400, 50)
        for token_ids in encode(pa.array(texts[n : n + 50])).tolist()
    ]

    assert ids == SentencePieceProcessor(model_proto=load_pretrained_model()).encode(
        texts
    )


def test_each_prefix_is_scored_once():
    words = sorted(set(generate_random_strings("ab", 200)))
    lattice = Lattice({"a": -1.0, "b": -1.0, "ab": -1.5}, merges=False)

    segmented = list(lattice.segment(words))

    assert ["".join(word_pieces) for word_pieces in segmented] == words
    assert lattice.nodes_visited == len(
        {word[: n + 1] for word in words for n in range(len(word))}
    )


@pytest.mark.parametrize("corpus", ["odd", "sample"])
def test_query_encodes_and_round_trips_full_texts(spark, tmp_path, sample, corpus):
    folder = sample if corpus == "sample" else write_corpus(tmp_path, EDGE_CASE_TEXTS)

    actual = collect_by_key(queries.sentencepiece_round_trip(spark, folder), "doc_id")

    processor = SentencePieceProcessor(model_proto=load_pretrained_model())
    texts = read_corpus_texts(folder)
    assert actual.keys() == texts.keys() and all(
        row["round_trip"] for row in actual.values()
    )
    for doc_id, text in texts.items():
        expected = (
            (None, None) if text is None else (ids := processor.encode(text), len(ids))
        )
        assert (actual[doc_id]["ids"], actual[doc_id]["n_tokens"]) == expected


def test_decodes_null_special_and_invalid_token_ids(spark):
    word_id, lead_byte_id = SentencePieceProcessor(model_proto=load_pretrained_model())[
        ["▁the", "<0xC3>"]
    ]
    rows = [None, [], [1, 2], [1, word_id, word_id, 2]]
    rows += [[word_id, lead_byte_id], [word_id, None], [word_id, -1, 10**6]]
    encoded_df = create_df(spark, "ids array<int>", [(ids,) for ids in rows])

    decoded = column(pieces.decode_pieces(encoded_df, queries.PIECE_MODEL), "decoded")

    assert decoded == [None, "", "", "the the", "the�", "the ⁇ ", "the ⁇  ⁇ "]


def test_rejects_unsupported_model_types():
    with pytest.raises(ValueError, match="unigram or BPE"):
        pieces.make_encoder(generate_random_model(kind=4))
