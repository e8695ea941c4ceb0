from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from marquee.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from marquee.llm.queries import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_FRAGMENTS, make_documents_df, prose
from tests.support import sort_rows, collect_rows

# Variants of the public model: (normalisation rule, trim whitespace, dummy prefix, byte fallback).
VARIANTS = [
    (None, False, True, True),
    (None, True, False, True),
    ("nfkc", False, True, True),
    ("nmt_nfkc", True, True, True),
    ("nmt_nfkc_cf", True, True, False),
]


@pytest.fixture(scope="module", params=VARIANTS, ids=str)
def codecs(request) -> tuple[PieceCodec, SentencePieceProcessor]:
    rule_name, trim_whitespace, add_dummy_prefix, byte_fallback = request.param
    model = ModelProto.FromString(
        Path(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)).read_bytes()
    )
    if rule_name:
        charsmap_path = (
            Path(sentencepiece.__file__).parent / "package_data" / f"{rule_name}.bin"
        )
        model.normalizer_spec.precompiled_charsmap = charsmap_path.read_bytes()
        model.pieces.add(piece="Ａﬁ", type=ModelProto.SentencePiece.USER_DEFINED)
    model.normalizer_spec.remove_extra_whitespaces = trim_whitespace
    model.normalizer_spec.add_dummy_prefix = add_dummy_prefix
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    serialised = model.SerializeToString()
    return PieceCodec(serialised), SentencePieceProcessor(model_proto=serialised)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_FRAGMENTS, "\x01", "¨"])).map("".join),
        min_size=1,
    )
)
def test_token_ids_and_spans_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    *columns, offsets = codec.encode(pa.array(texts), add_ends=False)
    actual = list(zip(*(column.tolist() for column in columns)))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = [
            (piece.id, piece.begin, piece.end)
            for piece in reference.encode_as_proto(text).pieces
        ]
        assert actual[start:end] == expected, text


def test_edge_case_rows_round_trip(spark):
    ids = [1, 1, None, 2, 3, 4]
    texts = ["ﬁn 😀", "ﬁn 😀", " a\n", None, "", prose(1, 300_000)]
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    keep_columns = ["doc_id", "text", "ids", "a.b"]
    encoded_df = encode_pieces(
        make_documents_df(spark, texts, ids), model_path, keep=keep_columns
    )
    assert encoded_df.columns == [
        "doc_id",
        "text",
        "a.b",
        "n_tokens",
        "ids",
        "starts",
        "ends",
    ]

    reference = SentencePieceProcessor(model_file=model_path)
    for row in encoded_df.toArrow().to_pylist():
        assert row["ids"] == reference.encode(row["text"], add_bos=True, add_eos=True)
        assert row["n_tokens"] == len(row["ids"])
        text_bytes = row["text"].encode()
        assert (
            b"".join(text_bytes[a:b] for a, b in zip(row["starts"], row["ends"]))
            == text_bytes
        )
    assert collect_rows(decode_pieces(encoded_df, model_path)) == sort_rows(
        zip(ids, (t or "" for t in texts))
    )


def test_empty_input_returns_empty_output(spark):
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    assert encode_pieces(make_documents_df(spark, []), model_path).count() == 0
    edge_case_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [None])], "doc_id long, ids array<int>"
    )
    assert collect_rows(decode_pieces(edge_case_df, model_path)) == [
        (1, ""),
        (2, ""),
        (3, ""),
    ]
