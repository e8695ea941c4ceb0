from __future__ import annotations

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from marquee.llm import word_cache
from marquee.llm.byte_bpe import TextEncoder
from marquee.llm.plane_files import PlaneReader, PlaneWriter
from marquee.llm.queries import BYTE_BPE_FILE, resolve_tokenizer_path
from marquee.llm.token_store import read_manifest, read_token_store, write_token_store
from tests.llm.corpus import EDGE_CASE_FRAGMENTS, make_documents_df, prose


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts, pa.string()))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_word_cache_eviction_preserves_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(word_cache, "_MOST_BYTES", 200)
    for seed in range(4):
        assert_same_ids(encoders, [prose(seed, 300), "x" * 500])


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.just(0)), st.sampled_from([1, 8]), st.data()
)
def test_plane_file_round_trips_any_range(ids, plane_bits, data):
    sink = pa.BufferOutputStream()
    writer = PlaneWriter(sink, 5, plane_bits)
    writer.add(pa.array([7]), np.array(ids, np.uint32), np.array([0, len(ids)]))
    writer.finish()
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        PlaneReader(pa.BufferReader(sink.getvalue())).read(start, end).tolist()
        == ids[start:end]
    )
    with pytest.raises(ValueError):
        PlaneReader(pa.BufferReader(sink.getvalue()[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_store_contains_all_documents_in_id_order(spark, tmp_path, plane_bits):
    rows = [
        (-3, None),
        (0, ""),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (5, prose("long", 400_000)),
    ]
    rows += [
        *((n, prose(n, n)) for n in range(6, 60)),
        (None, "no id <|endoftext|> at all"),
    ]
    ids, texts = zip(*rows)
    documents_df = make_documents_df(spark, texts[::-1], ids[::-1])
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE)
    write_token_store(
        documents_df, str(tmp_path), tokenizer_path, 0, 1000, plane_bits, file_ids=100
    )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "000000-0000-lost.planes").write_bytes(b"cut off")

    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    expected_ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    actual = (
        read_token_store(spark, str(tmp_path)).toArrow().sort_by("start").to_pydict()
    )
    assert actual == {
        "doc_id": list(ids),
        "start": list(accumulate(map(len, expected_ids[:-1]), initial=0)),
        "n_tokens": list(map(len, expected_ids)),
        "ids_crc32": [
            zlib.crc32(np.array(token_ids, "<u4")) for token_ids in expected_ids
        ],
        "ids": expected_ids,
    }
    assert read_manifest(spark, str(tmp_path)).filter("sequence > 0").count() > 0


def test_empty_store_has_no_rows_and_rejects_overwrite(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE_FILE),
    )
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException):
        write_token_store(
            make_documents_df(spark, ["a"]),
            str(tmp_path),
            resolve_tokenizer_path(BYTE_BPE_FILE),
        )
