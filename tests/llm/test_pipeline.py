from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from marquee.llm import queries
from marquee.llm.pieces import decode_pieces
from marquee.llm.queries import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from marquee.sources.scratch import checkpointed
from tests.llm.corpus import apply_random_edits, make_labelled_texts, prose
from tests.support import sort_rows, collect_rows

ITEM = prose("item", 30)


def write_input_folder(folder, texts: list[str | None], n_labels: int) -> str:
    def write_table(name: str, **columns: pa.Array) -> None:
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    ids = pa.array(range(len(texts)), pa.int64())
    char_counts = pa.array([len(text) if text else None for text in texts], pa.int64())
    write_table(
        "documents",
        doc_id=ids,
        text=pa.array(texts, pa.string()),
        score=ids,
        n_chars=char_counts,
    )
    toxic = pa.array(np.arange(n_labels) % 5 == 0).cast("int32")
    write_table("labels", doc_id=ids[:n_labels], toxic=toxic)
    write_table("benchmark", item_id=pa.array([1]), text=pa.array([ITEM]))
    return str(folder)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    labelled = make_labelled_texts(range(220))
    contaminated = f"{prose('a', 80)} {ITEM} {prose('b', 80)}"
    # The email address is fictitious.
    return [
        *labelled,
        labelled[1],
        apply_random_edits(labelled[199], 0, 1),
        contaminated,
        None,
        "ka jo@example.org lo",
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, texts) -> str:
    return write_input_folder(tmp_path_factory.mktemp("corpus"), texts, 200)


def test_each_stage_produces_expected_output(spark, folder, texts):
    docs_df = queries.read_table(spark, folder, "documents")
    input_ids = set(range(len(texts)))
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = checkpointed(stage(spark, docs_df, folder))
        assert result_df.dtypes == docs_df.dtypes
        docs_df, output_ids = result_df, {
            doc_id for (doc_id,) in collect_rows(result_df, "doc_id")
        }
        dropped_ids.append(sorted(input_ids - output_ids))
        input_ids = output_ids
    assert dropped_ids == [list(range(0, 220, 5)), [220, 221], [222], []]
    last_two_rows = collect_rows(docs_df.filter("doc_id > 222"), "text", "n_chars")
    assert last_two_rows == [(None, None), ("ka [EMAIL] lo", 13)]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    expected = sort_rows(
        (doc_id, text or "") for doc_id, text in collect_rows(docs_df, "doc_id", "text")
    )
    assert (
        collect_rows(
            decode_pieces(encoded_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
        )
        == expected
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_folder(tmp_path, [], 0)).count() == 0


def test_held_out_labels_do_not_affect_scores(spark, folder, texts, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(len(texts))]
    flipped_labels = ((np.arange(200) % 5 == 0) ^ held_out[:200]).astype(np.int32)
    flipped_folder = write_input_folder(tmp_path, texts, 200)
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": flipped_labels}),
        f"{flipped_folder}/labels.parquet",
    )
    scored_rows = collect_rows(queries.toxicity_scores(spark, folder))
    assert [row[1] for row in scored_rows] == held_out
    assert scored_rows == collect_rows(queries.toxicity_scores(spark, flipped_folder))


def test_token_and_pii_digests_match_reference(spark, folder, texts):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    digests = collect_rows(queries.piece_digests(spark, folder))
    for (_, *actual, _), text in zip(digests, texts, strict=True):
        ids = reference.encode(text or "", add_bos=True, add_eos=True)
        hash_inputs = np.array(ids, "<u4"), reference.decode(ids).encode()
        assert actual == [len(ids), *(sha256(data).hexdigest() for data in hash_inputs)]
    assert collect_rows(queries.personal_data_spans(spark, folder))[-2:] == [
        (223, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
        (224, 1, 0, 0, 0, sha256(b"email:3:17").hexdigest(), "email:3:17"),
    ]
