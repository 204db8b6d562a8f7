"""End-to-end tests for the corpus pipeline, including edge cases and empty input."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hailfare.llm.tokenizing import Vocabulary
from hailfare.storage.scratch import materialize, shared_folder
from tests.llm.build import (
    documents,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def write_labels(data_dir, toxic, count):
    labels = {"doc_id": range(count), "quality": [1] * count}
    labels["toxic"] = [int(doc_id in toxic) for doc_id in range(count)]
    schema = pa.schema(dict.fromkeys(labels, pa.int64()))
    pq.write_table(pa.table(labels, schema), data_dir / "labels.parquet")


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    # The toxic phrases, secret and low-quality text are synthetic test data.
    texts = [
        generate_text(seed, 150) + " you are a fool" * 2 * (seed < 20)
        for seed in range(100)
    ]
    texts += [
        f'{generate_text(100, 150)} token = "{"5f" * 20}"',
        generate_text(101, 30_000),
    ]
    texts += [
        texts[50],
        texts[51].replace(" ", "  ", 3),
        generate_text(102, 150).upper(),
        "",
        None,
    ]
    rows = [
        (n, text, ["en", None][n % 2], [None, "a", "b"][n % 3])
        for n, text in enumerate(texts)
    ]
    docs = make_documents_df(
        spark, [*rows, rows[60], (None, generate_text(103, 150), "en", "a")]
    )
    docs = with_conflicting_columns(
        docs, "kept", "fingerprint", "spans", "copies", "start"
    )
    write_labels(tmp_path, toxic=range(20), count=80)

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    doc_ids_by_stage, input_dtypes = [], docs.dtypes
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        doc_ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
        assert docs.dtypes == input_dtypes
    assert doc_ids_by_stage[:3] == [
        list(range(104)),
        list(range(102)),
        list(range(102)),
    ]
    assert sum(doc_id < 20 for doc_id in doc_ids_by_stage[3]) < 8
    assert sum(doc_id >= 20 for doc_id in doc_ids_by_stage[3]) >= 80

    pieces = sorted(pack_stage(spark, docs, str(tmp_path)).collect())
    assert sorted({piece.doc_id for piece in pieces}) == doc_ids_by_stage[3]
    token_ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces if piece.doc_id == 100), "<u2"
    )
    tokenizer = Tokenizer.from_str(Vocabulary.load("byte_bpe_50k.json", 0).definition)
    assert (
        tokenizer.decode(token_ids[:-1].tolist())
        == f'{generate_text(100, 150)} token = "[REDACTED]"'
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, toxic=(), count=0)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture
def calls(spark, tmp_path, monkeypatch):
    """Patch in three stub stages and return their call log. Stage n drops document ID n."""
    call_log = []

    def make_stub_stage(stage_index):
        def stage(spark, docs, sf_dir):
            call_log.append(stage_index)
            return materialize(docs).filter(f"doc_id <> {stage_index}")

        return f"drop{stage_index}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stub_stage(stage_index) for stage_index in range(3)],
    )
    documents(spark, ["a", "b", "c", "d"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return call_log


def test_run_cleans_up_intermediate_results(spark, tmp_path, calls):
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    existing_paths = set(scratch_dir.iterdir())
    assert [
        row.text for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == ["d"]
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, calls):
    def run_and_collect_texts():
        result_df = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return [row.text for row in result_df.collect()]

    assert run_and_collect_texts() == run_and_collect_texts() == ["d"] and calls == [
        0,
        1,
        2,
    ]
    (success_marker,) = tmp_path.glob("output/drop2-*/_SUCCESS")
    success_marker.unlink()
    assert run_and_collect_texts() == ["d"] and calls == [0, 1, 2, 2]
