"""Tests for resuming the pipeline, using lightweight stub stages that record their calls."""

import pytest

import corpus_pipeline
from tests.llm.made_up import documents
from tests.support import assert_rows


def test_restart_reruns_only_incomplete_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    calls, failing_stages = [], {"second"}

    def make_drop_stage(name: str, doc_id: int):
        def stage(spark, docs, folder):
            calls.append(name)
            if name in failing_stages:
                raise OSError("a failure made up for the test")
            return docs.filter(docs.doc_id != doc_id)

        return name, stage

    def append_documents(*doc_ids: int):
        docs_df = documents(spark, [(doc_id, "some words") for doc_id in doc_ids])
        docs_df.write.parquet(f"{tmp_path}/documents.parquet", mode="append")

    def run_pipeline(output_name: str):
        calls.clear()
        return corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/{output_name}", f"{tmp_path}/work"
        ).select("doc_id")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_drop_stage("first", 1),
            make_drop_stage("second", 2),
            make_drop_stage("last", 3),
        ],
    )
    append_documents(1, 2, 3, 4)
    with pytest.raises(OSError, match="made up"):
        run_pipeline("resumed")
    failing_stages.clear()
    assert_rows(run_pipeline("resumed"), [(4,)])
    assert calls == ["second", "last"]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/work/first/*/*").select("doc_id"),
        [(2,), (3,), (4,)],
    )

    (success_marker,) = tmp_path.glob("work/second/*/*/_SUCCESS")
    success_marker.unlink()
    uncommitted_files = set(success_marker.parent.iterdir())
    assert_rows(run_pipeline("rewritten"), [(4,)])
    assert (
        calls == ["second", "last"]
        and set(success_marker.parent.iterdir()) == uncommitted_files
    )

    append_documents(5)
    with pytest.raises(FileExistsError):
        run_pipeline("resumed")
    assert calls == []
    assert_rows(run_pipeline("extended"), [(4,), (5,)])
    assert calls == ["first", "second", "last"]
