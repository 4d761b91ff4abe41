"""Test the pipeline end to end on the sample dataset with injected synthetic cases."""

from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.made_up import create_documents_df, read_rows
from twinledger.llm import __main__ as command_line
from twinledger.sinks.stored_table import StoredTable

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input(spark, tiny, data_dir, rows):
    create_documents_df(spark, rows, SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.read.parquet(f"{tiny}/benchmark.parquet").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def run(spark, tiny, data_dir, rows):
    """Run the pipeline on the given rows and return the collected output of each stage."""
    write_input(spark, tiny, data_dir, rows)
    pieces = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out").collect()
    return [
        *(
            spark.read.parquet(f"{data_dir}/out/{name}").collect()
            for name, _ in corpus_pipeline.STAGES[:-1]
        ),
        pieces,
    ]


@pytest.fixture(scope="module")
def rows(tiny):
    sample_rows = read_rows(
        tiny, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    words = " ".join(
        text for _, text, language, *_ in sample_rows if language == "en"
    ).split()[::-1]
    (benchmark_text,), long_text = read_rows(tiny, "benchmark", "text")[0], " ".join(
        words
    )
    injected_rows = [
        (1000, None),
        (1006, ""),
        (1001, "12 34 ..."),
        (1002, f"{long_text}  "),
        (1003, long_text),
        (1004, f"{long_text} more"),
        (1005, " ".join([*words[:900:3], benchmark_text])),
        *[(None, " ".join(words[:900:2]))] * 2,
    ]
    return [
        *sample_rows,
        *((doc_id, text, None, None, None) for doc_id, text in injected_rows),
    ]


@pytest.fixture(scope="module")
def stages(spark, tiny, rows, tmp_path_factory):
    return run(spark, tiny, tmp_path_factory.mktemp("pipeline"), rows)


def test_each_stage_removes_expected_injected_rows(stages):
    remaining_ids = [
        Counter(
            row.doc_id
            for row in stage_output
            if row.doc_id is None or row.doc_id >= 1000
        )
        for stage_output in stages[:4]
    ]
    assert remaining_ids == [
        Counter([1002, 1003, 1004, 1005, None, None]),
        Counter([1002, 1004, 1005, None]),
        Counter([1002, 1005, None]),
        Counter([1002, None]),
    ]


def test_filters_pass_valid_rows_through_unchanged(spark, tiny, rows, stages):
    input_rows = create_documents_df(spark, rows, SCHEMA).collect()
    for stage_input, stage_output in zip([input_rows, *stages], stages[:4]):
        assert (
            Counter(stage_output) <= Counter(stage_input)
            and stage_output[0].__fields__ == input_rows[0].__fields__
        )
    identified, exact_deduped, near_deduped, decontaminated, _ = stages
    benchmark_texts = [text for (text,) in read_rows(tiny, "benchmark", "text")]
    assert len(identified) == len(rows) - 3
    assert len(exact_deduped) == len(
        {re.sub(r"[ \t-\r]", "", row.text) for row in identified}
    )
    assert Counter(decontaminated) == Counter(
        row
        for row in near_deduped
        if not any(text in row.text for text in benchmark_texts)
    )


def test_packs_all_remaining_documents(stages, word_bpe, library_ids):
    *_, decontaminated, pieces = stages
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        row.doc_id: len(library_ids(word_bpe, row.text)) + 1 for row in decontaminated
    }


def test_rerun_resumes_from_failed_stage(
    spark, tiny, rows, stages, tmp_path, monkeypatch
):
    def make_flaky_stage(name, stage):
        def fail_on_first_call(spark, docs, data_dir):
            calls.append(name)
            return (
                stage(spark, docs, data_dir)
                if calls.count(name) > 1
                else docs.selectExpr("int(raise_error('cut'))")
            )

        return name, fail_on_first_call

    calls = []
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_flaky_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    write_input(spark, tiny, tmp_path, rows)
    for _ in stage_names:
        with pytest.raises(Exception, match="cut"):
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert Counter(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    ) == Counter(stages[-1])
    assert calls == [name for name in stage_names for _ in range(2)]


def test_handles_empty_input(spark, tiny, tmp_path):
    assert run(spark, tiny, tmp_path, []) == [[]] * 5


def test_cli_runs_job(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["archived-pages", "--data", tiny, "--out", str(tmp_path)])
    result_df = StoredTable(spark, f"{tmp_path}/results/archived_pages").read()
    assert result_df.count() == len(read_rows(tiny, "pages", "page_id")) and any(
        tmp_path.glob("archives/*.warc.gz")
    )
