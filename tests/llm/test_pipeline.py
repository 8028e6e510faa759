"""Corpus pipeline tests. All documents, including the low-quality and toxic ones, are synthetic."""

import pytest

from corpus_pipeline import STAGES, run
from playshelf.llm.__main__ import main
from playshelf.llm.queries import JOBS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, collect_tuples

BENCHMARK_ITEM = prose(9000, 40)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    clean = [prose(n, 120) for n in range(80)]
    low_quality = [prose(n).replace(" ", "$$$ ") for n in range(100, 125)]
    toxic = [
        f"{prose(n, 40)} blockhead {prose(n + 50, 40)} blockhead"
        for n in range(200, 225)
    ]
    texts = [
        *clean,
        *low_quality,
        *toxic,
        clean[3],
        clean[4].upper(),
        f"{prose(300)} {BENCHMARK_ITEM} {prose(301)}",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(n, text, "xx", "web", len(text)) for n, text in enumerate(texts)],
        labels=[
            (n, int(text not in low_quality), int(text in toxic))
            for n, text in enumerate(texts)
        ],
        benchmark=[(1, BENCHMARK_ITEM), (2, None), (3, prose(9001, 30))],
    )


def test_only_clean_documents_are_packed(spark, corpus):
    assert {
        doc_id for (doc_id,) in collect_tuples(run(spark, corpus).select("doc_id"))
    } == set(range(80))


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows(spark, corpus, name, stage):
    rows = [
        (n, text, None, None, None)
        for n, text in enumerate([prose(7, 50_000), *EDGE_CASE_TEXTS])
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, *rows[1:], (None,) * 5], SCHEMAS["documents"])
    )
    result_df = stage(spark, docs_df, corpus)
    assert name == "packing" or result_df.schema == docs_df.schema
    assert (0,) in collect_tuples(result_df.select("doc_id"))


@pytest.mark.parametrize("job", [run, *JOBS.values()])
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


def test_cli_runs_job_and_writes_output(spark, corpus, tmp_path):
    main(["benchmark_leaks", corpus, f"{tmp_path}/leaks"])
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/leaks").select("doc_id", "item_id")
    ) == [(132, 1)]
