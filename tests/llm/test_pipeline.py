"""Test the pipeline on a synthetic corpus with one test case per stage. The credential is fake."""

import pytest

import corpus_pipeline
from matchmart.llm.bpe import decode_token_ids
from matchmart.llm.queries import default_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = random_text(-1000, 30)


def junk(seed: int) -> str:
    return random_text(seed, 80).replace(" ", "$$$ ")


def write_corpus(spark, corpus_dir, texts: list, labels: list[tuple] = ()) -> str:
    rows = [
        (doc_id, text, None, "site", text and len(text) or None)
        for doc_id, text in enumerate(texts)
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_drops_or_redacts_flagged_documents_and_preserves_clean_ones(
    spark, tmp_path
):
    clean_texts = [random_text(seed, 2000) for seed in range(40)]
    texts_to_redact = [
        f"{random_text(50, 900)}. {BENCHMARK_ITEM}. End",
        f"{random_text(51, 90)} api_key=Zx81LmTr40PkWs93",
    ]
    texts_to_drop = [
        *map(junk, range(60, 80)),
        None,
        "too short",
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{random_text(52, 90)} {BENCHMARK_ITEM}",
    ]
    labels = [(doc_id, 1) for doc_id in range(20)] + [
        (doc_id, 0) for doc_id in range(42, 52)
    ]
    encoded_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, clean_texts + texts_to_redact + texts_to_drop, labels
        ),
    )
    decoded_texts = dict(
        encoded_df.select(
            "doc_id", decode_token_ids("token_ids", default_vocabulary())
        ).collect()
    )
    assert decoded_texts == dict(
        enumerate(
            [
                *clean_texts,
                f"{random_text(50, 900)}. […]. End",
                f"{random_text(51, 90)} api_key=[SECRET]",
            ]
        )
    )


@pytest.mark.parametrize(
    ("stage", "rows_out"), [(0, 2), (1, 5), (2, 16), (3, 16), (4, 16)]
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, rows_out):
    rows = [
        (doc_id or None, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 100_000)])
    ]
    input_df = with_conflicting_columns(table(spark, rows + rows, DOCUMENTS_SCHEMA))
    _, run_stage = corpus_pipeline.STAGES[stage]
    result_df = run_stage(spark, input_df, write_corpus(spark, tmp_path, []))
    assert len(result_df.collect()) == rows_out
    assert result_df.dtypes == input_df.dtypes or stage == 4


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
