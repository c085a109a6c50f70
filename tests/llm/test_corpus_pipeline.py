"""Test that each stage's output feeds the next. The noisy text and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.helpers import multiset, collect_multiset
from tests.llm.corpus import (
    generate_clean_rows,
    make_documents,
    prose,
    with_conflicting_columns,
)

TEXT_WITH_PII = f"{prose(60)} Write to ann@example.com today."


def run_pipeline_stages(input_df, data_dir) -> dict:
    """Run the pipeline and return each stage's output DataFrame, keyed by stage name."""
    spark = input_df.sparkSession
    input_df.write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return {
        name: spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean_rows = generate_clean_rows()
    dirty_rows = [
        (100, None, "en"),
        (101, prose(61, 300).upper(), "en"),
        (102, " ".join(map(str, range(80))), "numbers"),
        (103, clean_rows[9][1], "en"),
        (104, f"{clean_rows[9][1]} One more.", None),
        (105, TEXT_WITH_PII, None),
        clean_rows[0],
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, clean_rows + dirty_rows),
        "kept",
        "score",
        "document",
        "cluster",
    )
    *filtered_dfs, packed_df = run_pipeline_stages(input_df, tmp_path).values()

    expected_dirty_ids = [[102, 103, 104, 105, 0], [103, 104, 105, 0], [105], [105]]
    for stage_df, dirty_ids in zip(filtered_dfs, expected_dirty_ids):
        assert stage_df.dtypes == input_df.dtypes
        ids = [*range(len(clean_rows)), *dirty_ids]
        assert collect_multiset(stage_df, "doc_id", "kept") == multiset(
            *((doc_id, "given") for doc_id in ids)
        )

    expected_texts = {doc_id: text for doc_id, text, _ in clean_rows}
    expected_texts[105] = TEXT_WITH_PII.replace("ann@example.com", "[EMAIL]")
    assert collect_multiset(filtered_dfs[-1], "text", "n_chars") == multiset(
        *((t, len(t)) for t in expected_texts.values())
    )
    word_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert word_counts == {
        doc_id: len(text.split()) for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 2),
        ("language_id", 2),
        ("near_dedup", 3),
        ("pii", 4),
        ("packing", 60),
    ],
)
def test_each_stage_handles_nulls_duplicates_and_long_texts_in_isolation(
    spark, name, n_rows
):
    rows = [
        (None,) * 5,
        (1, "", "en", None, None),
        *[(2, prose(1, 30_000), None, None, None)] * 2,
    ]
    input_df = spark.createDataFrame(rows, make_documents(spark, []).schema)
    assert dict(corpus_pipeline.STAGES)[name](spark, input_df, "").count() == n_rows


def test_empty_corpus_produces_empty_outputs(spark, tmp_path):
    assert all(
        df.isEmpty()
        for df in run_pipeline_stages(make_documents(spark, []), tmp_path).values()
    )
