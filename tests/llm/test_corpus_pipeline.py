import pytest

import corpus_pipeline
from tests.llm.corpora import (
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from txrisk.frames import create_local_df
from txrisk.llm.scratch import stored

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# A synthetic benchmark item, and synthetic documents with cases for each filter stage to drop.
BENCHMARK_ITEM = random_text("item", 30)
TEXTS = {
    **{n: random_text(n, 200) + (" ### $$$" if n % 5 == 0 else "") for n in range(40)},
    **{100: None, 101: "", 102: "12 345"},
    103: random_text(1, 200),
    104: replace_random_words(random_text(2, 200), 1, 1),
    105: f"{random_text(105, 100)} {BENCHMARK_ITEM}",
    106: random_text(106, 30_000),
    None: random_text("nameless", 200),
}


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n % 5 > 0), 0) for n in range(30)] + [
        (None, None, None),
        (31, None, None),
    ]
    create_local_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    rows = [
        (n, text, None if n == 7 else "xx", None, None) for n, text in TEXTS.items()
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, [*rows, rows[3]], DOCUMENT_SCHEMA)
    )
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in filter_stages:
        filtered_df = stored(stage(spark, docs, folder), name)
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        dropped_ids[name], docs = (
            sorted(row.doc_id for row in docs.exceptAll(filtered_df).collect()),
            filtered_df,
        )
    assert dropped_ids == {
        "language_id": [100, 101, 102],
        "exact_dedup": [1, 3],
        "near_dedup": [104],
        "decontamination": [105],
    }
    resampled_rows = mixing_stage(spark, docs, folder).collect()
    assert all(
        row.text == TEXTS[row.doc_id] and row.copy_no < row.rate
        for row in resampled_rows
    )
    assert len({row.rate for row in resampled_rows}) > 1


def test_pipeline_handles_empty_corpus(spark, folder):
    create_local_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "rate",
        "copy_no",
    ]
    assert result.isEmpty()
