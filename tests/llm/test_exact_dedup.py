from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.corpora import make_documents, uses_python_workers
from txrisk.frames import create_local_df
from txrisk.llm import queries
from txrisk.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates, sha256
from txrisk.llm.statements import EXACT_DUPLICATES_SQL

LONG_TEXT = "long text " * 200_000
ROWS = [
    *[(1, "same"), (7, "same"), (3, "Same"), (4, "same "), (5, None), (6, "")],
    *[(8, LONG_TEXT + "a"), (9, LONG_TEXT + "b"), (10, LONG_TEXT + "a")],
    *[(11, "twice"), (11, "twice"), (None, "same"), (None, "nameless")],
    *[(12, "\u00e9"), (13, "e\u0301")],
]


def weak_digest(text):
    return (F.length(text) % 2).cast("string")


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.exact_dedup(spark, small_data), small_data, EXACT_DUPLICATES_SQL
    )


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_groups_by_content_despite_hash_collisions(spark, digest):
    result = find_exact_duplicates(
        make_documents(spark, ROWS), salts=3, digest=digest
    ).drop("digest")
    expected = Counter()
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected[doc_id, keep_id, len(group_ids), doc_id == keep_id] += 1
    assert Counter(map(tuple, result.collect())) == expected
    assert not uses_python_workers(result)


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_dedup_keeps_one_unmodified_row_per_text(spark, digest):
    docs = make_documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs, digest=digest)
    assert deduped_df.columns == docs.columns and not uses_python_workers(deduped_df)
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [7, 3, 4, 6, 9, 10, 11, None, 12, 13]
    )
    assert deduped_df.exceptAll(docs).isEmpty()


def test_preserves_null_text_and_breaks_ties_on_other_columns(spark):
    rows = [
        (1, "", "a"),
        (2, None, "a"),
        (3, "tie", "a"),
        (3, "tie", "b"),
        (3, "tie", None),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    first, second = (
        set(drop_exact_duplicates(df).collect()) for df in (docs, docs.repartition(4))
    )
    assert first == second and len(first) == 2 and (2, None, "a") in first


def test_hot_key_forms_single_duplicate_group(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id)) AS text"
    )
    duplicate_groups = (
        find_exact_duplicates(docs)
        .where("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert duplicate_groups.collect() == [(29_997, 10_000, 10_000)]


@pytest.mark.parametrize("salts", [64, 200])
def test_salting_spreads_hot_key_across_partitions_without_aqe(spark, salts):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.range(8_000).selectExpr("id AS doc_id", "'hot' AS text")
    result_rows = (
        find_exact_duplicates(docs, salts)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.doc_id for row in result_rows) == list(range(8_000))
    assert {(row.keep_id, row.group_size) for row in result_rows} == {(7_999, 8_000)}
    assert max(Counter(row.task for row in result_rows).values()) < 8_000 / 3


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
