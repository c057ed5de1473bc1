import math
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_documents,
    replace_random_words,
    get_physical_plan,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from txrisk.frames import create_local_df
from txrisk.llm import bm25, queries
from txrisk.llm.bm25 import K1, B, Bm25Index
from txrisk.llm.decontamination import (
    DecontaminationOptions,
    drop_contaminated,
    detect_contamination,
)
from txrisk.llm.texts import RaggedSequences, hash_words

# Synthetic benchmark items.
QUESTION = random_text("question", 24)
ANSWER = random_text("answer", 8)
BENCHMARK_ITEMS = [
    (0, f"{QUESTION}? {ANSWER}."),
    *((n, random_text(f"item{n}", 10 + n)) for n in range(1, 40)),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def collect_matched_items(df) -> dict:
    return {
        row.doc_id: [match.item_id for match in row.matches]
        for row in df.collect()
        if row.contaminated
    }


def brute_force_scores(items: list[str], passages: list[str]) -> dict:
    item_term_freqs = [Counter(split_words(item)) for item in items]
    doc_freq = Counter(word for term_freqs in item_term_freqs for word in term_freqs)
    mean_length = sum(term_freqs.total() for term_freqs in item_term_freqs) / len(items)
    scores = {}
    for item_idx, term_freqs in enumerate(item_term_freqs):
        length_norm = K1 * (1 - B + B * term_freqs.total() / mean_length)
        idf = {
            word: math.log(
                1 + (len(items) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            for word in term_freqs
        }
        impacts = {
            word: idf[word] * tf * (K1 + 1) / (tf + length_norm)
            for word, tf in term_freqs.items()
        }
        for passage_idx, passage in enumerate(passages):
            score = sum(impacts.get(word, 0) for word in set(split_words(passage)))
            scores[passage_idx, item_idx] = score / sum(impacts.values())
    return scores


@pytest.mark.parametrize("trailing_share", [0.0, bm25.TRAILING_SHARE, 0.99])
@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_pruned_search_matches_brute_force(threshold, trailing_share, monkeypatch):
    monkeypatch.setattr(bm25, "_ENTRIES_AT_ONCE", 500)
    monkeypatch.setattr(bm25, "TRAILING_SHARE", trailing_share)
    syllables = "ba di ko lu".split()
    items = [random_text(n, 3 + n % 20, syllables) for n in range(70)]
    passages = (
        [random_text(-n, n, syllables) for n in range(80)]
        + items[::9]
        + ["unknown words"]
    )
    index = Bm25Index.build(hash_words(pa.array(items)), threshold)
    query_hashes = hash_words(pa.array(passages))
    hits = index.search(
        RaggedSequences(index.terms_of(query_hashes.values), query_hashes.lengths)
    )
    expected = {
        pair: score
        for pair, score in brute_force_scores(items, passages).items()
        if score >= threshold - 1e-9
    }
    assert expected
    scores = {(query, item): score for query, item, score in zip(*hits, strict=True)}
    assert scores == pytest.approx(expected)


def test_terms_common_to_all_items_have_empty_posting_lists():
    common_prefix = "which of the following is"
    items = hash_words(
        pa.array([f"{common_prefix} {random_text(n, 20)}" for n in range(500)])
    )
    index = Bm25Index.build(items, 0.3)
    terms = index.terms_of(hash_words(pa.array([common_prefix])).values)
    assert (index.term_offsets[terms + 1] == index.term_offsets[terms]).all()
    query_ids, item_ids, scores = index.search(
        RaggedSequences(index.terms_of(items.values), items.lengths)
    )
    assert scores[query_ids == item_ids] == pytest.approx([1.0] * 500)


def test_detects_item_at_every_offset(spark):
    rows = [
        (n, f"{random_text(n, n)} {BENCHMARK_ITEMS[39][1]} {random_text(-n, 250 - n)}")
        for n in range(251)
    ]
    assert collect_matched_items(
        detect_contamination(make_documents(spark, rows), make_benchmark(spark))
    ) == {n: [39] for n in range(251)}


@pytest.mark.parametrize(
    "options",
    [DecontaminationOptions(), DecontaminationOptions(shard_bytes=3_000)],
    ids=["one", "shards"],
)
def test_verifies_matches_by_overlap_and_handles_edge_cases(spark, options):
    rows = [
        (1, f"{random_text(1, 300)} {QUESTION.upper()}!!\n{ANSWER}"),
        (2, replace_random_words(BENCHMARK_ITEMS[35][1], 1, 3)),
        (3, f"{QUESTION} {random_text(3, 50)}"),
        (4, " ".join(reversed(BENCHMARK_ITEMS[30][1].split()))),
        (5, f"{random_text(5, 40)} {ANSWER}"),
        (
            6,
            f"{BENCHMARK_ITEMS[9][1]} {random_text(6, 200_000)} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[2][1]}",
        ),
        *[
            (7, None),
            (8, ""),
            (9, "too short"),
            (None, BENCHMARK_ITEMS[4][1]),
            (10, BENCHMARK_ITEMS[5][1]),
            (10, BENCHMARK_ITEMS[5][1]),
        ],
    ]
    docs = make_documents(spark, rows)
    items = make_benchmark(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[5], (50, None), (51, "too short")]
    )
    result = detect_contamination(docs, items, options)
    assert result.count() == len(rows)
    assert collect_matched_items(result) == {
        1: [0],
        2: [35],
        3: [0],
        6: [2, 9],
        None: [4],
        10: [5],
    }
    clean_df = drop_contaminated(docs, items, options)
    assert clean_df.columns == docs.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [4, 5, 7, 8, 9]


def test_detects_either_half_of_long_item(spark):
    halves = {}
    for item_id, text in BENCHMARK_ITEMS[16:]:
        words = text.split()
        halves[item_id], halves[-item_id] = (
            words[: len(words) // 2],
            words[len(words) // 2 :],
        )
    docs = make_documents(
        spark, ((doc_id, " ".join(half)) for doc_id, half in halves.items())
    )
    assert collect_matched_items(detect_contamination(docs, make_benchmark(spark))) == {
        n: [abs(n)] for n in halves
    }


def test_computes_question_and_answer_overlap_separately(spark):
    items = create_local_df(
        spark, [(1, QUESTION, ANSWER)], "item_id bigint, question string, answer string"
    )
    half_answer = " ".join(ANSWER.split()[:4])
    docs = make_documents(spark, [(1, QUESTION), (2, f"{QUESTION} {half_answer}")])
    overlaps = {
        row.doc_id: row.matches[0][2:]
        for row in detect_contamination(docs, items).collect()
    }
    assert overlaps == {1: (1.0, 0.0), 2: (1.0, 0.5)}


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, small_data
):
    def normalize_text(row):
        return f" {' '.join(split_words(row['text']))} "

    items = [normalize_text(item) for item in read_table_rows(small_data, "benchmark")]
    texts = {
        doc["doc_id"]: normalize_text(doc)
        for doc in read_table_rows(small_data, "documents")
    }
    result = queries.decontamination(spark, small_data)
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.contaminated for row in result.collect()} == expected
    assert any(expected.values()) and "Exchange" not in get_physical_plan(result)


def test_empty_inputs_report_no_contamination(spark):
    assert (
        detect_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    assert detect_contamination(
        make_documents(spark, [(1, QUESTION)]), make_benchmark(spark, [])
    ).collect() == [(1, False, [])]
