import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_documents,
    get_physical_plan,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.frames import create_local_df
from txrisk.llm import queries
from txrisk.llm.language_id import (
    HypervectorEncoder,
    fit_profiles,
    identify_languages,
    filter_known_languages,
)

SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for two synthetic languages.
SYLLABLES = {"aa": "ta ra na ka sa ma".split(), "ii": "ich lin gif wis pil zig".split()}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, random_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(9)
    ]
    rows += [(None, None, "aa"), (1, "12 34", "digits"), (2, "unlabelled words", None)]
    return with_conflicting_columns(create_local_df(spark, rows, SCHEMA))


@pytest.fixture(scope="module")
def profiles(labelled):
    return fit_profiles(labelled)


def test_bundle_equals_sum_of_trigram_hypervectors():
    encoder = HypervectorEncoder(dimensions=128)
    texts = ["Añb,  a-b 7 ab", "", "語x", "".join(map(chr, range(0x4E00, 0x5A00)))]
    bundles = encoder.bundle(pa.array(texts), np.arange(len(texts)))
    for text, bundle in zip(texts, bundles, strict=True):
        code_points = np.array(
            [ord(letter) for letter in re.sub(r"[\W\d]+", "\0", f" {text.lower()} ")],
            np.uint64,
        )
        vectors = 1 - 2 * encoder.letter_bits(code_points).astype(int)
        trigrams = (
            vectors[:-2]
            * np.roll(vectors[1:-1], 1, axis=1)
            * np.roll(vectors[2:], 2, axis=1)
        )
        assert (bundle == trigrams.sum(axis=0)).all()


def test_identifies_language_of_held_out_documents(spark, small_data):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(small_data, "documents")
    }
    rows = queries.language_id(spark, small_data).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, random_text(n, 30), "secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "open")
        for n in range(40)
    ]
    create_local_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row.lang_pred for row in queries.language_id(spark, str(tmp_path)).collect()
    } == {"open"}


def test_prototypes_are_independent_of_partitioning(labelled, profiles):
    assert profiles.languages == ("aa", "ii")
    assert (
        fit_profiles(labelled.repartition(5)).prototypes == profiles.prototypes
    ).all()


def test_handles_edge_cases_and_classifies_on_full_text(spark, profiles):
    mixed_language_text = (
        random_text(1, 20_000, SYLLABLES["aa"])
        + " "
        + random_text(2, 200_000, SYLLABLES["ii"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "42 + 1 = ?"),
        (4, mixed_language_text),
        (None, "tarana"),
        (6, "gifwis"),
        (6, "gifwis"),
    ]
    result = identify_languages(make_documents(spark, rows), profiles).collect()
    assert len(result) == len(rows)
    assert {row.doc_id: row.lang_pred for row in result} == {
        1: "und",
        2: "und",
        3: "und",
        4: "ii",
        None: "aa",
        6: "ii",
    }
    assert all((row.score == 0) == (row.lang_pred == "und") for row in result)


def test_breaks_language_ties_alphabetically(spark):
    docs = create_local_df(
        spark, [(1, "same words", "zz"), (2, "same words", "bb")], SCHEMA
    )
    assert {
        row.lang_pred for row in identify_languages(docs, fit_profiles(docs)).collect()
    } == {"bb"}


def test_filter_drops_texts_without_letters_or_in_unknown_scripts(spark, profiles):
    cyrillic_text = random_text(3, 80, "да не ко му ли".split())
    docs = make_documents(
        spark,
        [
            (1, random_text(50, 8, SYLLABLES["aa"])),
            (2, None),
            (3, "123"),
            (4, cyrillic_text),
        ],
    )
    filtered_df = filter_known_languages(docs, profiles)
    assert get_physical_plan(filtered_df).count("over_slices(") == 1
    assert filtered_df.collect() == docs.where("doc_id = 1").collect()


def test_predicts_undetermined_without_training_data(spark):
    empty_profiles = fit_profiles(create_local_df(spark, [], SCHEMA))
    assert identify_languages(
        make_documents(spark, [(1, "words")]), empty_profiles
    ).collect() == [(1, "und", 0.0)]
    assert identify_languages(make_documents(spark, []), empty_profiles).collect() == []


def test_filter_keeps_all_texts_with_letters_when_corpus_is_unlabelled(spark):
    docs = create_local_df(
        spark, [(1, "words", None), (2, None, None), (3, "123", None)], SCHEMA
    )
    assert filter_known_languages(docs, fit_profiles(docs)).collect() == [
        (1, "words", None)
    ]
