import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents,
    get_physical_plan,
    random_text,
    read_table_rows,
)
from txrisk.errors import OptionError
from txrisk.llm import queries
from txrisk.llm.token_counts import BytePairModel, count_tokens

TEXT_FRAGMENTS = [
    "a",
    "aa",
    " ",
    "\n",
    "\t",
    "'s",
    "'",
    "=",
    "-",
    "0",
    "é",
    "語",
    "🙂",
    "\x1c",
    "\x85",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def model(tokenizer_file):
    return BytePairModel.read(tokenizer_file)


@pytest.fixture(scope="module")
def library_counts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_counts_match_tokenizers_library(model, library_counts, texts):
    assert model.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_match_tokenizers_library_across_code_points(model, library_counts):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(code)}'s" for code in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    assert model.count(pa.array(texts)).to_pylist() == library_counts(texts)


def test_counts_edge_case_rows_without_truncation(
    spark, tokenizer_file, library_counts
):
    long_word = random_text(1, 5_000).replace(" ", "")
    texts = [
        None,
        "",
        "a" * 100_001,
        long_word,
        random_text(2, 200_000),
        " x" * 512,
        " x" * 513,
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, "twice"), (9, "twice")]
    result = count_tokens(make_documents(spark, rows), tokenizer_file).collect()
    expected = [
        (doc_id, len((text or "").encode()), count, count > 512)
        for (doc_id, text), count in zip(
            rows, library_counts(text for _, text in rows), strict=True
        )
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_query_counts_tokens_for_all_documents_without_shuffle(
    spark, tiny_data, library_counts
):
    docs = read_table_rows(tiny_data, "documents")
    result_df = queries.token_counts(spark, tiny_data)
    counts = {row.doc_id: row.n_tokens for row in result_df.collect()}
    assert [counts[doc["doc_id"]] for doc in docs] == library_counts(
        doc["text"] for doc in docs
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert count_tokens(make_documents(spark, []), tokenizer_file).collect() == []


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(OptionError):
        BytePairModel.read(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
