"""Helpers for building small test corpora. All generated texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.frames import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = tuple(
    """answer block class_id copies digest features group key kept matches node prediction question
    rate row salt score segment spans token tokens winner""".split()
)

_SYLLABLES = (
    "ba be bi bo bu da de di do du ka ke ki ko ku la le li lo lu ma me mi mo mu".split()
)


def random_text(
    seed: int | str, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate a text of random words; texts with different seeds have negligible overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split a text into lower-case words."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one that needs quoting."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.b"))
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows with conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet test table as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether evaluating the DataFrame would run Python code on the executors."""
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
