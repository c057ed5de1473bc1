"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last are filters that preserve the input schema. Handling of nulls, empty texts, ties
and duplicate rows is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.decontamination import drop_contaminated
from txrisk.llm.exact_dedup import drop_exact_duplicates
from txrisk.llm.language_id import fit_profiles, filter_known_languages
from txrisk.llm.mixing import resample_documents
from txrisk.llm.near_dedup import drop_near_duplicates
from txrisk.llm.queries import DOMAIN_TARGETS, read_documents, read_domain_labels
from txrisk.llm.scratch import stored
from txrisk.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return filter_known_languages(docs, fit_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ``doc_id``."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def domain_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so the domains in ``labels`` meet their target weights."""
    return resample_documents(docs, read_domain_labels(spark, sf_dir), DOMAIN_TARGETS)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("domain_mixing", domain_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
