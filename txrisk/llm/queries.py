"""Predefined corpus queries with the signature ``query(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.decontamination import detect_contamination
from txrisk.llm.exact_dedup import find_exact_duplicates
from txrisk.llm.html_text import extract_main_text
from txrisk.llm.language_id import fit_profiles, identify_languages
from txrisk.llm.mixing import plan_mixture
from txrisk.llm.pii import BASE_PII_KINDS, detect_pii
from txrisk.llm.token_counts import count_tokens
from txrisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_host_keyword_rules,
    apply_url_rules,
)
from txrisk.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# Target share of the mixture's tokens for each domain in the labels table.
DOMAIN_TARGETS = {"prose": 0.90, "noisy": 0.07, "toxic": 0.03}

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id to keep from its exact duplicates and the group size."""
    return find_exact_duplicates(read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate that meets the targets."""
    plan_df = plan_mixture(
        read_documents(spark, data_dir),
        read_domain_labels(spark, data_dir),
        DOMAIN_TARGETS,
    )
    posterior_cols = (
        F.col("posterior")[index].alias(f"p_{domain}")
        for index, domain in enumerate(DOMAIN_TARGETS)
    )
    return plan_df.select("doc_id", "n_tokens", *posterior_cols, "rate", "copies")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over 512 tokens.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_documents(spark, data_dir), tokenizer_file)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding 25% out of training for evaluation."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        docs_df, fit_profiles(docs_df.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and overlap scores."""
    contamination_df = detect_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    metrics = ("score", "question_overlap", "answer_overlap")
    return contamination_df.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        *(
            F.coalesce(F.array_max(f"matches.{name}"), F.lit(0.0)).alias(name)
            for name in metrics
        ),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by site ``rule``, falling back to a host keyword ``pattern``."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), [*SITE_RULES, *build_host_keyword_rules()]
    )
    is_site_rule = F.col("priority") >= 0
    rule = F.when(is_site_rule, F.col("rule"))
    pattern = F.when(~is_site_rule, F.col("rule"))
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def read_domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled document's domain: toxic if flagged, else prose or noisy by quality."""
    quality = F.col("quality")
    quality_domain = F.when(quality == 1, "prose").when(quality == 0, "noisy")
    domain = F.when(F.col("toxic") == 1, "toxic").otherwise(quality_domain)
    return read_table(spark, data_dir, "labels").select(
        "doc_id", domain.alias("domain")
    )
