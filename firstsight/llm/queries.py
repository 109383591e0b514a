"""Queries that run each operator on a full table in a corpus directory, using production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from firstsight.llm.byte_pairs import Tokenizer, read_ranks, encode_and_decode
from firstsight.llm.corpus import prepare_for_text_processing, in_fold, read_table
from firstsight.llm.decontamination import flag_contaminated
from firstsight.llm.exact_dedup import find_exact_duplicates
from firstsight.llm.html_extraction import extract_main_text
from firstsight.llm.language_model import score_texts
from firstsight.llm.languages import identify_languages, train_language_profiles
from firstsight.llm.line_dedup import remove_repeated_runs
from firstsight.llm.near_dedup import near_duplicates
from firstsight.llm.quality import QUALITY_THRESHOLD, QualityModel, train_quality_model
from firstsight.llm.substring_dedup import remove_repeated_spans

RANK_FILE = "byte_bpe_50k.tiktoken"
# (held-out fold, number of folds) for each model. The held-out fold is excluded from training and used for evaluation.
QUALITY_FOLD = (2, 4)
LANGUAGE_FOLD = (1, 3)
LIKELIHOOD_FOLD = (2, 7)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_for_text_processing(read_table(spark, data_dir, "documents"))


def train_default_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the corpus's labels, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(*QUALITY_FOLD))
    return train_quality_model(
        read_documents(spark, data_dir), labels.withColumnRenamed("quality", "label")
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50,000-token byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(
        read_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets the quality threshold."""
    scored = train_default_quality_model(spark, data_dir).scored(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", predicted
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_and_decode(docs, load_default_tokenizer(tokenizer_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and its per-language spans."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*LANGUAGE_FOLD)
    labelled = identify_languages(
        docs.select("doc_id", "text"), train_language_profiles(docs.where(~held_out))
    )
    return labelled.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus from each document."""
    return remove_repeated_runs(read_documents(spark, data_dir))


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans duplicated from earlier documents and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir))
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each web page."""
    extracted = extract_main_text(
        prepare_for_text_processing(read_table(spark, data_dir, "pages"))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under trigram and unigram models trained on the corpus."""
    held_out = in_fold(*LIKELIHOOD_FOLD)
    scored = score_texts(read_documents(spark, data_dir), trains=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep."""
    return near_duplicates(read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag the document to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
