"""Training corpus pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage consumes the previous stage's output. ``sf_dir`` is the corpus directory, with the tables ``documents``,
``labels`` and ``benchmark``. The filtering stages preserve their input columns, regardless of name, and an empty
input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from firstsight.llm.byte_pairs import encode_and_decode
from firstsight.llm.corpus import prepare_for_text_processing, read_table
from firstsight.llm.decontamination import drop_contaminated
from firstsight.llm.exact_dedup import drop_exact_duplicates
from firstsight.llm.near_dedup import drop_near_duplicates
from firstsight.llm.queries import train_default_quality_model, load_default_tokenizer
from firstsight.scratch import make_scratch_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Without labels, keep all rows.

    Each row is classified by its text alone, and null text is treated as empty.
    """
    return prepare_for_text_processing(docs).where(
        train_default_quality_model(spark, sf_dir).accepts()
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest id.

    Null text is treated as empty. Duplicate ids are reduced to one row, and rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id.

    Texts with no words are all kept. Duplicate ids are reduced to one row, and rows with a null id are dropped.
    """
    return drop_near_duplicates(prepare_for_text_processing(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Rows that share an id, including a null id, are kept or dropped as a group.
    """
    return drop_contaminated(
        prepare_for_text_processing(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, treating null text as empty.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless`` (whether decoding reproduces the text).
    """
    texts = prepare_for_text_processing(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    )
    return encode_and_decode(texts, load_default_tokenizer()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == col("text").cast("binary")).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each result is written to the shared checkpoint directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = make_scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
