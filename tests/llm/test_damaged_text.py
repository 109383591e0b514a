"""Test that operators read invalid UTF-8 bytes as U+FFFD, using synthetic malformed input."""

import pytest
from pyspark.sql.functions import col, lit, make_valid_utf8

from firstsight.llm.byte_pairs import encode_texts
from firstsight.llm.decontamination import flag_contaminated
from firstsight.llm.html_extraction import extract_main_text
from firstsight.llm.language_model import score_texts
from firstsight.llm.languages import identify_languages, train_language_profiles
from firstsight.llm.line_dedup import remove_repeated_runs
from firstsight.llm.near_dedup import near_duplicates
from firstsight.llm.queries import load_default_tokenizer
from firstsight.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import collect_by_id, generate_words, text_of

PASSAGE = (
    text_of(generate_words(1, 20)).encode()
    + b" caf\xe9 \xff\xfe "
    + text_of(generate_words(2, 20)).encode()
)
TEXTS = [PASSAGE, b"cut \xe2\x82\n" + PASSAGE, b"\x80", b"sound", None]

OPERATORS = {
    "encoding": lambda df: encode_texts(df, load_default_tokenizer()),
    "languages": lambda df: identify_languages(
        df, train_language_profiles(df.withColumn("lang", lit("en")))
    ),
    "decontamination": lambda df: flag_contaminated(
        df, df.withColumnRenamed("doc_id", "item_id")
    ),
    "lines": remove_repeated_runs,
    "spans": remove_repeated_spans,
    "extraction": lambda df: extract_main_text(df.withColumnRenamed("text", "html")),
    "scoring": lambda df: score_texts(df, lit(True)),
    "near copies": near_duplicates,
}


@pytest.mark.parametrize("operator", OPERATORS)
def test_invalid_utf8_gives_same_results_as_sanitized_text(spark, operator):
    raw_df = spark.createDataFrame(
        list(enumerate(TEXTS)), "doc_id bigint, text binary"
    ).coalesce(1)
    invalid_df = raw_df.withColumn("text", col("text").cast("string"))
    sanitized_df = invalid_df.withColumn("text", make_valid_utf8("text"))
    assert collect_by_id(OPERATORS[operator](invalid_df)) == collect_by_id(
        OPERATORS[operator](sanitized_df)
    )
