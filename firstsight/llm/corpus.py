"""Corpus loading and Spark helpers shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    isnotnull,
    max_by,
    struct,
    to_json,
    transform,
)

from firstsight.folders import child_path
from firstsight.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        child_path(data_dir, f"{name}.parquet")
    )


def prepare_for_text_processing(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, and cap the session's Arrow batch size unless already configured.

    Spark's default batch size is 64 MB, and both the JVM and Python hold copies of a batch for every running task.
    """
    spark = df.sparkSession
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "11m")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents.

    Among duplicates, the row whose text sorts last is kept. Rows with a null id cannot be referenced and are dropped.
    The uniqueness check reads only the id column, and no text is shuffled if the ids are already unique.
    """
    valid_docs = docs.where(isnotnull("doc_id"))
    if (
        valid_docs.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return valid_docs
    row = struct("*")
    return (
        valid_docs.groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("row"))
        .select("row.*")
    )


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately, so a job's largest step sets its peak disk usage."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        # If another thread had enabled cleanup, restoring "true" could re-enable it after that thread has finished.
        if previous_value != "true":
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once per row and pass it to ``func``. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(expr), lambda x: func(x))[0]
