"""Read small text files, such as rules and configs, in any encoding from any file system Spark supports."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

DEFAULT_ENCODING = "utf-8"
FILE_SIZE_LIMIT = 16 << 20


def read_text_file(
    spark: SparkSession, path: str, encoding: str = DEFAULT_ENCODING
) -> str:
    """Read a single file as a string. Decoding is done in Python because Spark supports only a few encodings."""
    content = when(col("length") <= FILE_SIZE_LIMIT, col("content"))
    file_contents = [
        row[0]
        for row in spark.read.format("binaryFile").load(path).select(content).take(2)
    ] or [b""]
    if len(file_contents) > 1 or file_contents[0] is None:
        raise ValueError(
            f"{path} must be a single file of at most {FILE_SIZE_LIMIT} bytes"
        )
    return file_contents[0].decode(encoding)
