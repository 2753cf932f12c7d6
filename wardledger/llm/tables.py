"""Reader for the corpus tables in a data directory.

`documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic), `benchmark` (item_id,
text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession

from wardledger.sources.shipping import ship_library
from wardledger.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, shipping the library to the executors so they can run the operators."""
    ship_library(spark)
    return spark.read.parquet(table_path(data_dir, name))
