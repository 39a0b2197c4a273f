"""Reader for a corpus: a directory of the Parquet tables used by the named corpus queries.

* ``documents``: ``doc_id``, ``text`` and any extra columns.
* ``labels``: ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``, for a subset of documents.
* ``pages``: ``page_id``, ``url`` and ``html``.
* ``embeddings``: ``vec_id`` and ``embedding``.
"""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from the corpus in ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")
