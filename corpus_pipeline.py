"""Pipeline that turns raw documents into packed training sequences.

Cheap per-document filters run first to reduce the input to the deduplication stages. Each stage
takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and all but the last
preserve the input columns, whatever their names. Texts are never truncated, ties are broken by the
smallest id, and every stage accepts an empty DataFrame.

Run it as ``spark-submit corpus_pipeline.py <corpus> <output>``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from eventmart import build_session
from eventmart.llm import line_dedup, packing, quality_rules, simhash_dedup, toxicity
from eventmart.llm.dataset import read_table
from eventmart.llm.tokenizing import DocumentEncoder, tokenizer_file
from eventmart.sources import scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus's labelled documents.

    Rows are classified by text only, so null and empty texts, null ids and duplicate rows are kept.
    """
    training_tables = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train(*training_tables).drop_toxic(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail any quality rule. Null and empty texts are dropped as too short."""
    return quality_rules.drop_rejected(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and recompute ``n_chars`` if it is present.

    All rows are kept, including those whose text is null or becomes empty.
    """
    nested_docs = docs.select("doc_id", "text", struct("*").alias("row"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    return (
        line_dedup.drop_repeated_lines(nested_docs)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Texts with no words count as duplicates of each other."""
    return simhash_dedup.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per segment of the packed sequences, with its token ids and their checksum.

    Each input row is packed as one document. A null or empty text yields only the end token.
    """
    encoder = DocumentEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1)
    segments = packing.explode_pieces(packing.pack(docs, encoder))
    return segments.withColumn("ids_crc32", crc32("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and read back for the next
    stage, so losing an executor only reruns its own tasks. At most two results are on disk at once.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_slot = scratch.MaterializationSlot()
    for _, stage in STAGES:
        with scratch.scope():
            docs = checkpoint_slot.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
