"""Queries that run each corpus operator on a full table and return a compact, verifiable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    format_string,
    greatest,
    sha2,
    size,
)

from eventmart.llm import (
    bpe,
    embedding_dedup,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    token_records,
    toxicity,
    warc,
)
from eventmart.llm.dataset import read_table
from eventmart.llm.tokenizing import DocumentEncoder, tokenizer_file
from eventmart.sources import scratch

_BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on two thirds of the labels.

    The remaining third of the documents is marked ``held_out`` for model evaluation.
    """
    docs = read_table(spark, sf_dir, "documents")
    model = quality_classifier.train(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.from_file(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids_string = concat_ws(" ", col("token_ids").cast("array<string>"))
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base measures, whether it fails a base rule, and whether it's kept."""
    docs = read_table(spark, sf_dir, "documents")
    evaluated = quality_rules.apply_rules(docs, report=_BASE_MEASURES)
    base_failed = greatest(
        *(rule.rejects(evaluated) for rule in quality_rules.BASE_RULES)
    )
    return evaluated.select(
        "doc_id", *_BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each record's metadata."""
    output_dir = scratch.create_scoped_folder(spark, "archives")
    warc.write_pages(read_table(spark, sf_dir, "pages"), output_dir)
    return warc.read_records(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    deduplicated = line_dedup.drop_repeated_lines(
        read_table(spark, sf_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_lines_removed")


def group_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the canonical one."""
    return embedding_dedup.find_near_duplicate_groups(
        read_table(spark, sf_dir, "embeddings")
    )


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category classifier chain probabilities."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    score_columns = [f"{category}_score" for category in reversed(model.links)]
    return model.score(docs).select("doc_id", "is_toxic", *score_columns)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences and return each piece's position and checksum."""
    encoder = DocumentEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1)
    pieces = packing.explode_pieces(
        packing.pack(read_table(spark, sf_dir, "documents"), encoder)
    )
    return pieces.withColumn("ids_crc32", crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def group_by_simhash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups = simhash_dedup.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def store_token_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' token ids as binary records, read them back, and summarize each one."""
    output_dir = scratch.create_scoped_folder(spark, "records")
    encoder = DocumentEncoder(tokenizer_file("byte_bpe_50k.json"), end_id=2)
    token_records.write_records(
        read_table(spark, sf_dir, "documents"), output_dir, encoder
    )
    return token_records.read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
