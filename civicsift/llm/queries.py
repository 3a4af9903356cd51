"""The corpus operators applied to the tables of a folder, with the parameters
used in production.  Each function takes a session and the folder that holds
``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.llm import (
    archives, decontamination, importance, infilling, mixing, piece_encoding, token_files, vector_search,
)
from civicsift.llm.language_model import score_documents
from civicsift.llm.near_duplicates import near_duplicate_classes
from civicsift.llm.repeats import remove_repeats
from civicsift.llm.storage import run_folder, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 3, 1, 2, repeating, takes of each document."""
    docs = table(spark, folder, "documents")
    sized = stored(
        docs.select(
            "doc_id",
            "source",
            mixing.word_count(F.col("text")).alias("size"),
            mixing.sampling_key(17, F.col("doc_id"), F.col("text")).alias("key"),
        ),
        run_folder(spark, "mix-sizes"),
    )
    plan = mixing.plan_mix(sized, weights=(3, 1, 2), share=1.5, max_epochs=2.0)
    return mixing.copies_to_take(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token records in order of id, and read them back from the files."""
    out = run_folder(docs.sparkSession, "tokens")
    path = tokenizer_file("word_bpe_49k.json")
    index = token_files.write_token_files(docs, out, path, end_id=2)
    return token_files.digest_token_records(index, out, token_files.id_width(path))


def write_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token records of all documents."""
    return token_digests(table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all pages, written to archives and read back from them."""
    index, out = archives.archive_pages(table(spark, folder, "pages"))
    return archives.read_records(index, out).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    embeddings = table(spark, folder, "embeddings").where(vector_search.usable(F.col("embedding")))
    vectors = embeddings.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=10)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the items and the longest overlap."""
    docs, benchmark = table(spark, folder, "documents"), table(spark, folder, "benchmark")
    return decontamination.find_overlaps(docs, benchmark).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("n_words").alias("longest_overlap"),
    )


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents: good if of high quality and not toxic."""
    labels = table(spark, folder, "labels")
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def select_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents selected for resembling the labelled good ones."""
    chosen = importance.resample(table(spark, folder, "documents"), quality_labels(spark, folder))
    return chosen.select("row.doc_id", "weight", "key")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest document id."""
    classes = near_duplicate_classes(table(spark, folder, "documents"))
    return classes.select("doc_id", F.col("first_id").alias("class_id"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return score_documents(table(spark, folder, "documents"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without text that also stands elsewhere."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle text, and of the text rebuilt from it."""
    made = infilling.fill_in_middle(table(spark, folder, "documents"))
    restored = infilling.original_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = piece_encoding.decode_texts(piece_encoding.encode_texts(table(spark, folder, "documents"), model), model)
    return decoded.select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
