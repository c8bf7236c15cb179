"""The text-preparation jobs over a folder of tables, each ``job(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import archive, bytepairs, codes, credentials, language, lines, mixing, nearcopies, passages, pieces, quality, search

from tallyloom.session import checkpointed, fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is good enough to train on."""
    documents = table(spark, folder, "documents")
    trees = quality.fit_quality_trees(documents, table(spark, folder, "labels"))
    return quality.score_quality(documents.select("doc_id", "text"), trees).drop("text")


def held_out() -> F.Column:
    """True for the fifth of the documents that the language model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(documents.where(~held_out()))
    found = language.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.85."""
    return nearcopies.near_duplicates(table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    found = passages.remove_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "factors")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from a web archive that this job writes to the work folder."""
    path = fresh_dir(spark, "archive")
    archive_id = archive.write_archive(table(spark, folder, "pages"), path)
    return archive.read_records(spark, path, archive_id)


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of passwords, keys and tokens in every document."""
    return credentials.find_credentials(table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return pieces.encode_texts(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of one and a half times the corpus takes."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line blocks that earlier documents hold."""
    return lines.remove_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    vectors = table(spark, folder, "embeddings")
    return search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def byte_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of the byte-pair tokens of every document, and the digest
    of what they decode to. A null text counts as an empty one."""
    texts = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = bytepairs.decode_bytes(bytepairs.encode_bytes(texts).drop("text", "token_starts"))
    return found.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2("packed_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part codes of all vectors, with codebooks learnt from them."""
    whole = codes.whole_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    books = codes.fit_codebooks(whole)
    found = codes.with_label_error(checkpointed(codes.encode_vectors(whole, books)))
    return found.select("vec_id", "code", "error", "label_error", F.lit(codes.digest(books)).alias("codebooks_sha256"))
