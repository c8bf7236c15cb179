"""From raw documents to encoded training text, stage by stage.

Each stage takes all documents that the one before it kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.language import fit_language_model, identify_language
from tallyloom.llm.lines import remove_shared_lines
from tallyloom.llm.mixing import mixed_documents
from tallyloom.llm.nearcopies import near_duplicates
from tallyloom.llm.pieces import encode_texts
from tallyloom.session import checkpointed, fresh_dir


SENT_ROWS = 1_000_000  # of one or two numbers each, 16 MB
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _own_names(docs: DataFrame) -> DataFrame:
    """``docs`` with its further columns renamed, so that no operator replaces them."""
    return docs.toDF(*[c if c in COLUMNS else f"further column {i}" for i, c in enumerate(docs.columns)])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts far from every known language. If no
    document has a language, there is nothing to tell texts apart by, and all stay."""
    named = _own_names(docs)
    model = fit_language_model(named)
    if model is None:
        return docs
    found = identify_language(named, model).where("not rejected")
    return found.select(*named.columns).toDF(*docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line blocks that an earlier document holds, and count characters anew.
    Documents of which nothing is left stay, with an empty text."""
    named = _own_names(docs)
    cut = remove_shared_lines(named).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*named.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group, and one of equal rows.

    Each text is judged on its own, also where several rows share an id or have none:
    of these only one goes by its id, the others get numbers above all ids.
    """
    mark = F.xxhash64("text")
    repeated = _few(docs.groupBy("doc_id").agg(F.min(mark).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1").select(
        F.col("doc_id").alias("of"), "first"))
    further = F.col("doc_id").isNull() | (F.col("first") != mark)
    number = F.lit(1 << 62) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 62))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text").join(repeated, F.col("doc_id") == F.col("of"), "left")
    rows = rows.select("row", F.when(further, number).otherwise(F.col("doc_id")).alias("doc_id"), "text", (further | F.col("of").isNotNull()).alias("again"))
    copies = _few(near_duplicates(rows.select("doc_id", "text")).where("not kept").select("doc_id"))
    kept = rows.select("row", "doc_id", F.coalesce("again", F.lit(False)).alias("again")).join(copies, "doc_id", "left_anti")
    # Only rows that may have an equal one are shuffled to find it.
    return kept.where("not again").select("row.*").union(kept.where("again").dropDuplicates(["doc_id"]).select("row.*"))


def _few(ids: DataFrame) -> DataFrame:
    """``ids``, computed once; sent to all tasks if they are at most ``SENT_ROWS``, so that
    joining them shuffles no texts. With more of them, Spark chooses the join."""
    known = checkpointed(ids)
    return F.broadcast(known) if known.count() <= SENT_ROWS else known


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take words from each source by weight; a text taken twice is two rows."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text, ready for training."""
    return encode_texts(docs.select("doc_id", "source", "lang", "text")).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", cut_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written to the
    work folder and read again, so a lost executor costs one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
