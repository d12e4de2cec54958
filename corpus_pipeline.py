"""From raw documents to packed training sequences, stage by stage.

Every stage takes what the one before it kept. ``run`` stores each result in the
shared folder and reads it back, so a later failure never repeats earlier stages.

Rows are told apart by ``corpus_row``, a stored number that the first stage gives
each of them. Rows without a ``doc_id`` and rows that repeat one are therefore
documents like any other; equal texts under one ``doc_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import new_run_dir
from shopstream.llm import decontamination, exact_packing, jaccard_join, pairwise_quality, personal_data
from shopstream.llm.shared import cut_lineage, stored, table, without
from shopstream.llm.word_tokens import tokenizer_file

# The column that numbers the rows.
ROW = "corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored so that it never changes; rows that have one keep it."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus-rows")


def _texts(docs: DataFrame) -> DataFrame:
    """The texts under their rows' numbers, for operators that go by ``doc_id``."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _rows(found: DataFrame) -> DataFrame:
    return found.select(F.col("doc_id").alias(ROW))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    docs = numbered(docs)
    labels = table(spark, tables_dir, "labels").select("doc_id", "quality").distinct()
    labels = docs.select("doc_id", ROW).join(labels, "doc_id").select(F.col(ROW).alias("doc_id"), "quality")
    scores = pairwise_quality.score_quality(_texts(docs), labels)
    return docs.join(_rows(scores.where("accepted")), ROW, "left_semi").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group that shares 80 % of its five-word shingles."""
    docs = numbered(docs)
    groups = jaccard_join.near_duplicates(_texts(docs), size=5, percent=80).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.join(docs.select("doc_id", ROW), ROW).groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW))
    return without(docs, cut_lineage(groups.select(ROW).join(first, ROW, "left_anti")), ROW)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    docs = numbered(docs)
    found = decontamination.find_contamination(_texts(docs), table(spark, tables_dir, "benchmark"))
    return docs.join(_rows(found.where(F.size("spans") > 0)), ROW, "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of training sequences of 2048, one row per piece of a document.

    ``ids`` (little-endian unsigned 32-bit) stand in sequence ``sequence_id`` from token
    ``offset`` on; a sequence is its pieces' ids in that order.
    """
    docs = numbered(docs)
    owned = docs.select(F.struct("doc_id", ROW).alias("doc_id"), "text")
    pieces = exact_packing.token_pieces(owned, tokenizer_file("word_bpe_49k.json"), end_id=0)
    pieces = stored(pieces.select("doc_id.*", "piece", "start", (F.length("ids") / 4).cast("bigint").alias("length"), "ids"), "corpus-pieces")
    # Places are found without the tokens, which are then moved only once.
    places = exact_packing.pack(pieces.select(ROW, "piece", "length")).drop("length")
    return pieces.join(places, [ROW, "piece"]).select("doc_id", ROW, "piece", "start", "length", "sequence_id", "offset", "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the last one's result."""
    docs = table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
