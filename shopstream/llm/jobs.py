"""The corpus operators run over the stored tables, each with its result digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import new_run_dir
from shopstream.llm import (
    decontamination,
    exact_packing,
    jaccard_join,
    main_text,
    pairwise_quality,
    personal_data,
    ranked_search,
    repeated_passages,
    secret_scan,
    url_rules,
    vector_search,
    wavelet_tokens,
    whitening,
)
from shopstream.llm.shared import table
from shopstream.llm.word_tokens import tokenizer_file


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items found."""
    found = decontamination.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
        "items",
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    pieces = exact_packing.token_pieces(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=0)
    pieces = pieces.select("doc_id", "piece", "start", (F.length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"))
    return exact_packing.pack(pieces)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back and describe each document."""
    path = new_run_dir(spark, "token-shards")
    wavelet_tokens.write_token_shards(table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return wavelet_tokens.read_token_shards(spark, path, F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth stored vector among all others."""
    vectors = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.top_k(vectors, vectors.where("id % 20 = 0"), k=20)


# The crawl's list: host, beginning of the path, verdict.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL with the crawl rule that covers it and the verdict."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge(table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    found = main_text.extract_main_text(table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt without the labels of every fifth one."""
    held_out = _fold(F.col("doc_id")) == 0
    scored = pairwise_quality.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted"))


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    tagged = personal_data.tag_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("personal", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return tagged.select("doc_id", *counts, F.sha2(places(strict), 256).alias("base_sha256"), places(F.col("personal")).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of keys, tokens and passwords in every document."""
    tagged = secret_scan.tag_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_scan.PATTERN_KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.PATTERN_KINDS]
    return tagged.select("doc_id", *counts, F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=10)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored vector in the 16 strongest uncorrelated components."""
    return whitening.whiten(table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")), components=16)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return jaccard_join.near_duplicates(table(spark, tables_dir, "documents"), size=3, percent=90)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 100-byte passages that stand earlier."""
    found = repeated_passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
