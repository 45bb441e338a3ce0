"""The text operators applied to the tables of a folder.

Every job takes ``(spark, tables_dir)`` and returns one row per document,
query or result, with digests in place of long outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe import round_trip
from panelcast.llm.hmm import score_texts
from panelcast.llm.lexical import rank_documents
from panelcast.llm.mix import mix_sources
from panelcast.llm.ngram_join import similar_documents
from panelcast.llm.pieces import piece_round_trip
from panelcast.llm.quality import judge_quality
from panelcast.llm.runs import find_runs
from panelcast.llm.shards import assign_shards
from panelcast.llm.surrogates import replace_entities
from panelcast.llm.token_files import read_digests, write_token_files
from panelcast.llm.topk import exact_top_k
from panelcast.llm.toxicity import score_toxicity
from panelcast.schemas import table_path
from panelcast.session import new_work_dir

# Keeps surrogates the same from run to run; a deployment sets its own secret.
SURROGATE_KEY_CONF = "spark.panelcast.surrogateKey"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates depend on."""
    return spark.conf.get(SURROGATE_KEY_CONF, "panelcast")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return exact_top_k(vectors, is_query=F.col("vec_id") % 100 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = mix_sources(documents(spark, tables_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal bytes."""
    return assign_shards(documents(spark, tables_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and whether each document passes the quality rules."""
    return judge_quality(documents(spark, tables_dir))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text, encoded to byte-level tokens and decoded again."""
    return round_trip(documents(spark, tables_dir))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens start in the token files, and their checksum as read back."""
    path = new_work_dir(spark, "token-files")
    dictionary = write_token_files(documents(spark, tables_dir), path)
    return read_digests(spark.read.parquet(path), dictionary)


def ngram_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similar_documents(documents(spark, tables_dir))


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text with its personal data replaced by surrogates."""
    return replace_entities(documents(spark, tables_dir), surrogate_key(spark)).select("doc_id", "text", "n_entities")


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document is kept from training: one fold of the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    scored = score_toxicity(documents(spark, tables_dir), labels.where(~held_out(F.col("doc_id"), 5)))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log-probability of every text under a model learned from nine tenths of them."""
    scored = score_texts(documents(spark, tables_dir), training=~held_out(F.col("doc_id"), 10))
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def piece_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every text, encoded to SentencePiece ids and decoded again."""
    return piece_round_trip(documents(spark, tables_dir))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match the text of each benchmark item best."""
    return rank_documents(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of periodic runs, the strongest one, and digests of all runs and of the collapsed text."""
    listed = F.concat_ws("", F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))))
    return find_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
