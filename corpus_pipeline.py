"""From raw documents to training tokens, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All
but the last return the columns of ``docs``, so stages can be run, stored and
resumed one by one.  ``run`` applies them in order to the stored documents and
writes each result below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe import encode_texts
from panelcast.llm.common import saved
from panelcast.llm.jobs import documents, surrogate_key
from panelcast.llm.mix import mix_sources
from panelcast.llm.ngram_join import similar_documents
from panelcast.llm.quality import judge_quality
from panelcast.llm.surrogates import replace_entities


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids listed in ``dropped``; rows without an id stay."""
    return docs.join(saved(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that break a quality rule or are outliers of their language and source."""
    return without(docs, judge_quality(docs).where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Near copies share at least 80 % of their five-word shingles.
    """
    return without(docs, similar_documents(docs, words=5, num=80, den=100).where("doc_id != component_id"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Exchange personal data for surrogates, and count the characters anew."""
    replaced = replace_entities(docs, surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources stand in their target weights."""
    copies = F.explode(F.array_repeat(F.lit(1), F.col("copies")))
    return mix_sources(docs).withColumn("copy", copies).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Exchange the text for its byte-level token ids."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", replace_personal_data),
    ("source mix", mix_to_weights),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training tokens of all stored documents."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), "pipeline-stage")
    return docs
