"""From raw documents to token ids: each stage works on all that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.llm.contamination import benchmark_leaks
from vecrec.llm.jobs import piece_model
from vecrec.llm.line_templates import drop_recurring_lines
from vecrec.llm.near_duplicates import near_duplicates
from vecrec.llm.pieces import encode_pieces
from vecrec.llm.quality import fit_quality, score_quality
from vecrec.llm.storage import read, stored

#: Documents below this quality score go. It is low, so that doubtful ones stay.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, learned from the labelled ones, takes for bad."""
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    model = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines whose template recurs across unrelated documents; ``n_chars`` follows the text."""
    kept = drop_recurring_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their 5-word shingles, keep the one with the smallest id."""
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, read(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into SentencePiece ids."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("quality", keep_good),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaked),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next stage reads it."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
