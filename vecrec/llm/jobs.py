"""Named jobs over a folder of corpus tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.llm.contamination import benchmark_leaks
from vecrec.llm.credentials import PATTERNS, find_credentials, learn_formats
from vecrec.llm.line_templates import drop_recurring_lines
from vecrec.llm.main_text import extract_main_text, labelled_pages, train_block_tree
from vecrec.llm.near_duplicates import near_duplicates
from vecrec.llm.pieces import PieceModel, decoded, encode_pieces
from vecrec.llm.quality import fit_quality, score_quality
from vecrec.llm.run_index import drop_repeated_bytes
from vecrec.llm.shards import shuffle_into_shards
from vecrec.llm.storage import read
from vecrec.llm.substrings import drop_repeated_passages
from vecrec.llm.vectors import near_duplicate_vectors

#: Documents with this score or more count as good.
GOOD = 0.7


def benchmark_leaks_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document, with its score and verified overlaps."""
    return benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def credentials_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: credentials of each fixed pattern, their digest, and all spans with those of learned formats."""
    docs = read(spark, folder, "documents")
    found = find_credentials(docs, learn_formats(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score. A quarter of the documents, chosen by id, is never learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    scored = score_quality(docs, fit_quality(docs.join(labels, "doc_id")))
    good = (F.col("score") >= GOOD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", good.alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard and place in a uniform shuffle over 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id",
        "text",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many an earlier 20-word passage covers, and a digest of the rest."""
    cut = drop_repeated_passages(read(spark, folder, "documents"), length=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many an earlier string of 100 bytes covers, the gaps, and a digest of the rest."""
    cut = drop_repeated_bytes(read(spark, folder, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its group of texts that share 80 % of their 4-word shingles, and whether it represents it."""
    return near_duplicates(read(spark, folder, "documents"), length=4, percent=80)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per web page: its main text."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    texts = extract_main_text(pages, train_block_tree(labelled_pages()))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: its links to others of the same label with a cosine of 0.93 or more, and its group."""
    return near_duplicate_vectors(read(spark, folder, "embeddings"), least=0.93)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without lines whose template recurs across documents."""
    kept = drop_recurring_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "text", "n_lines", "n_dropped")


def piece_model() -> PieceModel:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its piece ids, their number, and a digest of the text decoded from them."""
    model = piece_model()
    encoded = encode_pieces(read(spark, folder, "documents"), model)
    return encoded.withColumn("decoded_sha256", F.sha2(decoded("ids", model), 256))
