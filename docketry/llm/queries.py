"""Ready-to-run queries of the form ``query(spark, data_dir)`` that run each operator with its production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, sha2

from docketry.llm.decontamination import ContaminationSearch
from docketry.llm.digests import span_digests
from docketry.llm.exact import DigestIndex
from docketry.llm.inputs import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    load_training_vocabulary,
)
from docketry.llm.jaccard import JaccardJoin
from docketry.llm.likelihood import MaskedModel
from docketry.llm.packing import tokenize_and_split, assign_to_sequences
from docketry.llm.pii import find_pii
from docketry.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from docketry.llm.substrings import remove_repeats
from docketry.llm.toxicity import ToxicityModel
from docketry.llm.vocabulary import vocabulary_path
from docketry.scratch import new_scratch_path


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four most common kinds."""
    return span_digests(
        find_pii(read_corpus_table(spark, data_dir, "documents")),
        ["email", "ip", "card", "phone"],
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for those matching a known pattern."""
    scanner = SecretScanner(vocabulary_path("byte_bpe_50k.tiktoken"))
    return span_digests(
        scanner.find(read_corpus_table(spark, data_dir, "documents")),
        list(SECRET_PATTERNS),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy of its text by adding all documents to a new digest index."""
    dedup_results = DigestIndex(spark, new_scratch_path(spark, "digests")).add(
        read_corpus_table(spark, data_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component (Jaccard >= 0.85 on four-word shingles)."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    ).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated passages of 35 or more words, and hash the remaining text."""
    deduplicated = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's masked pseudo-likelihood under a model trained on all documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return MaskedModel.fit(docs).score(docs)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, allowing edits to at most 20% of an item's words."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ContaminationSearch().flag(docs, benchmark)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its token ids and its position in the training sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, load_training_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )
