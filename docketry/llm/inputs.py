"""Corpus table schemas and settings shared by the built-in queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from docketry.llm.vocabulary import BytePairTokenizer, vocabulary_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``NAME.parquet`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_training_vocabulary() -> BytePairTokenizer:
    """Load the BPE tokenizer of the model that will be trained on the corpus."""
    return BytePairTokenizer(vocabulary_path("byte_bpe_50k.json"))
