"""Build packed training sequences from raw documents: toxicity filter, exact and near dedup, decontamination, packing.

Each stage takes a session, the previous stage's output, and the directory of the input tables. The filter stages
preserve all columns. Every stage treats null text as empty, drops rows without a ``doc_id``, and deduplicates
by id, keeping the row whose text sorts last.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.llm.corpus import deduplicate_by_id, exclude_ids
from docketry.llm.decontamination import ContaminationSearch
from docketry.llm.exact import DigestIndex
from docketry.llm.inputs import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    load_training_vocabulary,
)
from docketry.llm.jaccard import JaccardJoin
from docketry.llm.packing import assemble_sequences, pack_documents
from docketry.llm.toxicity import ToxicityModel
from docketry.scratch import new_scratch_path
from docketry.session import get_session
from docketry.sources.store import TableStore


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the documents and labels in ``sf_dir``."""
    model = ToxicityModel.fit(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, model.score(docs).filter(col("score") >= TOXICITY_THRESHOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, including blank ones, ignoring whitespace. Keep the longest, then the smallest id."""
    dedup_results = DigestIndex(spark, new_scratch_path(spark, "digests")).add(docs)
    return exclude_ids(deduplicate_by_id(docs), dedup_results.filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    components = JaccardJoin(docs, shingle_words=5, threshold=0.8).components()
    return exclude_ids(
        deduplicate_by_id(docs), components.filter(col("doc_id") != col("component_id"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    contaminated = ContaminationSearch().matches(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_ids(deduplicate_by_id(docs), contaminated)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in the training sequences."""
    return pack_documents(
        docs, load_training_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written under ``spark.checkpoint.dir`` and reread."""
    return run_with_checkpoints(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, store_path: str
) -> DataFrame:
    """Commit each stage's output to a Parquet table named after the stage, and pass that table to the next stage.

    An interrupted run resumes after its last completed stage. Raises ``ValueError`` if the store contains steps
    from a different input or job.
    """
    store = TableStore(spark, store_path)
    step_ids = {name: f"{name}:{sf_dir}" for name, _ in STAGES}
    completed_steps = set(store.snapshot().applied)
    if not completed_steps.issubset(step_ids.values()):
        raise ValueError(f"{store_path} holds work that was not done on {sf_dir}.")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if step_ids[name] not in completed_steps:
            with store.transaction() as transaction:
                transaction.replace(name, stage(spark, docs, sf_dir))
                transaction.applied.append(step_ids[name])
        docs = store.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus and write it as training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--store",
        help="folder that keeps each stage's result, so that a stopped run can go on",
    )
    args = parser.parse_args(argv)
    spark = get_session()
    chunks = (
        run_with_checkpoints(spark, args.tables, args.store)
        if args.store
        else run(spark, args.tables)
    )
    assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
