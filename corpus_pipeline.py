"""Build training sequences from raw documents: drop toxic, duplicate and benchmark text, redact secrets, and pack.

The data directory contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads the previous
stage's output, and all but the last preserve the input columns, whatever their names. Empty input gives empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    length,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from zonesift.llm.decontamination import benchmark_overlap
from zonesift.llm.near_duplicates import near_duplicate_groups
from zonesift.llm.packing import pack_sequences
from zonesift.llm.secret_scan import find_secrets
from zonesift.llm.tokens import tokenise
from zonesift.llm.toxicity import predict_toxicity, train_classifier
from zonesift.operators.skew import fits_broadcast
from zonesift.sources.files import ensure_checkpoint_dir, make_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and keep documents that score below 0.5.

    20% of the labels are held out for evaluation. Null and empty texts are kept, a score of exactly 0.5 is dropped,
    and long texts are not truncated. Each row is scored independently, regardless of its id.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = train_classifier(
        docs, labels.where(crc32(col("doc_id").cast("string")) % 5 != 0)
    )
    is_empty = coalesce(octet_length("text"), lit(0)) == 0
    return docs.where(is_empty | (predict_toxicity(model, col("text")) < 0.5))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each connected component of pairs with similarity >= 0.8.

    Texts without words never count as duplicates. Rows with a null id are dropped. Among rows sharing an id, the one
    whose text sorts last is kept, so ``doc_id`` is unique downstream. Long texts are not truncated.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, similarity=0.8).where(~col("kept")).select("doc_id")
    )
    keyed_docs = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    dedup_window = Window.partitionBy("doc_id").orderBy(
        desc("row.text"), xxhash64(col("row").cast("string"))
    )
    return (
        keyed_docs.repartition("doc_id")
        .join(duplicate_ids.hint("merge"), "doc_id", "left_anti")
        .withColumn("place", row_number().over(dedup_window))
        .where(col("place") == 1)
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a benchmark overlap of 5% or more. Each row is evaluated on its own text.

    Null and empty texts are kept, and long texts are not truncated. Duplicate rows and null ids follow the same rules.
    """
    ensure_checkpoint_dir(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    join_key = struct(
        docs["doc_id"].alias("id"), xxhash64(docs["text"]).alias("text_hash")
    )
    overlap = benchmark_overlap(
        docs.select(join_key.alias("doc_id"), "text"), benchmark
    )
    contaminated_keys = (
        overlap.where(col("contaminated"))
        .select(col("doc_id").alias("identity"))
        .checkpoint()
    )
    join_strategy = (
        "broadcast" if fits_broadcast(spark, contaminated_keys.count()) else "merge"
    )
    return docs.join(
        contaminated_keys.hint(join_strategy),
        join_key == contaminated_keys["identity"],
        "left_anti",
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``.

    Rows without secrets, including null and empty texts, are unchanged. Each row is scanned independently and in full,
    regardless of its id.
    """
    redacted = find_secrets(col("text"))["redacted"]
    column_updates = {
        "text": coalesce(redacted, "text"),
        "n_chars": coalesce(length(redacted), "n_chars"),
    }
    return docs.withColumns(
        {name: value for name, value in column_updates.items() if name in docs.columns}
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents, pack them into 1,024-token sequences and return the segments with their ids.

    A null or empty text becomes a single end-of-text token, and long texts are split as needed. Ties are broken by the
    smaller id, duplicate rows are each packed, and rows with a null id are dropped.
    """
    return pack_sequences(tokenise(docs), window=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materialising each stage's output as Parquet in the shared scratch directory."""
    scratch_dir = make_scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, arguments.data).write.parquet(arguments.output)
