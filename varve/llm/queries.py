"""Queries that take ``(spark, data_dir)`` and run one operator each over the full corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import language, toxicity
from varve.llm.decontamination import measure_contamination
from varve.llm.packing import pack
from varve.llm.simhash import group_by_simhash
from varve.llm.tokens import tokenize_into_pieces, get_tokenizer_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the texts and labels of one of four folds from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = _assign_fold(4) == 2
    model = toxicity.train_from_labels(
        documents.filter(~is_held_out), labels.filter(~is_held_out)
    )
    scored_df = documents.select(
        "doc_id", is_held_out.alias("held_out"), model.score_column().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of four-word shingles and its group at a maximum Hamming distance of 4."""
    groups_df = group_by_simhash(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and compute a digest of the matched item ids.

    ``n_near_items`` counts additional items with a 13-gram that matches when words may shift by up to two positions.
    """
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(
        documents, benchmark, window_words=13, slop=2, one_in=20
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of three folds from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    predictions_df = language.identify_languages(
        documents, language.train(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in packed 1,024-token sequences, with a checksum in place of its token ids."""
    chunks = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return pack(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
