"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage consumes the output of the previous one. ``sf_dir`` is the directory of the corpus's Parquet tables:
``documents``, toxicity ``labels`` for a subset of them, and the ``benchmark`` to exclude from training.

Every stage processes full texts, treats null text as empty, and returns an empty result for empty input. All stages
except the last pass extra columns through, regardless of their names.

When run with ``python`` or ``spark-submit``, it takes that directory and a new output directory for the padded sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.decontamination import drop_contaminated
from varve.llm.packing import pack, build_sequences
from varve.llm.passages import cut_passages, repeated_passages
from varve.llm.queries import read_table
from varve.llm.simhash import drop_near_duplicates
from varve.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from varve.llm.toxicity import drop_toxic, train_from_labels
from varve.storage import (
    StagingPath,
    materialize,
    get_shared_folder,
    short_lived_shuffles,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents labelled toxic and drop the documents it flags.

    Null labels are ignored, and nothing is dropped if there are no toxic labels. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(
        docs, train_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (four-word shingles, Hamming distance of at most four).

    Texts without words form one cluster. Duplicate rows are deduplicated, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each repeated passage of 50 or more words from all but the first document that contains it.

    Documents left empty are dropped, while already empty ones are kept. Duplicate rows are edited identically.
    """
    return cut_passages(docs, repeated_passages(docs))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-word windows from the benchmark.

    Texts without words and rows with a null id are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=13, one_in=20
    )


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces, each with token ids and a checksum, and pack them into 1,024-token sequences.

    An empty text yields only the end-of-text token. Every row is packed, including duplicates and rows with a null id.
    """
    pieces = tokenize_into_pieces(docs, get_tokenizer_path())
    checksummed_df = pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )
    return pack(checksummed_df).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each intermediate result stays in the shared folder until the next is written."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    shared_dir = get_shared_folder(spark)
    with StagingPath(shared_dir, "stages-") as current, StagingPath(
        shared_dir, "stages-"
    ) as previous, short_lived_shuffles(spark):
        for _, stage in filter_stages:
            docs = current.hold(stage(spark, docs, sf_dir))
            previous.discard()
            current, previous = previous, current
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main(argv: list[str] | None = None) -> None:
    """Run all stages over a corpus and write its training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    build_sequences(
        run(SparkSession.builder.appName("varve-corpus").getOrCreate(), args.corpus)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
