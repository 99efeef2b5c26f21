"""Filter, deduplicate and pack raw documents into training sequences.

Each stage is a function `(spark, docs_df, sf_dir)` applied to the previous stage's output. All but the
last preserve the `documents` schema. Intermediate results are written as Parquet to the shared
directory, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from attrition.functions.sql_text import quote
from attrition.llm.packing import SequencePacker
from attrition.llm.quality import QualityClassifier
from attrition.llm.queries import QUALITY_THRESHOLD, training_labels, with_checksum
from attrition.llm.rows import unique_column_name
from attrition.llm.sentence_dedup import SentenceSpanDedup
from attrition.llm.simhash import SimHashDedup
from attrition.llm.tables import read_table
from attrition.llm.vocabulary import load_vocabulary
from attrition.runtime import new_work_dir
from attrition.session import create_submit_session
from attrition.sources.filesystem import exists


def keep_good_documents(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a quality classifier on `labels` and drop the documents it rejects, including null and empty texts."""
    return (
        QualityClassifier()
        .fit(docs_df, training_labels(spark, sf_dir))
        .keep(docs_df, QUALITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return SimHashDedup(shingle_words=3, max_distance=3).apply(docs_df)


def cut_repeated_passages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence spans, drop documents left blank as a result, and recompute `n_chars`."""
    removed_col = unique_column_name(docs_df, "removed")
    deduped_df = SentenceSpanDedup().apply(docs_df, removed_col)
    is_unchanged = size(removed_col) == 0
    remaining_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    result_df = remaining_df.withColumn("n_chars", length("text").cast("bigint"))
    return result_df.selectExpr(*map(quote, docs_df.columns))


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 1,024-token sequence."""
    return with_checksum(SequencePacker().pack(docs_df, load_vocabulary()))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a data directory."""
    docs_df = read_table(spark, sf_dir, "documents")
    work_dir = new_work_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        stage(spark, docs_df, sf_dir).write.parquet(
            f"{work_dir}/{name}", compression="zstd"
        )
        docs_df = spark.read.parquet(f"{work_dir}/{name}")
    return STAGES[-1][1](spark, docs_df, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    with create_submit_session("corpus pipeline") as spark:
        if exists(spark, args.output):
            parser.error(f"{args.output} exists already")
        SequencePacker().sequences(run(spark, args.corpus)).write.parquet(
            args.output, compression="zstd"
        )


if __name__ == "__main__":
    main()
