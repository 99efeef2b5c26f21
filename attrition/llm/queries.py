"""Predefined queries `(spark, data_dir) -> DataFrame` that apply an operator to a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from attrition.llm.bpe import PACKED_ID, decode, encode
from attrition.llm.exact_search import MTreeSearch
from attrition.llm.learned_partitions import LearnedPartitions
from attrition.llm.packing import SequencePacker
from attrition.llm.quality import QualityClassifier
from attrition.llm.sentence_dedup import SentenceSpanDedup
from attrition.llm.simhash import SimHashDedup
from attrition.llm.suffix_dedup import SuffixArrayDedup
from attrition.llm.tables import read_table
from attrition.llm.vectors import filter_valid_vectors
from attrition.llm.vocabulary import load_vocabulary

QUALITY_THRESHOLD = 0.7

# Brute-force DuckDB equivalent of `exact_neighbours`.
LARGEST_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out to evaluate the quality classifier."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the quality labels."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted class and held-out flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = (
        QualityClassifier()
        .fit(documents, training_labels(spark, data_dir))
        .score(documents)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces_df = SequencePacker().pack(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )
    return with_checksum(pieces_df).drop("token_ids")


def with_checksum(pieces_df: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed piece's token ids as `ids_crc32`."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a hash of the remaining bytes."""
    return (
        SuffixArrayDedup(length=50)
        .apply(read_table(spark, data_dir, "documents"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "n_bytes - length(kept) AS n_removed",
            "CAST(size(spans) AS BIGINT) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def repeated_sentences_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans and return each document's deduplicated text and removal counts."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        SentenceSpanDedup()
        .apply(documents)
        .selectExpr(
            "doc_id",
            "text",
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
            "CAST(size(removed) AS BIGINT) AS n_spans",
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its connected component of near-duplicates."""
    components_df = SimHashDedup(shingle_words=3, max_distance=3).components(
        read_table(spark, data_dir, "documents")
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 neighbours by integer inner product for each embedding whose id is a multiple of 100."""
    corpus = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    return MTreeSearch(scale=1024).top_k(
        corpus, corpus.filter("vec_id % 100 = 0"), k=10
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded text."""
    vocabulary = load_vocabulary()
    encoded_df = encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        vocabulary,
        packed=True,
    )
    return decode(encoded_df.drop("text"), vocabulary).selectExpr(
        "doc_id",
        f"length(token_ids) DIV {PACKED_ID.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours for each embedding whose id is a multiple of 20, tuned to 0.95 recall."""
    corpus = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    index = LearnedPartitions().fit(corpus)
    queries = corpus.filter("vec_id % 20 = 0")
    return index.search(
        queries, k=20, probes=index.probes_for(queries, k=20, recall=0.95)
    )
