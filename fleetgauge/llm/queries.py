"""Queries that run the corpus operators on a dataset directory with production settings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.bpe import BpeCodec
from fleetgauge.llm.hamming_search import find_nearest_codes, binary_quantize
from fleetgauge.llm.language import train_language_identifier
from fleetgauge.llm.licenses import scan_licenses
from fleetgauge.llm.lm_scoring import score_documents
from fleetgauge.llm.mixing import mix_sources
from fleetgauge.llm.near_duplicates import near_duplicate_groups
from fleetgauge.llm.quality import train_quality_classifier
from fleetgauge.llm.token_counts import count_section_tokens, line_sections
from fleetgauge.llm.vector_search import find_nearest_vectors
from fleetgauge.sources.dataset import Dataset

QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
QUERY_STRIDE = 50


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(Dataset(spark, data_dir).path(table))


def in_fold(fold: int) -> Column:
    """Return whether a row is in ``fold``, one of five folds assigned by the CRC-32 of ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through ``SOURCE_WEIGHTS``."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Replace a round trip's decoded text with a token count and hashes for comparing tokenisations."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. Fold 0 is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_identifier(docs.filter(~in_fold(0)))
    return model.predict(docs, keep=["doc_id", in_fold(0).alias("held_out")])


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a byte model and a word baseline. Fold 1 is held out of both."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, ~in_fold(1), keep=["doc_id", in_fold(1).alias("held_out")]
    )


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact 10 nearest neighbours of every 50th embedding by sign-bit Hamming distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        "vec_id", binary_quantize(F.col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, _query_ids(embeddings), k=10)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with weights cycling through 5, 2, 1, and report each document's usage."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"), rotating_weights, cut_last=True
    )
    columns = "size", "source_size", "target", "taken", "copies", "source"
    return mix.usage().select(F.col("id").alias("doc_id"), *columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. The labels of fold 0 are held out of training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0))
    model = train_quality_classifier(docs, labels)
    scores = model.score(docs, keep=["doc_id", in_fold(0).alias("held_out")])
    return scores.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 5 approximate nearest neighbours of every 50th embedding by cosine similarity."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(embeddings, _query_ids(embeddings), k=5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word-bigram Jaccard similarity >= 80%, and mark one per group as kept."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document once, and attribute its tokens to its lines."""
    return count_section_tokens(
        read_table(spark, data_dir, "documents"), line_sections()
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document declares, with the matching sentences as evidence."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return the token count and a hash of each result."""
    encoded = BpeCodec().round_trip(read_table(spark, data_dir, "documents"))
    return with_token_digests(encoded).drop("token_ids")


def _query_ids(embeddings: DataFrame) -> DataFrame:
    return embeddings.select("vec_id").filter(F.col("vec_id") % QUERY_STRIDE == 0)
