"""Pipeline that turns raw documents into a cleaned, deduplicated, mixed and tokenised training corpus.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All but the
last preserve the input schema, including any extra columns. Every stage processes texts of any
length without truncation, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.bpe import BpeCodec
from fleetgauge.llm.language import train_language_identifier
from fleetgauge.llm.mixing import mix_sources
from fleetgauge.llm.near_duplicates import drop_near_duplicates
from fleetgauge.llm.quality import train_quality_classifier
from fleetgauge.sources.workspace import staged

LANGUAGE_THRESHOLD = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a top language score below 50%.

    The model is trained on rows with a ``lang`` label. If there are none, the result is empty.
    Duplicate rows are kept or dropped together, and nulls in other columns have no effect.
    """
    scored = train_language_identifier(docs).predict(
        docs, keep=[F.struct("*").alias("row")]
    )
    return scored.filter(F.col("score") >= LANGUAGE_THRESHOLD).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``labels``.

    Without labels, all rows are kept. Null text is scored as empty, and the threshold is inclusive.
    Duplicate rows are kept or dropped together, and nulls in other columns have no effect.
    """
    model = train_quality_classifier(docs, queries.read_table(spark, sf_dir, "labels"))
    scored = model.score(docs, keep=[F.struct("*").alias("row")])
    return scored.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each connected component.

    Documents are connected if they share 80% of their five-word shingles. Null and empty texts never
    match and are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents, up to three times each, with source weights cycling through 5, 2, 1.

    A null source is treated as a separate source, ordered last. Copies keep their ``doc_id``. Texts
    without words and rows with a null id are never sampled, and duplicate ids count once.
    """
    return mix_sources(docs, queries.rotating_weights).rows()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and hashes of the ids and the decoded text.

    Null text is encoded as empty. Duplicate rows and rows with a null id each produce an output row.
    """
    return queries.with_token_digests(BpeCodec().round_trip(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
