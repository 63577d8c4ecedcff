"""Pipeline that prepares a training corpus, from raw documents to token ids.

Each stage takes the session, the previous stage's output, and the corpus directory. All but the last preserve their
input columns, whatever their names. Every stage processes texts without truncation, passes through nulls in other
columns, and returns an empty DataFrame for empty input. Only the second stage removes duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.decontamination import drop_contaminated
from punctuality.llm.jaccard_join import drop_near_duplicates
from punctuality.llm.language_id import filter_by_language_score, fit_language_profiles
from punctuality.llm.piece_sampling import load_vocabulary, sample_pieces
from punctuality.llm.queries import read_table
from punctuality.llm.secret_examples import generate_synthetic_findings
from punctuality.llm.secret_scan import (
    build_corpus_dictionary,
    train_secret_classifier,
    scan_secrets,
)
from punctuality.llm.storage import store


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the languages learned from the labelled documents.

    Null texts and texts with no letters are dropped. A null ``lang`` is allowed, unless no document has a label.
    """
    return filter_by_language_score(docs, fit_language_profiles(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute ``n_chars``. Rows without credentials are unchanged."""
    model = train_secret_classifier(
        generate_synthetic_findings(docs), build_corpus_dictionary(docs)
    )
    scanned_df = scan_secrets(
        docs.select("text", "source", F.struct("*").alias("row")), model
    )
    redacted_text = F.col("redacted_text")
    redacted_row = (
        F.col("row")
        .withField("text", redacted_text)
        .withField("n_chars", F.length(redacted_text).cast("long"))
    )
    return scanned_df.select(
        F.when(F.size("secrets") > 0, redacted_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, sampled ``piece_ids`` and ``n_pieces`` for each row; the last two are null for null text."""
    encoded_df = sample_pieces(docs, load_vocabulary())
    return encoded_df.select(
        "doc_id", "piece_ids", F.array_size("piece_ids").cast("long").alias("n_pieces")
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output as Parquet to the shared folder."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
