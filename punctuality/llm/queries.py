"""Predefined queries over a corpus folder containing the Parquet tables ``documents`` and ``benchmark``.

Each query applies one operator with its default settings to all documents and returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctuality.llm.decontamination import find_leaks
from punctuality.llm.documents import document_text
from punctuality.llm.jaccard_join import jaccard_join
from punctuality.llm.katz import train_and_score
from punctuality.llm.language_id import identify_languages, fit_language_profiles
from punctuality.llm.license_templates import BASE_PHRASES
from punctuality.llm.licenses import scan_licenses, word_count
from punctuality.llm.personal_data import find_personal_data, fit_personal_data_model
from punctuality.llm.personal_labelers import STANDARD_KINDS
from punctuality.llm.piece_sampling import decode_pieces, load_vocabulary, sample_pieces
from punctuality.llm.secret_examples import generate_synthetic_findings
from punctuality.llm.secret_scan import (
    build_corpus_dictionary,
    train_secret_classifier,
    scan_secrets,
)
from punctuality.llm.substring_dedup import remove_repeats


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 20 or more words.

    Return the number of words removed from each document and the SHA-256 of the remaining words joined by spaces.
    """
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeats(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS passage FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
),
repeats AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, with one of four folds ``held_out`` from training."""
    documents = read_table(spark, folder).withColumn("held_out", _is_held_out(4))
    profiles = fit_language_profiles(documents.filter(~F.col("held_out")))
    return identify_languages(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as sampled piece IDs and report whether they round-trip to the original text."""
    vocabulary = load_vocabulary()
    decoded_text = decode_pieces(F.col("piece_ids"), vocabulary)
    return sample_pieces(read_table(spark, folder), vocabulary).select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        decoded_text.eqNullSafe(F.col("text")).alias("lossless"),
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and top score, plus match positions for the three base phrases."""
    base_matches = F.filter(
        "licenses",
        lambda match: match.label.isin([phrase.label for phrase in BASE_PHRASES]),
    )
    return scan_licenses(
        read_table(spark, folder).withColumn("n_words", word_count(document_text()))
    ).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _format_distinct_labels(base_matches["label"]).alias("base_labels"),
        _format_distinct_labels(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


BASE_LICENSE_PLACES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
places AS (
    SELECT doc_id, place, CASE
        WHEN [word, lead(word) OVER text] = ['cc', 'by'] THEN 'cc-by'
        WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN [word, lead(word) OVER text, lead(word, 2) OVER text] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum overlap with those items."""
    return find_leaks(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        "leaks",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the secrets detected in each document and the number of candidates evaluated."""
    documents = read_table(spark, folder)
    model = train_secret_classifier(
        generate_synthetic_findings(documents), build_corpus_dictionary(documents)
    )
    return scan_secrets(documents, model).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        "secrets",
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a digest of the ``certain`` spans."""
    documents = read_table(spark, folder)
    certain_spans = F.filter("personal_data", lambda span: span.certain)
    return find_personal_data(documents, fit_personal_data_model(documents)).select(
        "doc_id",
        *(
            _count_occurrences(certain_spans["kind"], kind).alias(f"n_{kind}")
            for kind in STANDARD_KINDS
        ),
        F.sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("personal_data")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join(read_table(spark, folder)).select(
        "doc_id", "class_id", "n_links"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model.

    One of seven folds is ``held_out`` from training. ``base_score`` is the log10 probability under the model's
    unigrams with add-one smoothing.
    """
    documents = read_table(spark, folder).withColumn("held_out", _is_held_out(7))
    model, scored_df = train_and_score(documents, learn=~F.col("held_out"))
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.estimates.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag one of ``num_folds`` folds as held out, using the CRC32 of ``doc_id``. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def _format_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _count_occurrences(values: Column, value: str) -> Column:
    return (F.size(values) - F.size(F.array_remove(values, value))).cast("long")


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
