"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables used to generate synthetic words for each language.
SYLLABLES = {
    "en": "th er in an ing ed ly sh ou wh ea st nd ble".split(),
    "de": "sch ein ung keit ber ge ü ä ö ß tz pf lich ver".split(),
    "fr": "eau oi é è ç ment elle aux que ier eux ré tre ê".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щи жд ль".split(),
}


def words(rng: random.Random, num_words: int, lang: str = "en") -> list[str]:
    """Generate random words. Short words repeat more often than long ones."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = f"{words(rng, 1)[0]}x"
    return " ".join(tokens)


def make_documents_table(rows: Iterable[str | None | dict]) -> pa.Table:
    """Build a documents table from texts or partial records. ``doc_id`` defaults to the zero-based row index."""
    records = []
    for doc_id, row in enumerate(rows):
        record = row if isinstance(row, dict) else {"text": row}
        num_chars = None if record["text"] is None else len(record["text"])
        records.append(
            {
                "doc_id": doc_id,
                "lang": "en",
                "source": "web",
                "n_chars": num_chars,
                **record,
            }
        )
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(
    spark: SparkSession, rows: Iterable[str | None | dict], partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).repartition(partitions)


def write_corpus(
    folder: Path,
    rows: Iterable[str | None | dict],
    benchmark: Iterable[str | None] = (),
) -> str:
    item_texts = pa.array(list(benchmark), pa.string())
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    item_ids = pa.array(range(len(item_texts)), pa.int64())
    pq.write_table(
        pa.table({"item_id": item_ids, "text": item_texts}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, sorted by ``doc_id`` (nulls last) and then by ``text`` if present."""
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "text") if name in df.columns
    ]
    return df.toArrow().sort_by(sort_keys)[column].to_pylist()
