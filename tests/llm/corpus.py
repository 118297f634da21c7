"""Small test corpora. All texts, including the edge cases and abusive ones, are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from salesprep.llm.tables import CORPUS_SCHEMAS
from salesprep.sources.inline import inline_table
from tests.support import write_parquet

SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ver", "on", "dra", "pel")


def generate_text(
    rng: random.Random, num_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    """Generate random pseudo-words, averaging about thirty per line."""
    words = (
        "".join(rng.choices(list(syllables), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 1 / 30 else " ") for word in words
    ).strip()


# Exceeds the chunk size used to process texts.
VERY_LONG_TEXT = generate_text(random.Random(0), 330_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "123 456 !!",
    "a\x00b \x1c c\xa0d e",
    "🍰 抹茶 é İ ß",
    "́",
    "same line\nsame line\n\n \n \nsame line\r\n",
    "w " * 40,
    "#*$%&|<> <|endoftext|> it's",
    "x" * 5000,
    "tie tie",
    "tie tie",
    None,
]


def make_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential doc IDs starting at 0."""
    return inline_table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with operators' internal columns, plus one with a dotted name."""
    return df.withColumns({name: lit("mine") for name in ("Fields", "a.b", *names)})


def by_id(df: DataFrame, id_column: str = "doc_id") -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[id_column])


def read_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def query_documents(data_dir: Path, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect(config={"threads": 2})
    connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
        "documents"
    )
    return connection.sql(query)


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> Path:
    """Write all corpus tables, leaving any that are not provided empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        write_parquet(
            data_dir / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema),
        )
    return data_dir


def write_edge_case_corpus(data_dir: Path) -> Path:
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [generate_text(rng, 40) for _ in range(12)] * 2
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, 2.0],
        [1.0, 2.0],
        [3.0],
    ]
    return write_corpus(
        data_dir,
        documents=[
            (
                index - 3,
                text,
                rng.choice(["xx", None]),
                rng.choice(["a", "", "é", None]),
                None,
            )
            for index, text in enumerate(texts)
        ],
        labels=[
            (doc_id, *rng.choices([0, 1, 1, None], k=2)) for doc_id in range(-5, 12)
        ],
        embeddings=[(20 * index, vector) for index, vector in enumerate(vectors)],
        pages=[
            (page_id, rng.choice([None, "", "http://a/"]), text)
            for page_id, text in enumerate(texts)
        ],
    )
