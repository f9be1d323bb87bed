"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from trunkline.definitions import load_definition

Texts = Mapping[int, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row tie_break count start end bytes size line lines kept spans kind term seed id words shard slot order"
    " stretch cell chance topic tokens probability selected score lang_pred component component_id shingles"
    " contaminated payload digest refers_to _salt _place _rows"
).split()


def random_text(seed: int, num_words: int, vocab_size: int = 5_000) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Replace the words at the given positions with new ones."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"edit{pos}x{suffix}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Build a dirty DataFrame that every operator must treat as exactly the given documents.

    It has extra columns, a row with a null id, and three rows for the first document, one with null text.
    """
    rows = list(texts.items())
    if rows:
        rows += [rows[0], (rows[0][0], None), (None, rows[0][1])]
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def sample_texts(
    folder: str, table: str = "documents", id_column: str = "doc_id"
) -> Texts:
    arrow_table = pq.read_table(Path(folder, f"{table}.parquet"))
    return dict(
        zip(
            arrow_table[id_column].to_pylist(),
            arrow_table["text"].to_pylist(),
            strict=True,
        )
    )


def run_reference_query(name: str, folder: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(folder, table)}.parquet'"
            )
        return connection.sql(load_definition(name)).to_arrow_table()
