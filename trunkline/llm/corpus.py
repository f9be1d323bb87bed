"""Shared helpers for corpus operators: deduplicating documents by id and materializing intermediate results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    to_json,
)

from trunkline.storage.scratch import materialize

MAX_BROADCAST_DECISIONS = 2_000_000
_STEP_SETTINGS = {
    # Shuffle files are about as large as the corpus and accumulate across steps if cleanup waits for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process 1 MiB of text at a time. Larger batches only waste off-heap memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null `key`, keeping all columns.

    Rows with a null id are dropped, since no result could refer to them. Among rows that share an id, the one
    with the greatest `content_col` value is kept, and the other columns break ties. If the ids are already
    unique, the only cost is one scan of the key column.
    """
    valid_df = df.filter(col(key).isNotNull())
    if (
        valid_df.groupBy(key)
        .agg(count("*").alias("_rows"))
        .filter("_rows > 1")
        .isEmpty()
    ):
        return valid_df
    row_struct = struct("*")
    candidates = valid_df.select(
        col(key).alias("key"),
        row_struct.alias("row"),
        to_json(row_struct).alias("tie_break"),
    )
    sort_key = struct(col("row")[content_col], "tie_break")
    return stored(
        candidates.groupBy("key")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated by id, replacing null text with an empty string."""
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )
    return texts.select("doc_id", coalesce("text", lit("")).alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory, where it survives executor loss, and read it back."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def join_decisions(
    df: DataFrame, decisions: DataFrame, key: str, how: str
) -> DataFrame:
    """Join a large DataFrame to a narrow table of per-id decisions.

    Broadcast `decisions` to avoid a shuffle if it has at most `MAX_BROADCAST_DECISIONS` rows; otherwise shuffle.
    """
    decisions = stored(decisions)
    return df.join(
        (
            broadcast(decisions)
            if decisions.count() <= MAX_BROADCAST_DECISIONS
            else decisions
        ),
        key,
        how,
    )
