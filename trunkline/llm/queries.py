"""Queries that run each corpus operator on a folder of table exports with production settings.

Each query returns a report. Where an operator produces text or files, the report contains digests so that runs
can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    replace,
    sha1,
    sha2,
    size,
    transform,
)

from trunkline.defaults import RUN_TIME
from trunkline.llm.corpus import stored
from trunkline.llm.decontamination import find_contamination
from trunkline.llm.jaccard import SimilarityConfig, find_near_duplicate_groups
from trunkline.llm.language import fit_language_model, identify_languages
from trunkline.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from trunkline.llm.mixing import mix, profile_documents, compute_tempered_targets
from trunkline.llm.pii import BASE_KINDS, find_personal_data
from trunkline.llm.repeats import remove_duplicate_substrings
from trunkline.llm.search import top_k_search
from trunkline.llm.sharding import assign_shards, shard_for_key
from trunkline.llm.warc import (
    RECORD_ID_PREFIX,
    read_archives,
    resolve_revisits,
    write_archives,
)
from trunkline.sources.exports import read_table
from trunkline.storage.scratch import create_scratch_folder

SHARDS = 16


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and report each record with its resolved payload size and digest."""
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir, RUN_TIME)
    records = read_archives(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )

    def parse_page_id(column_name: str) -> Column:
        return replace(column_name, lit(RECORD_ID_PREFIX)).cast("long")

    return resolve_revisits(stored(records), "payload_bytes", "payload_digest").select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 85%."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SimilarityConfig(words=4, percent=85)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage and which benchmark items it matches."""
    return find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and report removal counts per document."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def related_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 20th document, using its full text as the query."""
    docs = read_table(spark, sf_dir, "documents")
    return top_k_search(
        docs,
        docs.filter("doc_id % 20 = 0").selectExpr("doc_id AS query_id", "text"),
        k=10,
    )


def training_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample half of all tokens with tempered source, language and topic weights. Includes unselected documents."""
    profiles = profile_documents(read_table(spark, sf_dir, "documents"))
    return mix(profiles, compute_tempered_targets(profiles))


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards, and report its shard after resharding to 17."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    assignments = assign_shards(doc_sizes.withColumn("law", lit("key")), SHARDS)
    return assignments.withColumn("grown_shard", shard_for_key("doc_id", SHARDS + 1))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's PII matches by kind and list all its spans, including those of revealing terms."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents and report the lines dropped per document."""
    docs = read_table(spark, sf_dir, "documents")
    cleaned = apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, min_length=40, min_documents=5)
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on all but the `held_out` third."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
