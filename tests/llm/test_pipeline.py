"""End-to-end tests for the corpus pipeline, from raw documents to shards."""

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import replace_words, sample_texts, with_conflicting_columns
from tests.support import create_df, collect_tuples
from trunkline.llm.corpus import stored
from trunkline.sources.exports import read_table


def collect_doc_ids(docs_df):
    return {doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")}


def test_each_stage_filters_previous_stage_output(spark, tiny_dir):
    texts = sample_texts(tiny_dir)
    words = " ".join(texts.values()).split()[::-1]
    new_text = " ".join(words[:400])
    benchmark_text = max(
        sample_texts(tiny_dir, "benchmark", "item_id").values(), key=len
    )
    injected_rows = [
        (9001, None, "en"),
        (9002, "", None),
        (9003, "1234 5678", "en"),
        (9004, new_text),
        (9004, new_text),
        (9005, new_text),
        (9006, replace_words(new_text, [200])),
        (9007, f"{' '.join(words[500:700])} {replace_words(benchmark_text, [9])}"),
        (9008, " ".join(words[1_000:40_000])),
        (None, new_text),
    ]
    docs_df = with_conflicting_columns(
        read_table(spark, tiny_dir, "documents").union(
            create_df(spark, "documents", injected_rows)
        )
    )
    columns = docs_df.columns
    remaining_ids = collect_doc_ids(docs_df)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stored(stage(spark, docs_df, tiny_dir))
        assert (
            sorted(docs_df.columns) == sorted(columns)
            if name == "sharding"
            else docs_df.columns == columns
        )
        output_ids = collect_doc_ids(docs_df)
        assert output_ids <= remaining_ids and len(output_ids) == docs_df.count()
        remaining_ids, removed_by_stage[name] = output_ids, remaining_ids - output_ids

    def get_removed_injected_ids(stage_name):
        return removed_by_stage[stage_name] - texts.keys()

    assert get_removed_injected_ids("language_id") == {9001, 9002, 9003, None}
    assert get_removed_injected_ids("near_duplicates") == {9005, 9006}
    assert get_removed_injected_ids("decontamination") == {9007}
    assert len(
        removed_by_stage["language_id"] | removed_by_stage["decontamination"]
    ) < 0.1 * len(texts)
    assert min(len(remaining_ids), len(removed_by_stage["mixing"])) > len(texts) / 4
    assert not removed_by_stage["sharding"]


def test_empty_input_produces_no_shards(spark, tiny_dir, tmp_path):
    for table in ("documents", "benchmark"):
        read_table(spark, tiny_dir, table).filter(lit(False)).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    sharded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert sharded_df.isEmpty()
