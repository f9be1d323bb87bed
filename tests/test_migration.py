"""Tests for migration data cleansing, PII protection, transfer and reconciliation."""

import hashlib
import itertools
import json
import random
import re
from collections import Counter, defaultdict
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.graphs import reference_components
from tests.support import (
    CrashingLakehouse,
    assert_same_rows,
    at,
    by_key,
    create_df,
    local_path,
    records,
    run_duckdb_query,
    collect_tuples,
    write_exports,
)
from trunkline.defaults import FIRST_HIGH_WATER_MARK
from trunkline.definitions import load_definition
from trunkline.migration import archive, online
from trunkline.migration.audit import draw_stratified_sample, migration_audit_sample
from trunkline.migration.catch_up import (
    MIGRATED_SERVICES,
    apply_service_changes,
    high_water_mark,
    incremental_service_pull,
)
from trunkline.migration.cleansing import (
    CLEAN_SERVICES,
    QUARANTINED_SERVICES,
    normalize_customers,
    service_rule_validation,
    normalize_customer_fields,
)
from trunkline.migration.compaction import compact_table
from trunkline.migration.identities import cluster_identities, legacy_customer_matches
from trunkline.migration.protection import (
    PROTECTED_CUSTOMERS,
    Secrets,
    encrypt_customer_contacts,
    protect_contacts,
    decrypt_contacts,
)
from trunkline.migration.reconciliation import compare_blocks, reconcile_block_checksums
from trunkline.sources.exports import read_table
from trunkline.storage.lakehouse import Table

# Dummy key and salt, for tests only.
TEST_SECRETS = Secrets(b"0123456789abcdef", "pepper")


def tidy_by_hand(customer):
    def normalize_whitespace(field):
        return re.sub("[ \t\r\n\u00a0]+", " ", customer[field] or "").strip(" ")

    return {
        "customer_id": customer["customer_id"],
        **{
            name: normalize_whitespace(name).upper() or None
            for name in ("customer_name", "account_type", "postal_code")
        },
        "contact_email": normalize_whitespace("contact_email").lower() or None,
        "contact_phone": re.sub("[^0-9]", "", customer["contact_phone"] or "") or None,
    }


def test_customer_normalization_matches_reference(spark, data_dir):
    expected = map(tidy_by_hand, records(read_table(spark, data_dir, "customers")))
    assert_same_rows(normalize_customers(spark, data_dir), expected)


def test_normalization_is_idempotent_on_unicode_edge_cases(spark):
    texts = [
        "",
        " \u00a0\t",
        " stra\u00dfe\r\n 007 ",
        "e\u0301 \u00e9",
        "\u0130i\u0131",
        "a\u2003b",
        "\u0667",
        None,
    ]
    customers = create_df(
        spark,
        "customers",
        [(customer_id, *[text] * 5) for customer_id, text in enumerate(texts)],
    )
    expected = list(map(tidy_by_hand, records(customers)))
    for result in (
        normalize_customer_fields(customers),
        normalize_customer_fields(normalize_customer_fields(customers)),
    ):
        assert_same_rows(result.select(*expected[0]), expected)


def brute_force_matches(customers, tmp_path):
    normalized = [
        tidy_by_hand(row) | {"source_system": row["source_system"]} for row in customers
    ]
    # DuckDB computes edit distance on bytes, so first map each character to a single byte within each postal code.
    char_maps = defaultdict(dict)
    for row in normalized:
        char_map = char_maps[row["postal_code"]]
        encoded = (
            char_map.setdefault(char, chr(1 + len(char_map)))
            for char in row["customer_name"] or ""
        )
        row["customer_name"] = "".join(encoded) or None
    assert max(map(len, char_maps.values())) < 128
    query = """
        SELECT a.customer_id, b.customer_id AS other_customer_id, postal_code,
               levenshtein(a.customer_name, b.customer_name) AS name_distance
        FROM customers a JOIN customers b USING (postal_code)
        WHERE a.customer_id < b.customer_id AND a.source_system <> b.source_system AND name_distance <= 2"""
    return run_duckdb_query(
        query, write_exports(tmp_path / "tidy", customers=normalized)
    )


def test_fuzzy_name_matching_equals_brute_force(spark, data_dir, tmp_path):
    expected = brute_force_matches(
        records(read_table(spark, data_dir, "customers")), tmp_path
    )
    assert_same_rows(legacy_customer_matches(spark, data_dir), expected)


def test_fuzzy_name_matching_with_skewed_postal_code(spark, as_if_large, tmp_path):
    rng = random.Random(3)
    alphabet = "AB\u00c9\U0001f600"
    base_names = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 22))) for _ in range(400)
    ]

    def add_typos(name):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(name) + 1)
            name = (
                name[:position]
                + rng.choice(["", *alphabet])
                + name[position + rng.randrange(2) :]
            )
        return name

    customers = [
        (
            customer_id,
            add_typos(rng.choice(base_names)),
            None,
            None,
            None,
            rng.choice("11111111112"),
            rng.choice("xyz"),
        )
        for customer_id in range(2500)
    ]
    export_dir = write_exports(tmp_path / "crowded", customers=customers)
    expected = brute_force_matches(
        records(read_table(spark, export_dir, "customers")), tmp_path
    )
    assert set(expected["name_distance"].to_pylist()) == {0, 1, 2}
    assert_same_rows(legacy_customer_matches(spark, export_dir), expected)


def test_identity_clusters_match_connected_components(spark, at_any_size, data_dir):
    # Synthetic phone numbers: one at the placeholder frequency threshold and one just above it.
    boundary_rows = [
        {"customer_id": -i, "contact_phone": f"00{i > 20:d}"} for i in range(1, 42)
    ]
    customers = read_table(spark, data_dir, "customers").union(
        create_df(spark, "customers", boundary_rows)
    )
    source_systems = by_key(customers, "customer_id", "source_system")
    ids_by_contact = defaultdict(list)
    for row in map(tidy_by_hand, records(customers)):
        for field in filter(row.get, ("contact_email", "contact_phone")):
            ids_by_contact[field, row[field]].append(row["customer_id"])
    edges = [
        pair
        for ids in ids_by_contact.values()
        if len(ids) <= 20
        for pair in itertools.combinations(ids, 2)
    ]
    expected = [
        (
            customer_id,
            min(cluster),
            len(cluster),
            len({source_systems[member] for member in cluster} - {None}),
        )
        for customer_id, cluster in reference_components(source_systems, edges).items()
    ]
    assert collect_tuples(cluster_identities(customers)) == expected


def test_contacts_are_encrypted_at_rest_and_round_trip(spark, lake, data_dir):
    result = encrypt_customer_contacts(spark, data_dir, lake, TEST_SECRETS)
    pii_columns = ("customer_name", "contact_phone", "contact_email")
    expected = [
        (
            customer_id,
            name,
            phone,
            (
                None
                if email is None
                else hashlib.sha256((TEST_SECRETS.salt + email).encode()).hexdigest()
            ),
        )
        for customer_id, name, phone, email in collect_tuples(
            read_table(spark, data_dir, "customers"), "customer_id", *pii_columns
        )
    ]
    assert (
        collect_tuples(
            result, "customer_id", "restored_name", "restored_phone", "email_hash"
        )
        == expected
    )
    assert set(pii_columns).isdisjoint(lake.read(PROTECTED_CUSTOMERS).columns)
    ciphertexts = collect_tuples(result.select("phone_cipher").dropna())
    assert (
        len(set(ciphertexts))
        == len(ciphertexts)
        > len({phone for _, _, phone, _ in expected})
    )


def test_decryption_fails_with_wrong_key_or_customer_id(spark):
    protected = protect_contacts(create_df(spark, "customers", [(1, "")]), TEST_SECRETS)
    assert collect_tuples(
        decrypt_contacts(protected, TEST_SECRETS), "restored_name", "restored_phone"
    ) == [("", None)]
    cases = [
        (protected, Secrets(bytes(16), "")),
        (protected.withColumn("customer_id", lit(2)), TEST_SECRETS),
    ]
    for df, secrets in cases:
        with pytest.raises((PySparkException, Py4JJavaError), match="AES_CRYPTO_ERROR"):
            decrypt_contacts(df, secrets).collect()


def test_secrets_do_not_leak_into_query_plans(spark, tiny_dir, capsys):
    protect_contacts(read_table(spark, tiny_dir, "customers"), TEST_SECRETS).explain(
        extended=True
    )
    output = capsys.readouterr().out.lower() + repr(TEST_SECRETS)
    assert not any(
        secret in output
        for secret in (
            TEST_SECRETS.salt,
            TEST_SECRETS.key.hex(),
            TEST_SECRETS.key.decode(),
        )
    )


def test_block_checksums_agree_with_row_level_comparison(spark, large_dir):
    def read_blocks(table):
        query = f"SELECT floor(service_id / 1000)::BIGINT AS id, list_sort(list(t::TEXT)) AS rows FROM {table} t"
        return {
            block["id"]: block["rows"]
            for block in records(run_duckdb_query(f"{query} GROUP BY id", large_dir))
        }

    source = read_blocks("services")
    target = read_blocks("migrated_services")
    expected = {
        (
            block,
            len(source.get(block, [])),
            len(target.get(block, [])),
            source.get(block) == target.get(block),
        )
        for block in source | target
    }
    result = collect_tuples(
        reconcile_block_checksums(spark, large_dir),
        "block_id",
        "source_rows",
        "target_rows",
        "is_equal",
    )
    assert Counter(result) == Counter(expected)
    assert {is_equal for *_, is_equal in result} == {True, False}


def test_checksums_detect_corruption_and_ignore_row_order(spark):
    cases = {
        "reordered": ([("a", "b"), ("c", "d")], [("c", "d"), ("a", "b")]),
        "tripled": ([("a", "b")], [("a", "b")] * 3),
        "slid into a null": ([("a", None)], [(None, "a")]),
        "emptied": ([(None, "b")], [("", "b")]),
        "split elsewhere": ([("ab", "c")], [("a", "bc")]),
        "swapped between rows": ([("a", "b"), ("c", "d")], [("a", "d"), ("c", "b")]),
    }
    source, target = (
        create_df(
            spark,
            "id long, x string, y string",
            [(-case, *row) for case, rows in enumerate(side) for row in rows],
        )
        for side in zip(*cases.values(), strict=True)
    )
    is_equal_by_block = by_key(
        compare_blocks(source, target, "id", block_size=1), "block_id", "is_equal"
    )
    assert [name for case, name in enumerate(cases) if is_equal_by_block[-case]] == [
        "reordered"
    ]


def test_audit_sample_is_uniform_with_exact_size_per_stratum(spark, large_dir):
    query = """
        SELECT s.service_id, s.service_status, count(m.service_id) = 1 AND bool_and(s::TEXT = m::TEXT) AS intact,
               percent_rank() OVER (PARTITION BY s.service_status ORDER BY s.service_id) < 0.5 AS lower_half
        FROM services s LEFT JOIN migrated_services m USING (service_id) GROUP BY s.service_id, s.service_status"""
    services = {
        row["service_id"]: row for row in records(run_duckdb_query(query, large_dir))
    }
    sample = migration_audit_sample(spark, large_dir)
    intact_by_id = by_key(sample, "service_id", "copied_intact")
    assert intact_by_id == {
        service_id: services[service_id]["intact"] for service_id in intact_by_id
    }

    strata = Counter(row["service_status"] for row in services.values())
    sample_sizes = Counter(
        collect_tuples(sample, "service_status", "stratum_rows", "sample_rows")
    )
    assert sample_sizes == {
        (status, count, (count + 49) // 50): (count + 49) // 50
        for status, count in strata.items()
    }
    assert (
        0.4
        < sum(services[service_id]["lower_half"] for service_id in intact_by_id)
        / len(intact_by_id)
        < 0.6
    )


def test_sample_depends_on_seed_not_row_order(spark, as_if_large):
    df = spark.range(500).withColumn("kind", when(col("id") % 5 > 0, "common"))
    baseline, shuffled, reseeded = (
        collect_tuples(draw_stratified_sample(input_df, "id", "kind", 50, seed))
        for input_df, seed in ((df, 1), (df.orderBy(F.hash("id")), 1), (df, 2))
    )
    assert baseline == shuffled != reseeded
    assert Counter(kind for _, kind, *_ in baseline) == {"common": 8, None: 2}


def test_every_service_is_either_clean_or_quarantined(spark, lake, tiny_dir):
    service_rule_validation(spark, tiny_dir, lake)
    combined = lake.read(CLEAN_SERVICES).union(
        lake.read(QUARANTINED_SERVICES).drop("broken_rules")
    )
    assert_same_rows(combined, read_table(spark, tiny_dir, "services"))


def test_incremental_rerun_pulls_no_rows_and_preserves_high_water_mark(
    spark, lake, tiny_dir
):
    first_run = incremental_service_pull(spark, tiny_dir, lake).toArrow()
    max_updated_at = max(
        row["updated_at"] for row in records(first_run) if row["pulled"]
    )
    assert (
        high_water_mark(lake, MIGRATED_SERVICES)
        == max_updated_at
        > FIRST_HIGH_WATER_MARK
    )
    second_run = incremental_service_pull(spark, tiny_dir, lake)
    assert second_run.filter("pulled").isEmpty()
    assert_same_rows(second_run.drop("pulled"), first_run.drop_columns("pulled"))
    assert high_water_mark(lake, MIGRATED_SERVICES) == max_updated_at


def test_change_log_merge_is_idempotent(spark, lake, tiny_dir):
    first_run = apply_service_changes(spark, tiny_dir, lake).toArrow()
    assert_same_rows(apply_service_changes(spark, tiny_dir, lake), first_run)


FRAGMENTS = Table("bronze", "fragments", ("day",))


@pytest.fixture
def fragments(spark, lake):
    """Write day partitions 0, 1 and null as ten files each (with duplicates and nulls), and day 9 as one file."""
    small_files_df = spark.range(3000, numPartitions=10).selectExpr(
        "nullif(id % 7, 0) AS value", "nullif(id % 3, 2) AS day"
    )
    return lake.overwrite(
        FRAGMENTS, small_files_df.union(spark.sql("SELECT 1L, 9L"))
    ).toArrow()


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, lake, fragments
):
    (compacted_file,) = (
        path for path in lake.read(FRAGMENTS).inputFiles() if "day=9" in path
    )
    assert collect_tuples(compact_table(lake, FRAGMENTS)) == [
        (0, 10, 1),
        (1, 10, 1),
        (9, 1, 1),
        (None, 10, 1),
    ]
    files = set(lake.read(FRAGMENTS).inputFiles())
    compact_table(lake, FRAGMENTS)
    assert compacted_file in files == set(lake.read(FRAGMENTS).inputFiles())
    assert_same_rows(spark.table(lake.name(FRAGMENTS)), fragments)


def test_compaction_splits_partitions_above_target_size(lake, fragments):
    partition_bytes = sum(
        local_path(path).stat().st_size
        for path in lake.read(FRAGMENTS).inputFiles()
        if "day=0" in path
    )
    assert (
        by_key(
            compact_table(lake, FRAGMENTS, target_bytes=partition_bytes * 2 // 5),
            "day",
            "files_after",
        )[0]
        == 3
    )
    assert_same_rows(lake.read(FRAGMENTS), fragments)


def test_batched_compaction_cleans_up_staging_files(spark, lake, fragments):
    assert set(
        by_key(
            compact_table(lake, FRAGMENTS, group_bytes=1), "day", "files_after"
        ).values()
    ) == {1}
    assert_same_rows(lake.read(FRAGMENTS), fragments)
    all_files_df = spark.read.option("recursiveFileLookup", "true").parquet(lake.root)
    assert all_files_df.count() == len(records(fragments))


def test_online_migration_skips_verified_tables_and_repairs_corrupted_tables(
    spark, lake, tiny_dir
):
    report = collect_tuples(
        online.online_migration_run(spark, tiny_dir, lake, TEST_SECRETS)
    )
    assert all(row[-1] and row[-2] > 0 for row in report)
    merged_sql = load_definition("apply_service_changes")
    queries = ["FROM services", merged_sql, f"({merged_sql}) EXCEPT ALL FROM services"]
    queries.append(f"FROM services EXCEPT ALL ({merged_sql})")
    row_counts = {row[0]: row[1:5] for row in report}
    assert row_counts["services"] == tuple(
        run_duckdb_query(query, tiny_dir).num_rows for query in queries
    )
    assert (
        row_counts["network_elements"][2:] == (0, 0)
        and row_counts["customers"][2] == row_counts["customers"][3] > 0
    )
    customer_dtypes = dict(lake.read(online.TARGET_TABLES["customers"]).dtypes)
    assert {customer_dtypes[name] for name in online.PII_COLUMNS} == {"binary"}

    locations = {
        name: lake.location(table) for name, table in online.TARGET_TABLES.items()
    }
    next(local_path(locations["circuits"]).glob("*.zstd.parquet")).write_bytes(
        b"damaged for the test"
    )
    next(local_path(locations["services"]).glob("*.zstd.parquet")).unlink()
    rerun_report = collect_tuples(
        online.online_migration_run(spark, tiny_dir, lake, TEST_SECRETS)
    )
    assert [row[:6] for row in rerun_report] == [row[:6] for row in report]
    rewritten = {
        name
        for name, table in online.TARGET_TABLES.items()
        if lake.location(table) != locations[name]
    }
    assert rewritten <= {"circuits", "services"}
    assert lake.read(online.VALIDATIONS).filter("verified").count() == 10


def test_compaction_recovers_from_crash_during_file_replacement(lake, fragments):
    with pytest.raises(RuntimeError, match="simulated crash"):
        compact_table(CrashingLakehouse(lake), FRAGMENTS)
    next(local_path(lake.location(FRAGMENTS)).glob("day=0/*.parquet")).unlink()
    compact_table(lake, FRAGMENTS)
    assert_same_rows(lake.read(FRAGMENTS), fragments)


def test_compaction_preserves_rows_appended_after_crash(spark, lake, fragments):
    with pytest.raises(RuntimeError, match="simulated crash"):
        compact_table(CrashingLakehouse(lake), FRAGMENTS)
    appended = create_df(
        spark, "value long, day long", [(1, 0), (1, 0), (99, None), (99, 9), (99, 10)]
    )
    lake.append(FRAGMENTS, appended)
    assert set(
        by_key(compact_table(lake, FRAGMENTS), "day", "files_after").values()
    ) == {1}
    assert_same_rows(lake.read(FRAGMENTS), records(fragments) + records(appended))


@pytest.fixture
def four_days(spark):
    times = [
        at(days=day, microseconds=micros) for day in (1, 3) for micros in (-1, 0, 0)
    ]
    return create_df(
        spark,
        "network_events",
        [("a", None, "", "7", time, "\u00b0", time) for time in times],
    )


def test_archive_reports_chunk_statistics(spark, tiny_dir, tmp_path):
    query = """
        SELECT ingestion_time::DATE AS chunk_date, count(*) AS row_count, min(ingestion_time) AS first_ingestion,
               max(ingestion_time) AS last_ingestion, sum(7 - list_count([UNPACK(COLUMNS(*)::TEXT)])) AS null_cells,
               coalesce(sum(strlen(details)), 0) AS details_bytes, true AS verified
        FROM network_events GROUP BY ALL"""
    chunks = archive.compressed_archive_transfer(spark, tiny_dir, str(tmp_path))
    assert_same_rows(chunks.drop("stored_bytes"), run_duckdb_query(query, tiny_dir))
    bytes_on_disk = sum(
        path.stat().st_size for path in tmp_path.glob("chunks/*/*.zstd.parquet")
    )
    assert chunks.agg(F.sum("stored_bytes")).first()[0] == bytes_on_disk


def test_archive_resumes_after_failure_and_repairs_corrupted_chunks(
    spark, four_days, tmp_path, monkeypatch
):
    original_copy_chunks = archive.copy_chunks

    def fail_on_last_day(source, days, archive_dir):
        if date(2024, 1, 13) in days:
            raise ConnectionError
        original_copy_chunks(source, days, archive_dir)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(archive, "copy_chunks", fail_on_last_day)
        archive.transfer_to_archive(four_days, str(tmp_path), rows_per_commit=4)
    *intact_files, corrupted_file = sorted(tmp_path.glob("chunks/*/*.parquet"))
    corrupted_file.write_bytes(corrupted_file.read_bytes()[:-20])

    archive.transfer_to_archive(four_days, str(tmp_path))
    assert len(intact_files) == 2 and all(path.exists() for path in intact_files)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/chunks").drop("chunk_date"), four_days
    )
    (manifest,) = tmp_path.glob("manifest/*.json")
    entries = list(map(json.loads, manifest.read_text().splitlines()))
    assert sorted(
        entry["row_count"]
        for entry in entries
        if entry["verified"] and entry["checksum"]
    ) == [1, 1, 2, 2]
