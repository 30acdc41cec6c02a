"""Tests that stored tables and streams reach the same state after repeated, interrupted or out-of-order updates."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from cohortforge.plans import updates
from cohortforge.session import create_local_df
from cohortforge.sources import stored
from cohortforge.sources.results import ResultFolder
from cohortforge.sources.stored import KeyedTable
from cohortforge.sources.tables import table_path
from cohortforge.streaming import final_states_sql, invoices, segments
from cohortforge.streaming.batches import drain
from tests import brute_force
from tests.builders import (
    collect_columns,
    feed,
    make_edge_case_retail_tables,
    make_edge_case_vectors,
    load_valid_vectors,
    write_rows,
)
from tests.sql_support import assert_matches_sql


def append_table_file(data_dir, table, file_index, rows):
    """Add a Parquet file to a table directory and set its mtime, since streams read files in mtime order."""
    path = f"{table_path(str(data_dir), table)}/{file_index}.parquet"
    write_rows(path, table, rows)
    os.utime(path, (file_index + 1, file_index + 1))


def fail_once_after(monkeypatch, method_name, writes):
    """Patch a ``KeyedTable`` method to raise after its ``writes``-th write, before Spark commits the batch."""
    original_method = getattr(KeyedTable, method_name)
    calls = []

    def failing_write(*args):
        original_method(*args)
        calls.append(args)
        if len(calls) == writes:
            raise OSError("a made-up outage")

    monkeypatch.setattr(KeyedTable, method_name, failing_write)


def test_keyed_table_upserts_and_deletes_match_reference_dict(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(stored, "MOST_CHANGE_SETS", 3)
    table = KeyedTable(
        spark, out_dir, "name", "name string, value int", bucket="pmod(hash(name), 2)"
    )
    rng, expected = random.Random(1), {}
    for version in range(7):
        changes = [
            (name, version, rng.random() < 0.3)
            for name in rng.sample([None, *"abcde"], 3)
        ]
        table.upsert(
            create_local_df(spark, changes, "name string, value int, deleted boolean"),
            version,
        )
        expected |= {
            name: None if deleted else value for name, value, deleted in changes
        }
        rows = table.read().collect()
        assert len(rows) == len(dict(rows))
        assert dict(rows) == {
            name: value for name, value in expected.items() if value is not None
        }


def test_compacts_small_changes_without_rewriting_large_bucket(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(stored, "MOST_CHANGE_SETS", 2)
    table = KeyedTable(spark, out_dir, "id", "id bigint, value bigint")
    table.upsert(spark.range(9000).selectExpr("id", "id AS value"), 0)
    (initial_file,) = table.read().inputFiles()
    for version in (1, 2):
        table.upsert(
            create_local_df(
                spark, [(version, -1, version == 1)], f"{table.schema}, deleted boolean"
            ),
            version,
        )
    assert (
        initial_file in table.read().inputFiles()
        and len(table.read().inputFiles()) == 2
    )
    assert sorted(table.read().where("id < 4").collect()) == [(0, 0), (2, -1), (3, 3)]
    assert table.read(version=0).count() == 9000


def test_ignores_partial_writes_and_replayed_versions(spark, out_dir):
    table = KeyedTable(
        spark, out_dir, "product_id", "product_id string, category string, price double"
    )
    table.upsert(create_local_df(spark, [("a", "Toys", 1.0)], table.schema), 0)
    write_rows(
        f"{out_dir}/0000000001-changes/part.parquet",
        "products",
        [("half", "Toys", 0.0)],
    )
    assert table.version() == 0
    for price in (2.0, 3.0):
        table.upsert(create_local_df(spark, [("b", "Toys", price)], table.schema), 1)
    assert sorted(table.read().collect()) == [("a", "Toys", 1.0), ("b", "Toys", 2.0)]


@pytest.mark.parametrize(
    "job",
    [
        updates.merge_sales_delivery,
        updates.upsert_customer_profiles,
        updates.refresh_customer_rfm,
    ],
)
def test_update_jobs_are_idempotent(spark, odd_dir, out_dir, job):
    first, second = (job(spark, odd_dir, out_dir).collect() for _ in range(2))
    assert sorted(first, key=repr) == sorted(second, key=repr)


@pytest.mark.parametrize(
    "job, write, statement",
    [
        (invoices.stream_clean_invoices, "upsert", final_states_sql.CLEAN_INVOICES),
        (invoices.stream_customer_rfm, "upsert", final_states_sql.CUSTOMER_VALUES),
        (invoices.stream_recent_spend, "upsert", final_states_sql.RECENT_SPEND),
        (invoices.stream_issue_counts, "replace", final_states_sql.DAILY_ISSUES),
    ],
    ids=["clean", "values", "recent", "issues"],
)
def test_restarted_stream_matches_batch_result(
    spark, tmp_path, out_dir, monkeypatch, job, write, statement
):
    for table, rows in make_edge_case_retail_tables().items():
        for file_index in range(3):
            append_table_file(tmp_path, table, file_index, rows[file_index::3])
    fail_once_after(monkeypatch, write, writes=2)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job(spark, str(tmp_path), out_dir, files_per_batch=1)
    assert_matches_sql(
        job(spark, str(tmp_path), out_dir, files_per_batch=1), tmp_path, statement
    )
    if job is invoices.stream_clean_invoices:
        quarantined_df = ResultFolder(spark, out_dir).read_table("quarantine/undated")
        assert_matches_sql(quarantined_df, tmp_path, final_states_sql.INVALID_DATE_ROWS)


def test_superseded_duplicate_retracts_its_customer_and_date(spark, tmp_path, out_dir):
    append_table_file(
        tmp_path,
        "shoppers",
        0,
        [(customer_id, "F", 30, "Cash") for customer_id in "ABC"],
    )
    append_table_file(tmp_path, "products", 0, [("toy", "Toys", 5.0)])
    null_key_row, original_row, duplicate_row = feed(
        (None, "C", "1/1/2025", "MK", "toy"),
        ("1", "A", "2/1/2025", "MK", "toy"),
        ("1", "B", "1/6/2025", "MK", "toy"),
    )
    for file_index, (rows, expected_id) in enumerate(
        [([duplicate_row], "B"), ([null_key_row, original_row], "A")]
    ):
        append_table_file(tmp_path, "invoices", file_index, rows)
        for job in (invoices.stream_customer_rfm, invoices.stream_recent_spend):
            actual = job(spark, str(tmp_path), f"{out_dir}/{job.__name__}").collect()
            assert [(row.customer_id, row[-1]) for row in actual] == [
                (expected_id, 5.0)
            ]


@pytest.mark.parametrize(
    "job, statement",
    [
        (invoices.stream_customer_rfm, final_states_sql.CUSTOMER_VALUES),
        (invoices.stream_recent_spend, final_states_sql.RECENT_SPEND),
    ],
    ids=["values", "recent"],
)
def test_batches_neither_read_nor_rewrite_untouched_buckets(
    spark, tmp_path, out_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(stored, "MOST_CHANGE_SETS", 2)
    append_table_file(
        tmp_path, "shoppers", 0, [(f"C{i}", "F", 30, "Cash") for i in range(60)]
    )
    append_table_file(tmp_path, "products", 0, [("toy", "Toys", 5.0)])
    history = [
        (f"I{i}0000", f"C{i}", f"1/{i % 12 + 1}/2024", "MK", "toy") for i in range(60)
    ]
    rows = feed(
        *history, *((f"I7000{i}", "C7", "1/12/2024", "MK", "toy") for i in range(1, 5))
    )
    append_table_file(tmp_path, "invoices", 0, rows[:60])
    job(spark, str(tmp_path), out_dir)

    scanned_buckets = set()
    original_scan = KeyedTable._scan

    def scan_spy(table, parts):
        scanned_buckets.update(
            (Path(table.path).name, Path(bucket_dir).name) for bucket_dir, _ in parts
        )
        return original_scan(table, parts)

    for file_index, row in enumerate(rows[60:], start=1):
        append_table_file(tmp_path, "invoices", file_index, [row])
    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    monkeypatch.setattr(
        invoices,
        "drain",
        lambda *args, **writers: (drain(*args, **writers), monkeypatch.undo()),
    )
    assert_matches_sql(
        job(spark, str(tmp_path), out_dir, files_per_batch=1), tmp_path, statement
    )

    for table in {"ledger", "customer_values", "daily_spend"} & set(
        os.listdir(out_dir)
    ):
        rewritten_buckets = {
            path.name for path in Path(out_dir, table).glob("*[1-9]-*/bucket=*")
        }
        read_buckets = {bucket for name, bucket in scanned_buckets if name == table}
        assert len(list(Path(out_dir, table).glob("*0-changes/bucket=*"))) >= 8
        assert len(rewritten_buckets) == 1 and len(read_buckets) <= (
            4 if table == "daily_spend" else 1
        )


@pytest.fixture
def vector_files(tmp_path):
    for file_index in range(3):
        append_table_file(
            tmp_path,
            "shopper_vectors",
            file_index,
            make_edge_case_vectors()[file_index::3],
        )
    return str(tmp_path)


def test_restarted_stream_assigns_each_customer_exactly_once(
    spark, vector_files, out_dir, monkeypatch
):
    fail_once_after(monkeypatch, "replace", writes=2)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        segments.stream_assign_segments(spark, vector_files, out_dir, files_per_batch=1)
    sizes_df = segments.stream_assign_segments(
        spark, vector_files, out_dir, files_per_batch=1
    )
    assert_matches_sql(sizes_df, vector_files, final_states_sql.SEGMENT_SIZES)
    results = ResultFolder(spark, out_dir)
    ids = load_valid_vectors(vector_files)[0]
    assert (
        collect_columns(results.read_table("assignments"))["customer_id"].tolist()
        == ids.tolist()
    )
    assert results.read_table("quarantine/vectors").count() == len(
        make_edge_case_vectors()
    ) - len(ids)


def test_streaming_kmeans_centres_equal_means_of_assigned_vectors(
    spark, vector_files, out_dir, monkeypatch
):
    fail_once_after(monkeypatch, "replace", writes=2)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        segments.stream_kmeans_centres(spark, vector_files, out_dir, files_per_batch=1)
    actual = collect_columns(
        segments.stream_kmeans_centres(spark, vector_files, out_dir, files_per_batch=1),
        "cluster",
    )

    ids, vectors, personas = load_valid_vectors(vector_files)
    centres = np.array(
        [vectors[personas == persona].mean(axis=0) for persona in actual["cluster"]]
    )
    labels = np.full(len(ids), -1)
    for file_index in range(3):
        batch_mask = np.isin(
            ids, [row[0] for row in make_edge_case_vectors()[file_index::3]]
        )
        labels[batch_mask] = brute_force.nearest_centres(vectors[batch_mask], centres)[
            0
        ]
        is_assigned = labels >= 0
        centres[np.unique(labels[is_assigned])] = brute_force.cluster_means(
            vectors[is_assigned], labels[is_assigned]
        )
    assert (
        actual["customers"].tolist()
        == np.bincount(labels, minlength=len(centres)).tolist()
    )
    assert actual["centre"] == pytest.approx(centres)
