"""Tests for landing sources, versioned tables and the shared staging folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendspark.sources import tables
from lendspark.sources.files import Folder
from lendspark.sources.landing import SourceError, check_source, read_source
from lendspark.sources.scratch import get_shared_folder, stage
from lendspark.sources.store import Store
from lendspark.sources.tables import IdempotencyKey
from tests.support import create_df, collect_records


@pytest.fixture
def table(spark, store):
    return Store(spark, store).table("gold", "things")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "key string, value int", pairs)


def read_sorted_rows(table):
    return table.read().orderBy("key", "value").collect()


def test_failed_write_preserves_existing_rows_and_allows_next_write(table, rows):
    table.replace(rows(("a", 1)))
    failing_df = (
        rows(("b", 2))
        .repartition(2)
        .withColumn("value", F.raise_error("lost").cast("int"))
    )

    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert read_sorted_rows(table) == [("a", 1)]

    table.replace(rows(("c", 3)))
    assert read_sorted_rows(table) == [("c", 3)]


@pytest.mark.parametrize("layout", [{}, {"key": ["key"]}, {"partition": "key"}])
@pytest.mark.parametrize("chosen, expected", [(None, "ZSTD"), ("gzip", "GZIP")])
def test_all_versions_use_zstd_unless_session_overrides_codec(
    spark, store, layout, chosen, expected
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    table = Store(session, store).table("gold", "things")

    for value in (1, 2):
        table.replace(
            create_df(session, "key string, value int", [("a", value)]), **layout
        )

    file_metadata = [pq.read_metadata(path) for path in Path(store).rglob("*.parquet")]
    codecs = [
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    ]
    assert codecs == [expected] * 2
    assert read_sorted_rows(table) == [("a", 2)]


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    snapshot_df = table.replace(rows(("a", 1)))

    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))

    assert (snapshot_df.collect(), read_sorted_rows(table)) == ([("a", 1)], [("a", 2)])


def test_append_skips_duplicate_idempotency_keys(table, rows):
    for batch_id in (0, 0, 1, 0, 1):
        table.append(rows(("a", batch_id)), IdempotencyKey("feed", batch_id))
    table.append(rows(("b", 0)), IdempotencyKey("other feed"))

    assert read_sorted_rows(table) == [("a", 0), ("a", 1), ("b", 0)]


def test_upsert_replaces_or_deletes_all_rows_with_matching_keys(table, rows):
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)))

    changes_df = rows(("a", 6), ("a", 6), ("b", None), ("d", 7), (None, 8))
    table.upsert(changes_df, ["key"], remove=F.isnull("value"))

    assert read_sorted_rows(table) == [
        (None, 8),
        ("a", 6),
        ("a", 6),
        ("c", 4),
        ("d", 7),
    ]


def get_input_folders(df):
    return {Path(path).parent.name for path in df.inputFiles()}


def test_large_upserts_trigger_compaction_and_preserve_idempotency_keys(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_RATIO", 1.5)
    table.replace(rows(("a", 0), ("b", 0)).coalesce(1))

    for value in (1, 2, 1):
        table.upsert(rows(("a", value)), ["key"], IdempotencyKey(f"batch {value}"))

    assert read_sorted_rows(table) == [("a", 2), ("b", 0)]
    assert len(get_input_folders(table.read())) == 1


def test_large_appends_trigger_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MERGE_RATIO", 2)

    for batch_id in (0, 1, 2, 2):
        table.append(rows(("a", 1)), IdempotencyKey("feed", batch_id))

    assert read_sorted_rows(table) == [("a", 1)] * 3
    assert len(get_input_folders(table.read())) == 1


def test_compacting_small_upserts_preserves_base_version_and_deletes(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_RATIO", 2)
    expected = {f"k{n}": n for n in range(5_000)}
    table.replace(rows(*expected.items()), key=["key"])

    for n in range(9):
        expected |= (change := {f"k{n % 5}": None if n % 2 else -n})
        table.upsert(rows(*change.items()), ["key"], remove=F.isnull("value"))

    assert dict(read_sorted_rows(table)) == {
        key: n for key, n in expected.items() if n is not None
    }
    assert (
        "version=1" in get_input_folders(table.read())
        and len(get_input_folders(table.read())) <= 4
    )


def test_key_lookup_skips_files_without_matching_keys(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_KEYED_FILE", 10)
    table.replace(
        rows((None, 0), ("é😀", 0), *((f"k{n:03}", 0) for n in range(198))), key=["key"]
    )
    table.upsert(rows(("k100", 1)), ["key"])

    for keys, expected_rows, file_count in [
        (["k100"], [("k100", 1)], 2),
        (["k008", "k009", "k009"], [("k008", 0), ("k009", 0)], 2),
        ([None, "é😀"], [(None, 0), ("é😀", 0)], 2),
        (["k008x", "ü"], [], 0),
    ]:
        matched_df = table.rows_for(rows(*((key, 0) for key in keys)))
        assert (matched_df.orderBy("key").collect(), len(matched_df.inputFiles())) == (
            expected_rows,
            file_count,
        )


def test_write_rejects_schema_or_key_mismatch(table, rows):
    table.replace(rows(("a", 0)))
    table.upsert(rows(("a", 1)), ["key"])

    with pytest.raises(ValueError, match="holds"):
        table.append(rows(("b", 2)).drop("value"))
    with pytest.raises(ValueError, match="keyed by"):
        table.upsert(rows(("b", 2)), ["value"])


def test_table_exists_only_after_first_write(table, rows):
    with pytest.raises(FileNotFoundError):
        table.read()

    table.create(rows().schema)

    assert table.exists() and read_sorted_rows(table) == []


def test_only_replaced_versions_are_listed_as_unused(spark, store, table, rows):
    table.replace(rows(("a", 1)))
    table.replace(rows(("a", 2)))
    table.upsert(rows(("b", 3)), ["key"])

    assert Store(spark, store).unused_paths() == [f"{table.path}/version=1"]


@pytest.mark.parametrize("name", ["", " ", "..", "a/b"])
def test_store_rejects_blank_names_and_path_traversal(spark, store, name):
    with pytest.raises(ValueError, match="not a valid name"):
        Store(spark, store).table(name, "things")


def test_stage_writes_to_shared_folder(spark, rows):
    (staged_path,) = stage(rows(("a", 1))).inputFiles()

    assert spark.conf.get("spark.checkpoint.dir") in staged_path


def test_shared_folder_falls_back_to_warehouse_dir():
    sc = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///dw"}, sparkContext=sc
    )

    assert get_shared_folder(session) == "hdfs:///dw"


def test_existing_folder_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_for_this_run()


def write_requests(landing_dir, file_stem="first", **overrides):
    default_columns = {
        "REQUEST_ID": pa.array([1], pa.int32()),
        "Customer_Id": ["C"],
        "loan_amount": pa.array([5], pa.decimal128(9, 1)),
        "loan_product": ["Lease"],
        "industry": ["Retail"],
        "state": ["NSW"],
        "credit_score": pa.array([700], pa.int16()),
    }
    columns = {
        name: values
        for name, values in (default_columns | overrides).items()
        if values is not None
    }
    path = landing_dir / "advisor_requests.parquet"
    path.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), path / f"{file_stem}.parquet")
    return str(landing_dir)


def test_source_accepts_any_column_case_and_narrower_types(spark, tmp_path):
    landing_dir = write_requests(tmp_path)

    check_source(spark, landing_dir, "advisor_requests")

    (row,) = collect_records(read_source(spark, landing_dir, "advisor_requests"))
    assert list(row.values()) == [1, "C", 5, "Lease", "Retail", "NSW", 700]


@pytest.mark.parametrize(
    "change, complaint",
    [
        ({"state": None}, "state is missing"),
        ({"industry": [date(2024, 1, 1)]}, "industry is date"),
        ({"loan_amount": pa.array([5], pa.decimal128(9, 3))}, "does not fit"),
    ],
)
def test_check_source_rejects_incompatible_schema(spark, tmp_path, change, complaint):
    with pytest.raises(SourceError, match=complaint):
        check_source(spark, write_requests(tmp_path, **change), "advisor_requests")


def test_check_source_rejects_conflicting_types_across_files(spark, tmp_path):
    write_requests(tmp_path)
    landing_dir = write_requests(tmp_path, "second", credit_score=["high"])

    with pytest.raises(SourceError, match="differ in their types"):
        check_source(spark, landing_dir, "advisor_requests")
