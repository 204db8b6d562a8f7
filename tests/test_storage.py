"""Tests for warehouse tables, scratch folders and the relational database."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hailfare.errors import TableIntegrityError
from hailfare.operators.frames import create_local_df
from hailfare.storage import compaction, files, scratch
from hailfare.storage.database import Database
from hailfare.storage.warehouse import Grain, TableSpec, Warehouse
from tests.build import parse_timestamp
from tests.compare import values

SPEC = TableSpec(
    "notes",
    {"id": "BIGINT", "noted": "TIMESTAMP_NTZ", "text": "VARCHAR(3)"},
    key=("id",),
    dated_by="noted",
)
# SUNDAY falls in the daylight saving time gap of the session time zone.
SUNDAY = parse_timestamp("2025-03-09 02:30")
MONDAY = parse_timestamp("2025-03-10 09:00")


def make_notes_df(spark, *rows):
    return create_local_df(spark, rows, "id bigint, noted timestamp_ntz, text string")


def stored_files(tmp_path: Path, partition: str = "*") -> list[Path]:
    return sorted(tmp_path.glob(f"warehouse/notes/{partition}/*.parquet"))


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(SPEC)
    table.append(make_notes_df(spark, (1, SUNDAY, "a"), (2, MONDAY, "b")))
    return table


@pytest.fixture
def database(spark):
    return replace(Database.from_session(spark, or_embedded=True), connections=3)


def test_insert_new_skips_existing_keys(spark, table):
    table.insert_new(
        make_notes_df(spark, (1, SUNDAY, "x"), (3, SUNDAY, "c")), [20250309]
    )
    assert values(table.read(), "text") == ["a", "b", "c"]


def test_read_by_day_prunes_other_partitions(table, tmp_path):
    stored_files(tmp_path, "part_day=20250310")[0].write_text(
        "made unreadable for the test"
    )
    assert values(table.read([20250309]), "id") == [1]
    assert table.read([]).isEmpty()


def test_monthly_table_reads_and_replaces_only_requested_dates(
    spark, warehouse, tmp_path, capsys
):
    table = warehouse.table(replace(SPEC, grain=Grain.MONTH))
    timestamps = [
        SUNDAY,
        MONDAY,
        parse_timestamp("2025-03-11 23:59:59"),
        parse_timestamp("2025-04-01"),
        None,
    ]
    table.append(
        make_notes_df(
            spark, *((row_id, ts, "old") for row_id, ts in enumerate(timestamps))
        )
    )
    (april_file,) = stored_files(tmp_path, "part_month=202504")
    assert values(table.read_dates([20250309, 20250311, 0]), "id") == [0, 2, 4]
    table.read_dates([20250310]).explain("formatted")
    assert "GreaterThanOrEqual(noted,2025-03-10T00:00)" in capsys.readouterr().out

    table.replace_dates(
        make_notes_df(spark, (5, SUNDAY, "new")), "noted", [20250309, 20250310]
    )
    assert values(table.read(), "id") == [2, 3, 4, 5]
    assert april_file.exists()


@pytest.mark.parametrize("change", ["append", "replace", "replace_partitions"])
def test_failed_write_leaves_table_unchanged(spark, table, change):
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        getattr(table, change)(
            make_notes_df(spark, (3, SUNDAY, "ok"), (4, MONDAY, "too long"))
        )
    assert values(table.read(), "text") == ["a", "b"]


def test_replace_clears_partitions_without_new_rows(spark, table):
    table.replace(make_notes_df(spark, (3, MONDAY, "c"), (4, None, "d")))
    assert values(table.read(), "id") == [3, 4]


def test_swap_clears_stale_partition_and_skips_unchanged_ones(spark, table, tmp_path):
    monday_files = stored_files(tmp_path, "part_day=20250310")
    table.swap(
        table.read(),
        make_notes_df(
            spark, (1, parse_timestamp("2025-03-11"), None), (2, MONDAY, "b")
        ),
    )
    assert values(table.read(), "id", "noted") == [
        (1, parse_timestamp("2025-03-11")),
        (2, MONDAY),
    ]
    assert stored_files(tmp_path, "part_day=20250310") == monday_files


def test_compaction_reduces_file_count_and_preserves_rows(spark, table, tmp_path):
    monday_files = stored_files(tmp_path, "part_day=20250310")
    for _ in range(2):
        table.append(make_notes_df(spark, (3, SUNDAY, "c"), (4, None, None)))
    assert compaction.compact(table, target_bytes=100) == []
    assert compaction.compact(table) == [0, 20250309]
    assert values(table.read(), "id") == [1, 2, 3, 3, 4, 4]
    assert len(stored_files(tmp_path, "**")) == 3
    assert stored_files(tmp_path, "part_day=20250310") == monday_files


def test_compacts_unpartitioned_table(spark, warehouse, tmp_path):
    table = warehouse.table(replace(SPEC, dated_by=None))
    for _ in range(2):
        table.append(make_notes_df(spark, (1, SUNDAY, "a")))
    compaction.compact(table)
    assert (
        values(table.read(), "id") == [1, 1] and len(stored_files(tmp_path, "**")) == 1
    )


def test_compaction_recovers_all_rows_after_interrupted_commit(
    spark, table, tmp_path, monkeypatch
):
    def fail_between_delete_and_rename(*_, **__):
        (tmp_path / "warehouse/notes/part_day=20250309").rename(tmp_path / "lost")
        raise OSError("staged for the test")

    table.append(make_notes_df(spark, (3, SUNDAY, "c")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="staged"):
        patch.setattr(type(table), "replace_partitions", fail_between_delete_and_rename)
        compaction.compact(table)
    for _ in range(2):
        compaction.compact(table)
        assert values(table.read(), "id") == [1, 2, 3]


def test_change_log_records_changed_days_once_initialized(spark, table):
    assert table.changes.days() is None
    table.changes.clear()
    table.insert_new(make_notes_df(spark, (3, SUNDAY, "c")), [20250309])
    assert table.changes.days() == [20250309]
    table.append(make_notes_df(spark, (4, MONDAY, "d")))
    assert table.changes.days() == [20250309, 20250310]
    table.replace(make_notes_df(spark, (5, MONDAY, "e")))
    assert table.changes.days() is None


def test_new_catalog_discovers_existing_table_and_its_grain(spark, warehouse, table):
    reopened = Warehouse(
        spark, warehouse.location, f"again_{uuid4().hex}", Grain.MONTH
    ).table(SPEC)
    assert reopened.grain is Grain.DAY
    assert values(reopened.read([20250310]), "id") == [2]


def test_warehouse_location_supports_quotes_and_spaces(spark, tmp_path):
    table = Warehouse(
        spark, f"{tmp_path}/the team's data", f"quoted_{uuid4().hex}"
    ).table(SPEC)
    table.append(make_notes_df(spark, (1, SUNDAY, "a")))
    assert values(table.read(), "id") == [1]


def test_rejects_different_location_for_existing_database(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="lies at"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_path = scratch.create_scratch_folder(spark, "test")
    with scratch.short_lived() as outer_scope:
        scoped_path = scratch.create_scratch_folder(spark, "test")
        assert files.path_exists(spark, scoped_path)
        with outer_scope():
            result_path = scratch.create_scratch_folder(spark, "test")
    assert not files.path_exists(spark, scoped_path)
    assert files.path_exists(spark, outer_path) and files.path_exists(
        spark, result_path
    )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    df = spark.range(1)
    checkpointer = scratch.IterationCheckpointer()
    for _ in range(3):
        df, _ = checkpointer.store(df.selectExpr("id + 1 AS id"))
    assert values(df, "id") == [3] and len(list(tmp_path.iterdir())) == 1


def test_scratch_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))


def test_reload_replaces_rows_and_preserves_primary_key(spark, database):
    database.reload(SPEC, make_notes_df(spark, (9, MONDAY, "old")))
    rows = [(1, SUNDAY, None), (2, MONDAY, "b"), (3, None, "c")]
    database.reload(SPEC, make_notes_df(spark, *rows))

    database.read(SPEC, view="stored_notes")
    assert values(spark.table("stored_notes"), *SPEC.columns) == rows
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.append(SPEC, make_notes_df(spark, rows[1]))


def test_database_insert_new_skips_existing_keys(spark, database):
    database.insert_new(SPEC, make_notes_df(spark, (1, SUNDAY, "a")))
    database.insert_new(SPEC, make_notes_df(spark, (1, SUNDAY, "x"), (2, MONDAY, "b")))
    assert values(database.read(SPEC), "text") == ["a", "b"]


def test_database_insert_new_is_idempotent_without_primary_key(spark, database):
    non_unique_spec = replace(SPEC, unique=False)
    rows = [(1, SUNDAY, "a")] * 2 + [(2, MONDAY, "b")]
    assert database.insert_new(non_unique_spec, make_notes_df(spark, *rows[:2])) == 2
    assert database.insert_new(non_unique_spec, make_notes_df(spark, *rows)) == 1
    database.append(non_unique_spec, make_notes_df(spark, rows[2]))
    database.insert_new(non_unique_spec, make_notes_df(spark, *rows))
    assert values(database.read(non_unique_spec), "id") == [1, 1, 2]


def test_keyed_reload_retries_while_making_progress(spark, database, monkeypatch):
    original_append = Database.append

    def commit_one_row_twice(self, spec, df):
        for _ in range(2):
            original_append(self, spec, df.orderBy("id").limit(1))

    with monkeypatch.context() as patch:
        patch.setattr(Database, "append", commit_one_row_twice)
        database.reload(SPEC, make_notes_df(spark, (1, SUNDAY, "a"), (2, MONDAY, "b")))
    assert values(database.read(SPEC), "id") == [1, 2]
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.reload(SPEC, make_notes_df(spark, (1, SUNDAY, "a"), (1, MONDAY, "b")))


def test_reload_restarts_after_duplicate_inserts(spark, database, monkeypatch):
    keyless_spec = replace(SPEC, key=())
    original_append = Database.append
    copy_counts = iter([2, 1])

    def append_copies(self, spec, df):
        copy_index = F.explode(F.sequence(F.lit(1), F.lit(next(copy_counts, 2))))
        original_append(self, spec, df.withColumn("copy", copy_index))

    monkeypatch.setattr(Database, "append", append_copies)
    database.reload(keyless_spec, make_notes_df(spark, (1, MONDAY, "a")))
    assert values(database.read(keyless_spec), "id") == [1]
    with pytest.raises(TableIntegrityError, match="2 rows instead of 1"):
        database.reload(keyless_spec, make_notes_df(spark, (1, MONDAY, "a")))


def test_credentials_come_from_session_conf_and_are_hidden_in_repr(spark, configure):
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_session(spark)
    # The JDBC URL and password are dummy values.
    configure(
        {
            "spark.hailfare.jdbc.url": "jdbc:x:y",
            "spark.hailfare.jdbc.password": "made-up",
        }
    )
    database = Database.from_session(spark)
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database)
