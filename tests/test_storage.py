"""Tests for stores, keyed tables, scratch directories and file readers."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from medlattice.jobs.exchange import export_files
from medlattice.operators import bounded
from medlattice.sources import keyed_table, scratch
from medlattice.sources import store as store_module
from medlattice.sources.filesystem import Location
from medlattice.sources.formats import FILE_FORMATS, format_options
from medlattice.sources.keyed_table import KeyedTable
from medlattice.sources.store import Store, publish
from medlattice.sources.tables import (
    split_by_arrival_time,
    read_claims,
    read_participants,
)
from tests.support import (
    assert_same_rows,
    claim,
    make_form,
    create_table_df,
    collect_by_key,
    make_participant,
    get_physical_plan,
)


def ids(store, table):
    return sorted(row.id for row in store.read(table).collect())


def test_replace_and_append(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("numbers", spark.range(5))
    store.replace("numbers", spark.range(2))
    store.append("numbers", spark.range(7, 8))
    assert ids(Store(spark, str(tmp_path)), "numbers") == [0, 1, 7]
    with pytest.raises(LookupError, match="No table 'other'"):
        store.read("other")
    with pytest.raises(ValueError, match="has the columns"):
        store.append("numbers", spark.range(1).selectExpr("'one' AS id"))


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("first", spark.range(1))
    with pytest.raises(PySparkException, match="executor gone"), store.transaction():
        store.replace("first", spark.range(9))
        store.notes["done"] = True
        assert ids(Store(spark, str(tmp_path)), "first") == [0]
        store.replace(
            "second", spark.range(1).filter(F.raise_error("executor gone").isNull())
        )
    for reader in (store, Store(spark, str(tmp_path))):
        assert (ids(reader, "first"), "second" in reader, reader.notes) == (
            [0],
            False,
            {},
        )


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.replace("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace("numbers", spark.range(3))
    assert ids(Store(spark, str(tmp_path)), "numbers") == [0]


def test_retention_deletes_only_data_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "RETAINED_COMMITS", 2)
    previous_store = Store(spark, str(tmp_path))
    previous_store.replace("numbers", spark.range(1))
    store, written_dirs = Store(spark, str(tmp_path)), []
    for row_count in range(3):
        store.replace("numbers", spark.range(row_count))
        written_dirs += store.folders("numbers")
    assert [Path(directory).exists() for directory in written_dirs] == [
        False,
        True,
        True,
    ]
    assert set(store.superseded_folders()) == {
        *previous_store.folders("numbers"),
        written_dirs[1],
    }


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_empty_table_preserves_schema(spark, tmp_path, partition_by):
    store = Store(spark, str(tmp_path))
    store.replace(
        "nothing", spark.createDataFrame([], "month date, id bigint"), partition_by
    )
    assert (store.read("nothing").dtypes, ids(store, "nothing")) == (
        [("month", "date"), ("id", "bigint")],
        [],
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_publish_preserves_string_partition_values(spark, tmp_path, file_format):
    rows = [("Med/Surg", 1), ("Surgery ", 2), ("100% {odd}", 3), (None, 4)]
    report_df = spark.createDataFrame(rows, "department string, claims int")
    assert_same_rows(
        publish(
            report_df, str(tmp_path), "report", file_format, partition_by="department"
        ).collect(),
        rows,
    )


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_upsert_keeps_highest_version_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", 2)
    may = date(2025, 5, 1)
    june = date(2025, 6, 1)
    schema = "id int, version int, month date"
    table = KeyedTable(
        Store(spark, str(tmp_path)), "rows", "id", ("version",), partition_by
    )
    table.create(
        spark.createDataFrame(
            [(1, None, may, "kept"), (2, 5, None, "newer")], f"{schema}, note string"
        )
    )
    for batch in (
        [(1, 3, june), (2, 4, may)],
        [(1, 2, may), (3, 1, may), (3, 2, None)],
        [(1, 3, june)],
        [(3, 1, may)],
    ):
        table.upsert(spark.createDataFrame(batch, schema))
    assert len(
        table.store.folders("rows_pending")
    ) == 1 and "FullOuter" not in get_physical_plan(table.read())
    expected = [(1, 3, june, "kept"), (2, 5, None, "newer"), (3, 2, None, None)]
    assert_same_rows(table.read().collect(), expected)
    table.compact()
    assert_same_rows(table.store.read("rows").collect(), expected)


def test_small_batches_are_compacted_without_rewriting_large_base_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PENDING_BATCHES", 2)
    table = KeyedTable(
        Store(spark, str(tmp_path)), "rows", "id", ("version",), sorted_by="id"
    )
    table.create(spark.range(50_000).selectExpr("id", "0 AS version"))
    base_dirs = table.store.folders("rows")
    for version in range(1, 5):
        table.upsert(spark.range(version, 6).selectExpr("id", f"{version} AS version"))
    assert (
        table.store.folders("rows") == base_dirs
        and len(table.store.folders("rows_pending")) == 2
    )
    for max_listed_ids in (100, 3):
        monkeypatch.setattr(bounded, "MAX_LISTED_IDS", max_listed_ids)
        assert collect_by_key(
            table.lookup(spark.range(-1, 7)), "id", "version"
        ) == dict(enumerate([0, 1, 2, 3, 4, 4, 0]))


def test_latest_commit_is_found_without_listing_older_commit_dirs(
    spark, tmp_path, monkeypatch
):
    for commit_path in ("m0000/k000/0000000999.json", "m0000/k001/0000001999.json"):
        Location(spark, f"{tmp_path}/commits/{commit_path}").create_text(
            '{"tables": {}, "notes": {}}'
        )
    (tmp_path / "commits/m0000/k002").mkdir()
    listed_names = []
    list_children = Location.children
    monkeypatch.setattr(
        Location,
        "children",
        lambda location: listed_names.extend(list_children(location))
        or list_children(location),
    )
    Store(spark, str(tmp_path)).replace("numbers", spark.range(1))
    assert (
        "0000000999.json" not in listed_names
        and (tmp_path / "commits/m0000/k002/0000002000.json").exists()
    )


def test_compaction_rewrites_partitions_with_sentinel_and_mistyped_dates(
    spark, tmp_path
):
    months = [date(1, 1, 1), date(202, 5, 1), date(1582, 10, 1), date(9999, 12, 1)]
    table = KeyedTable(
        Store(spark, str(tmp_path)),
        "claims",
        "claim_id",
        ("days_in_ar",),
        "service_date",
    )
    for version in (1, 2):
        claims = [
            claim(n, service_date=month, days_in_ar=version)
            for n, month in enumerate(months)
        ]
        table.upsert(create_table_df(spark, "claims", claims))
    table.compact()
    assert collect_by_key(table.read(), "service_date", "days_in_ar") == dict.fromkeys(
        months, 2
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    before_dir = scratch.create_scratch_dir(spark, "before")
    with scratch.scratch_scope():
        scoped_dir = scratch.create_scratch_dir(spark, "inside")
    after_dir = scratch.create_scratch_dir(spark, "after")
    assert [
        Path(directory).exists() for directory in (before_dir, scoped_dir, after_dir)
    ] == [True, False, True]


def test_keep_last_defers_result_cleanup_to_outer_scope(spark):
    with scratch.scratch_scope():
        with scratch.scratch_scope(keep_last=True):
            step_dir, result_dir = (
                Path(scratch.create_scratch_dir(spark, name))
                for name in ("step", "result")
            )
        assert result_dir.exists() and not step_dir.exists()
    assert not result_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_exported_files_round_trip(spark, tmp_path, file_format):
    # These notes cover quoting, escaping and encoding edge cases in the CSV and JSON writers.
    notes = [
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\x00",
        "\ufeff",
        "null",
        "NaN",
        "\u2028",
    ]
    notes += [f"a{note}b{note}" for note in notes]
    participants = [
        make_participant(n, coordinator_note=note, bmi=0.1 + 0.2, race=None)
        for n, note in enumerate(notes)
    ]
    claims = [
        claim(
            1,
            "9999999999999999.99",
            -0.01,
            None,
            service_date=date(1, 1, 1),
            decided_date=date(9999, 12, 31),
        )
    ]
    for table, rows, reader in (
        ("participants", participants, read_participants),
        ("claims", claims, read_claims),
    ):
        source_df = create_table_df(spark, table, rows)
        export_files(source_df, str(tmp_path / table), [file_format])
        export_dir = str(tmp_path / table / file_format)
        assert sorted(reader(spark, export_dir, file_format).collect()) == sorted(
            source_df.collect()
        )


def test_export_replaces_and_archives_previous_export(spark, tmp_path):
    export_files(spark.range(5), str(tmp_path))
    export_files(spark.range(7, 9), str(tmp_path))
    for file_format in FILE_FORMATS:
        exported_df = spark.read.load(
            str(tmp_path / file_format), file_format, header=True, inferSchema=True
        )
        assert exported_df.columns == ["id"] and sorted(
            collect_by_key(exported_df, "id")
        ) == [7, 8]
    (archive_dir,) = tmp_path.glob("_earlier/*/parquet")
    assert spark.read.parquet(str(archive_dir)).count() == 5


def test_missing_input_columns_get_defaults_and_nulls_are_preserved(spark, tmp_path):
    csv_path = tmp_path / "people.csv"
    csv_path.write_text("BMI,site.name,participant_id,age\n31.5,North,7,\n")
    row = read_participants(spark, str(csv_path), "csv").first()
    assert (
        row.participant_id,
        row.bmi,
        row.age,
        row.sex,
        row.visit2_adherence_rate,
    ) == (7, 31.5, None, "Male", 75.0)
    assert row.trial_id is None


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_each_file_is_read_with_its_own_schema(spark, tmp_path, file_format):
    input_dir = str(tmp_path / "site 100%")
    for columns in (
        "1L AS participant_id",
        "2L AS participant_id, 40D AS bmi, 9D AS disease_severity, string(NULL) AS sex",
        "3L AS participant_id, 8D AS disease_severity, double(NULL) AS bmi, 'Female' AS sex",
    ):
        spark.sql(f"SELECT {columns}").write.options(
            **format_options(file_format)
        ).save(input_dir, file_format, "append")
    participants = read_participants(spark, input_dir, file_format).select(
        "participant_id", "bmi", "disease_severity", "sex"
    )
    assert_same_rows(
        participants.collect(),
        [(1, 27.0, 5.0, "Male"), (2, 40.0, 9.0, None), (3, None, 8.0, "Female")],
    )
    assert list(collect_by_key(participants.filter("bmi = 27"), "participant_id")) == [
        1
    ]


def test_reader_discovers_partition_columns(spark, tmp_path):
    participants = spark.sql("SELECT 1 AS participant_id, 7 AS trial_id")
    participants.write.partitionBy("trial_id").csv(f"{tmp_path}/in", header=True)
    assert collect_by_key(
        read_participants(spark, f"{tmp_path}/in", "csv"), "participant_id", "trial_id"
    ) == {1: 7}


def test_csv_is_splittable_without_multiline_and_header_is_validated(spark, tmp_path):
    csv_path = tmp_path / "claims.csv"
    csv_path.write_text(
        "claim_id,biller_note\n" + "".join(f"{n},{'x' * 1000}\n" for n in range(10_000))
    )
    claims = read_claims(spark, str(csv_path), "csv", multi_line=False)
    assert (
        claims.rdd.getNumPartitions() > 1
        and claims.select("claim_id").distinct().count() == 10_000
    )
    with pytest.raises(Py4JJavaError, match="CSV header"):
        read_claims(
            spark, str(csv_path), "csv", columns=["claim_id", "department"]
        ).collect()


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    csv_path = tmp_path / "people.csv"
    csv_path.write_bytes(b"participant_id,age\r\n7,40\r\n8,41\r\n")
    assert collect_by_key(
        read_participants(spark, str(csv_path), "csv"), "participant_id", "age"
    ) == {7: 40, 8: 41}


def test_reader_raises_on_missing_key_column_or_malformed_record(spark, tmp_path):
    (tmp_path / "keyless.csv").write_text("age\n40\n")
    (tmp_path / "mistyped.csv").write_text("participant_id,age\n1,forty\n")
    with pytest.raises(ValueError, match="no participant_id column"):
        read_participants(spark, str(tmp_path / "keyless.csv"), "csv")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_participants(spark, str(tmp_path / "mistyped.csv"), "csv").collect()


def test_split_by_arrival_time_assigns_each_record_to_one_batch(spark):
    forms = create_table_df(
        spark, "participant_forms", [make_form(day, day=day) for day in range(1, 8)]
    )
    batches = [
        sorted(collect_by_key(batch, "form_id"))
        for batch in split_by_arrival_time(forms, 3)
    ]
    assert batches == [[1, 2], [3, 4], [5, 6, 7]]
    assert (
        list(
            split_by_arrival_time(
                forms.filter(F.col("received_at") < datetime(2000, 1, 1))
            )
        )
        == []
    )
