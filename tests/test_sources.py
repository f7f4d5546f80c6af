"""Tests for file I/O: CSV, numbered files, the output store and the checkpoint directory."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from segmentkit import layout
from segmentkit.functions.csv_fields import parse_csv_fields
from segmentkit.plans import extracts, files, inputs, studies
from segmentkit.sources.catalogue import scan_catalogue, write_catalogue
from segmentkit.sources.extract import LINES_PER_FILE
from segmentkit.sources.numbered_files import read_numbered_files, write_numbered_files
from segmentkit.sources.store import Store
from segmentkit.sources.tables import (
    local_rows,
    local_table,
    read_table,
    scan_csv,
    table_path,
)
from segmentkit.sources.workspace import new_scratch_path, get_checkpoint_dir
from tests.brute_force import to_indexed_pandas, load_table
from tests.comparison import assert_same_rows, run_duckdb_query, collect_tuples


@pytest.mark.parametrize(
    ("table", "schema"),
    [
        ("households", layout.HOUSEHOLD_SCHEMA),
        ("household_updates", layout.UPDATE_SCHEMA),
    ],
)
def test_declared_schema_matches_source_table(spark, model_dir, table, schema):
    assert read_table(spark, model_dir, table).schema == schema


def test_parse_csv_fields_matches_stdlib_reader(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('"",,a \\森', k=rng.randint(1, 12))) for _ in range(3000)
    ]
    lines.append('"' + 'x""' * 30_000 + '",end')
    parsed_df = local_table(spark, "line string", lines).selectExpr(
        "line", parse_csv_fields("line")
    )
    for line, fields in parsed_df.collect():
        assert fields == next(csv.reader([line])), line


def test_well_formed_csv_is_read_with_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,ratio,note\n1,0.5,"a ""b"", c"\n2,,\n')
    df = scan_csv(spark, str(tmp_path))
    assert df.dtypes == [("id", "int"), ("ratio", "double"), ("note", "string")]
    assert collect_tuples(df) == [(1, 0.5, 'a "b", c'), (2, None, None)]


def test_reads_catalogue_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "topics.csv").write_bytes(b"F1,Lifestyle,Modelled\r\nF2,MEDIA,\r\n")
    expected = [("F1", "lifestyle", "modelled"), ("F2", "media", None)]
    assert collect_tuples(scan_catalogue(spark, str(tmp_path))) == expected


def test_job_results_match_for_csv_and_parquet_inputs(spark, awkward_dir, tmp_path):
    (tmp_path / "extract").mkdir()
    for name, lines in (
        load_table(awkward_dir, "extract_lines").fillna("").groupby("file_name")["line"]
    ):
        (tmp_path / "extract" / name).write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    extract_path, catalogue_path, output = (
        str(tmp_path / name) for name in ("extract", "catalogue", "output")
    )
    write_catalogue(read_table(spark, awkward_dir, "verticals"), catalogue_path)

    expected = run_duckdb_query("extract_inspection", awkward_dir)
    assert_same_rows(extracts.inspect_extract(spark, extract_path, output), expected)
    line_count = len(load_table(awkward_dir, "extract_lines"))
    record_count = expected["record_count"][0].as_py()
    assert collect_tuples(Store(spark, output).read("line_counts")) == [
        (line_count, line_count - record_count)
    ]
    csv_result_df = studies.study_media_scores(
        spark, extract_path, catalogue_path, output
    )
    assert_same_rows(csv_result_df, studies.media_score_study(spark, awkward_dir))


def test_csv_columns_are_resolved_from_header(spark, tmp_path, output):
    (tmp_path / "few.csv").write_text("hh_id,f3753,remark\n1, 40 ,007\n2,50\n")
    records_df = extracts.load_extract(spark, str(tmp_path / "few.csv"), output).drop(
        "line_id"
    )
    assert (records_df.columns, collect_tuples(records_df)) == (
        ["hh_id", "f3753", "remark"],
        [(1, 40, "007")],
    )
    quarantine_df = Store(spark, output).read("quarantine")
    assert collect_tuples(quarantine_df.select("reason", "line")) == [
        ("too_few_fields", "2,50")
    ]


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("hh_id,f3753,f14592\n1,40,50000\n")
    (tmp_path / "b.csv").write_text("hh_id,f14592,f3753\n2,70000,30\n")
    (tmp_path / "c.csv").write_text("f3753,hh_id\n20,3\nf3753,hh_id\n22,4,0\n5,?\n")
    extract = extracts.read_extract(spark, str(tmp_path))
    records_df = extract.typed_records().drop("line_id")
    assert records_df.columns == ["hh_id", "f3753", "f14592"]
    assert sorted(collect_tuples(records_df)) == [
        (1, 40, 50000),
        (2, 30, 70000),
        (3, 20, None),
    ]
    assert sorted(collect_tuples(extract.rejects().drop("line_id"))) == [
        ("c.csv", "bad_id", 2, "5,?"),
        ("c.csv", "too_many_fields", 3, "22,4,0"),
    ]


@pytest.mark.parametrize("split_size", ["128m", "300"])
def test_line_ids_are_independent_of_split_size(
    spark, tmp_path, with_setting, split_size
):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "hh_id,f3753\n" + "".join(f"{line},40\n" for line in range(2, 200))
        )
    with_setting("spark.sql.files.maxPartitionBytes", split_size)
    records_df = (
        extracts.read_extract(spark, str(tmp_path))
        .typed_records()
        .select("line_id", "hh_id")
    )
    expected = [
        (file_index * LINES_PER_FILE + line, line)
        for file_index in range(2)
        for line in range(2, 200)
    ]
    assert sorted(collect_tuples(records_df)) == expected


def test_read_centres_supports_csv(spark, awkward_dir, tmp_path):
    load_table(awkward_dir, "start_centres").astype("Int64").to_csv(
        tmp_path / "centres.csv"
    )
    from_csv = inputs.read_centres(spark, str(tmp_path / "centres.csv"))
    from_parquet = inputs.read_centres(spark, table_path(awkward_dir, "start_centres"))
    assert (from_csv.ids == from_parquet.ids).all() and (
        from_csv.values == from_parquet.values
    ).all()


def test_existing_part_files_are_read_in_place(spark, tmp_path, output):
    parts_dir = tmp_path / "parts"
    store = Store(spark, output)
    parts_dir.mkdir()
    for name, keys in {
        "00010-a": [5, 2],
        "00010-b 1": [9],
        "00110-00010": [7],
        "00003-x": [1],
    }.items():
        part = pa.table(
            {"hh_id": keys, "note": pa.array(["", None][: len(keys)], pa.string())}
        )
        pq.write_table(part, parts_dir / f"part-{name}.gz.parquet", compression="gzip")

    sample_df = files.ingest_part_files(spark, str(parts_dir), output, [10, 3, 4, 10])
    assert sorted(collect_tuples(sample_df)) == [
        (1, "", 3),
        (2, None, 10),
        (5, "", 10),
        (9, "", 10),
    ]
    assert len(sample_df.inputFiles()) == 3 and len(list(parts_dir.iterdir())) == 4
    assert sorted(collect_tuples(store.read("parts"))) == [
        (3, True, 1, 2, 1, 1, 1),
        (4, False, 0, 0, None, None, 1),
        (10, True, 3, 5, 2, 9, 4),
    ]
    assert collect_tuples(store.read("absent_files")) == [(4,)]
    assert files.ingest_part_files(spark, str(parts_dir), output).count() == 5
    assert files.ingest_part_files(spark, str(parts_dir), output, [999]).collect() == []


def test_load_extract_is_idempotent_and_quarantines_rejects(spark, awkward_dir, output):
    first_run_df = extracts.load_extract(
        spark, table_path(awkward_dir, "extract_lines"), output
    )
    extracts.load_extract(spark, table_path(awkward_dir, "extract_lines"), output)
    store = Store(spark, output)
    assert store.read("records").columns == ["line_id", *layout.EXTRACT_SCHEMA.names]
    assert_same_rows(store.read("records"), first_run_df)

    quarantine = to_indexed_pandas(store.read("quarantine"), "line_id")
    rejected_ids = sorted(
        run_duckdb_query("extract_rejects", awkward_dir)["line_id"].to_pylist()
    )
    assert quarantine[["file_name", "line"]].equals(
        load_table(awkward_dir, "extract_lines").loc[rejected_ids]
    )


def test_reads_only_requested_numbered_files(spark, output):
    df = local_rows(
        spark, "value string, part int", [("a", 1), ("b", 10), ("c", 110), ("d", 101)]
    )
    write_numbered_files(df, output, "part")
    sample_df, missing_numbers = read_numbered_files(spark, output, "part", [10, 7, 10])
    assert (
        collect_tuples(sample_df),
        missing_numbers,
        len(sample_df.inputFiles()),
    ) == ([("b", 10)], [7], 1)

    parquet_file = pq.ParquetFile(next(Path(output, "part=10").glob("*.parquet")))
    assert parquet_file.schema.names == ["value"]
    assert parquet_file.metadata.row_group(0).column(0).compression == "GZIP"
    empty_df, missing_numbers = read_numbered_files(spark, output, "part", [2])
    assert (empty_df.columns, empty_df.count(), missing_numbers) == (
        ["value", "part"],
        0,
        [2],
    )


def test_sampling_reports_missing_file_numbers(spark, awkward_dir, output):
    sample_df = files.sample_numbered_files(
        spark, table_path(awkward_dir, "households"), output, [9, 11, -3]
    )
    assert sample_df.count() == load_table(awkward_dir)["file_no"].isin([9, -3]).sum()
    assert collect_tuples(Store(spark, output).read("absent_files")) == [(11,)]


def test_second_topic_export_overwrites_all_tables(
    spark, awkward_dir, tmp_path, output
):
    store = Store(spark, output)
    households = table_path(awkward_dir, "households")
    manifest_df = files.export_topics(
        spark, households, table_path(awkward_dir, "verticals"), output
    )
    for row in manifest_df.collect():
        columns = ["hh_id", *row.column_names.split(",")]
        assert Path(row.path).resolve().parent == Path(store.path("topics"))
        assert_same_rows(
            pq.read_table(row.path), pq.read_table(households, columns=columns)
        )
    assert sorted(collect_tuples(store.read("absent_columns")))[-1] == (
        "media",
        "f30002",
    )

    (tmp_path / "one.csv").write_text("f3753,Age,\n")
    files.export_topics(spark, households, str(tmp_path / "one.csv"), output)
    assert [
        path.name for path in Path(store.path("topics")).iterdir() if path.is_dir()
    ] == ["age_numeric"]


def test_failed_write_leaves_previous_version_readable(spark, output):
    store = Store(spark, output)
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "numbers",
            spark.range(8).selectExpr("if(id < 7, id, raise_error('stopped')) AS id"),
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", store.read("numbers").where("id > 0"))
    assert store.read("numbers").count() == 2
    with pytest.raises(FileNotFoundError):
        store.read("others")


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
