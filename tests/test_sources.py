"""Tests for readers and writers, including failure recovery. The malformed files are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import read_output_lines, table, collect_sorted_tuples
from topicsieve.operators.scores import parse_scores
from topicsieve.plans import publishing
from topicsieve.runtime.files import HadoopFileSystem
from topicsieve.sources import schemas
from topicsieve.sources.catalog import CatalogError, read_catalog, write_catalog
from topicsieve.sources.folders import write_folders
from topicsieve.sources.outputs import RunOutputs, Run
from topicsieve.sources.score_files import read_score_files, write_score_files
from topicsieve.sources.store import DocumentStore
from topicsieve.sources.text_folders import read_text_folders, write_text_folders
from topicsieve.sources.versions import VersionedTable

NOON = datetime(2024, 5, 1, 12)
CATALOG = [
    ("1", " river flood ", "binary", ["River", None]),
    ("02", "#\xe9t\xe9/\N{FIRE}-x_y", None, None),
]
UPDATES_SCHEMA = "record_id string, run string, probability double"


def test_catalog_round_trips_through_json(spark, tmp_path):
    path = tmp_path / "catalog.json"
    write_catalog(table(spark, schemas.CATALOG, CATALOG), str(path))
    assert json.loads(path.read_text("utf-8"))["collections"][0] == {
        "Id": "02",
        "name": CATALOG[1][1],
    }
    assert collect_sorted_tuples(read_catalog(spark, str(path))) == sorted(CATALOG)
    with pytest.raises(FileExistsError):
        write_catalog(table(spark, schemas.CATALOG, []), str(path))


def test_catalog_is_readable_after_manual_edit(spark, tmp_path):
    path = tmp_path / "catalog.json"
    write_catalog(table(spark, schemas.CATALOG, CATALOG[:1]), str(path))
    path.write_text(path.read_text("utf-8").replace("River", "levee"), "utf-8")
    assert read_catalog(spark, str(path)).first().pattern_words == ["levee", None]


@pytest.mark.parametrize(
    "content",
    [
        "",
        "{}",
        '{"collections": [{"Id": "1", "name": "cut off"',
        '{"collections": [{"Id": "1", "name": "a"}]} and more',
        '{"collections": [{"Id": "1"}]}',
        '{"collections": [{"name": "no id"}]}',
        '{"collections": [null]}',
        '{"collections": [{"Id": "1", "name": "a", "FP": "not a list"}]}',
        '{"collections": [{"Id": "1", "name": "a"}, {"Id": 1, "name": "b"}]}',
    ],
)
def test_invalid_catalogs_are_rejected(spark, tmp_path, content):
    (tmp_path / "catalog.json").write_text(content)
    with pytest.raises(CatalogError):
        read_catalog(spark, str(tmp_path / "catalog.json"))


def test_text_folders_round_trip_and_support_plain_files(spark, tmp_path):
    lines = [
        ("1", ""),
        ("1", ""),
        ("1", ' "a",\tb\\ '),
        ("007", "\N{LINE SEPARATOR}\x85\N{FIRE}"),
    ]
    write_text_folders(
        table(spark, "collection_id string, raw_line string", lines), str(tmp_path)
    )
    (tmp_path / "z_9").write_bytes(b"9-1\tplain file\r\n")
    (tmp_path / "notes.txt").write_text("not a collection")
    assert collect_sorted_tuples(read_text_folders(spark, str(tmp_path))) == sorted(
        [*lines, ("9", "9-1\tplain file")]
    )
    assert (
        collect_sorted_tuples(
            read_text_folders(spark, str(tmp_path), only=["007", "404"])
        )
        == lines[3:]
    )
    with pytest.raises(FileNotFoundError):
        read_text_folders(spark, str(tmp_path / "elsewhere"))


def test_score_file_names_with_special_characters_round_trip(spark, tmp_path):
    lines = [
        (name, "a\t0.5")
        for name in ("a b ", "_x", ".y", "50%+[a]*{b}?:#", "\xe9\N{FIRE}")
    ]
    write_score_files(table(spark, schemas.SCORE_LINES, lines), str(tmp_path))
    assert collect_sorted_tuples(read_score_files(spark, str(tmp_path))) == sorted(
        lines
    )


def test_load_scores_counts_rejected_lines_and_skips_incomplete_outputs(
    spark, tmp_path
):
    scores_dir = tmp_path / "scores"
    (scores_dir / "20240102-000000_1_unfinished").mkdir(parents=True)
    (scores_dir / "20240102-000000_1_unfinished" / "part-0").write_text("1-1\t0.9\n")
    (scores_dir / "20240101-000000_1_100% #flood ").write_text(
        "Id\tProbability\n1-1\t3.1e-05\n1-2\tnan\n"
    )
    (scores_dir / "backup.tsv").write_text("1-1\t0.7\n")
    scores_df = publishing.load_scores(spark, str(scores_dir), Run(str(tmp_path)))
    assert collect_sorted_tuples(scores_df) == [
        ("1", "20240101-000000", "1-1", 3.1e-05)
    ]
    [audit_dir] = (tmp_path / "audits").iterdir()
    counts = sorted(
        tuple(json.loads(line).values()) for line in read_output_lines(audit_dir)
    )
    assert counts == [
        ("20240101-000000_1_100% #flood ", True, 3, 2),
        ("backup.tsv", False, 1, 1),
    ]


def test_score_files_are_parsed_only_once(spark, tmp_path):
    (tmp_path / "20240101-000000_1_flood").write_text("1-1\t0.5\n")
    assert not publishing.load_scores(
        spark, str(tmp_path), Run(str(tmp_path / "out"))
    ).inputFiles()


def test_output_names_are_sanitized(spark, tmp_path):
    run = Run(str(tmp_path), NOON)
    assert RunOutputs(
        run, "patterns", table(spark, schemas.CATALOG, CATALOG), ".txt"
    ).names == {
        "1": "20240501-120000_1_river_flood.txt",
        "02": "20240501-120000_02___t___-x_y.txt",
    }
    with pytest.raises(ValueError, match="collection ids"):
        RunOutputs(
            run,
            "patterns",
            table(spark, schemas.CATALOG, [("../1", "name", None, None)]),
        )


def test_sorted_outputs_preserve_order_across_part_files(spark, tmp_path):
    outputs = RunOutputs(
        Run(str(tmp_path), NOON), "numbers", table(spark, schemas.CATALOG, CATALOG)
    )
    df = spark.range(200_000).selectExpr(
        "'1' AS collection_id", "-id AS place", "sha1(string(id)) AS padding"
    )
    outputs.write(
        df, ["1", "02"], "text", ["concat(place, ' ', padding)"], order=["place"]
    )
    assert len(list((tmp_path / "numbers" / outputs.names["1"]).glob("part-*"))) > 1
    assert [
        int(line.split()[0]) for line in read_output_lines(outputs.path("1"))
    ] == list(range(-199_999, 1))
    assert (
        outputs.finished() == ["02", "1"]
        and read_output_lines(outputs.path("02")) == []
    )


def test_task_retry_does_not_duplicate_lines(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this task is meant to fail")

    df = spark.range(0, 30_000, 1, 2).selectExpr("'a' AS key", "string(id) AS line")
    write_folders(
        df.mapInArrow(fail_once, df.schema), str(tmp_path), "key", str.upper, "text"
    )
    assert sorted(map(int, read_output_lines(tmp_path / "A"))) == list(range(30_000))
    assert [path.name for path in tmp_path.iterdir()] == ["A"]


def test_move_fails_if_destination_exists(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    with pytest.raises(FileExistsError):
        HadoopFileSystem(spark).move(str(tmp_path / "a"), str(tmp_path / "b"))


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_tuples(versioned_table.latest()) == []
    versioned_table.write(spark.range(1))
    with pytest.raises(Exception, match="meant to fail"):
        versioned_table.write(
            spark.range(1).selectExpr(
                "if(id = 0, raise_error('meant to fail'), id) AS id"
            )
        )
    assert (
        versioned_table.numbers(),
        collect_sorted_tuples(versioned_table.latest()),
    ) == ([0], [(0,)])
    versioned_table.write(spark.range(5, 6))
    versioned_table.write(spark.range(7, 8), number=1)
    assert (
        collect_sorted_tuples(versioned_table.latest()),
        collect_sorted_tuples(versioned_table.latest(before=1)),
    ) == ([(5,)], [(0,)])


def test_export_replaces_previous_export(spark, tmp_path):
    rows = [("007", "a", "x"), ("2", "b", "y")]
    records_df = table(
        spark, "collection_id string, record_id string, raw_text string", rows
    )
    scores_schema = "collection_id string, record_id string, run string, probability double, prediction int"
    publishing.export_relevant(
        records_df,
        table(spark, scores_schema, [("2", "b", "1", 0.9, 1)]),
        str(tmp_path),
    )
    second_df = publishing.export_relevant(
        records_df,
        table(spark, scores_schema, [("007", "a", "2", 0.8, 1)]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(second_df) == [("007", "a", "x", "2", 0.8)]
    assert collect_sorted_tuples(
        publishing.read_export(spark, str(tmp_path))
    ) == collect_sorted_tuples(second_df)


@pytest.fixture
def documents(spark):
    return table(
        spark,
        "record_id string, note string, relevance double",
        [("a", "kept", 0.1), ("b", "kept too", 0.2)],
    )


@pytest.mark.parametrize("method", ["load", "upsert"])
@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0)])
def test_store_updates_are_idempotent_and_order_independent(
    spark, tmp_path, documents, method, order
):
    updates = [
        [("b", "run 1", 0.95), ("c", "run 1", 0.5)],
        [("b", "run 2", 0.9), ("c", "run 1", 0.4)],
    ]
    for index in order:
        getattr(DocumentStore(str(tmp_path), documents), method)(
            table(spark, UPDATES_SCHEMA, updates[index])
        )
    assert collect_sorted_tuples(DocumentStore(str(tmp_path), documents).read()) == [
        ("a", "kept", 0.1, None),
        ("b", "kept too", 0.9, "run 2"),
        ("c", None, 0.5, "run 1"),
    ]


def test_small_upserts_to_large_store_write_only_one_snapshot(spark, tmp_path):
    store = DocumentStore(
        str(tmp_path),
        spark.range(20_000).selectExpr("string(id) AS record_id", "0D AS relevance"),
    )
    for record_id in "78":
        store.upsert(table(spark, UPDATES_SCHEMA, [(record_id, "run", 0.25)]))
    reopened_df = DocumentStore.open(spark, str(tmp_path)).read()
    assert collect_sorted_tuples(reopened_df.agg(count("*"), F.sum("relevance"))) == [
        (20_000, 0.5)
    ]
    assert len(list((tmp_path / "snapshots").iterdir())) == 1


def test_failed_load_leaves_store_readable(spark, tmp_path, documents):
    store = DocumentStore(str(tmp_path), documents)
    lines_df = table(spark, schemas.SCORE_LINES, [("20240101-000000_1_x", "a\t0.7")])
    rows_before = collect_sorted_tuples(
        publishing.import_scores(store, parse_scores(lines_df)).drop("outcome")
    )
    failing_expr = "double(raise_error('meant to fail'))"
    failing_df = spark.range(1).selectExpr(
        "'b' AS record_id", "'9' AS run", f"{failing_expr} AS probability"
    )
    with pytest.raises(Exception, match="meant to fail"):
        store.load(failing_df)
    assert collect_sorted_tuples(store.read()) == rows_before
