from contextvars import Context
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import assert_rows, create_factor_model, create_df, read_gzip_lines
from threadmill.sources.archives import Archive
from threadmill.sources.filesystem import Location
from threadmill.sources.models import load_model, save_model
from threadmill.sources.results import RESULT_FORMATS, write_result
from threadmill.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from threadmill.sources.versions import TableSpec, TableStore

SCHEMA = "key string, value int"
TABLES = {"keyed": TableSpec(SCHEMA, ("key",)), "log": TableSpec(SCHEMA)}


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "other").write_text("kept")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))

    def materialize_in_scope():
        with scratch_scope(session):
            assert all(
                str(tmp_path) in file
                for file in materialize(session.range(3)).inputFiles()
            )

    Context().run(materialize_in_scope)
    assert [file.name for file in tmp_path.rglob("*") if file.is_file()] == ["other"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("file_format", RESULT_FORMATS)
def test_results_round_trip_and_are_not_overwritten(spark, tmp_path, file_format):
    rows = [(" padded ", 1), ('two\n"lines", é\\', None), (None, -3), ("", 0)]
    path = str(tmp_path / "result")
    assert_rows(write_result(create_df(spark, SCHEMA, rows), path, file_format), rows)
    with pytest.raises(PySparkException, match="already exists"):
        write_result(create_df(spark, SCHEMA, []), path, file_format)


def test_compaction_preserves_upserts_and_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("threadmill.sources.versions._FAN_IN", 2)
    store = TableStore(spark, str(tmp_path), TABLES)
    assert_rows(store.read("keyed"), [])
    history = []
    for version, keys in enumerate(
        [["a", "b", None], ["a"], ["a", None], ["c"], [], ["b"], ["a"]]
    ):
        rows = [(key, version) for key in keys]
        history += rows
        store.commit(dict.fromkeys(TABLES, create_df(spark, SCHEMA, rows)))
        assert_rows(store.read("keyed"), dict(history).items())
    assert_rows(store.read("log"), history)
    active_versions = {
        int(Path(file).parts[-3][1:10]) for file in store.read("log").inputFiles()
    }
    assert active_versions == {0, 4, 6}


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLES)
    store.create({"keyed": create_df(spark, SCHEMA, [("a", 1)])})
    update_df = create_df(spark, SCHEMA, [("a", 2)])
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("lost")).cast("string").alias("key")
    )
    with pytest.raises(Exception, match="lost"):
        store.commit({"keyed": update_df, "log": failing_df})
    assert_rows(store.read("keyed"), [("a", 1)])
    store.commit({"keyed": update_df})
    assert_rows(store.read("keyed"), [("a", 2)])
    with pytest.raises(FileExistsError):
        store.create({})


def test_loads_latest_complete_model(spark, tmp_path):
    path = str(tmp_path)
    assert load_model(spark, path) is None
    for factor in (1.0, 2.0, 3.0):
        save_model(create_factor_model(spark, {"ann": [factor]}, {"cats": [1.0]}), path)
    assert_rows(load_model(spark, path).authors, [("ann", [3.0])])

    _, second_version, third_version = sorted(Path(path).iterdir())
    (third_version / "_COMPLETE").unlink()
    assert_rows(load_model(spark, path).authors, [("ann", [2.0])])
    (second_version / "community_ids").rename(second_version / "mislaid")
    assert_rows(load_model(spark, path).authors, [("ann", [1.0])])


@pytest.mark.parametrize("can_concatenate", [True, False])
def test_writes_single_gzip_file_from_multiple_partitions(
    spark, tmp_path, monkeypatch, can_concatenate
):
    assert not Location(spark, str(tmp_path)).can_concatenate()
    monkeypatch.setattr(Location, "can_concatenate", lambda _: can_concatenate)
    archive = Archive(spark, str(tmp_path))
    lines = spark.range(0, 100, numPartitions=4).selectExpr("string(id) AS line")
    archive.add_single_file(lines, "all.gz", year=2006)
    assert [file.name for file in tmp_path.rglob("*.gz")] == ["all.gz"]
    assert read_gzip_lines(tmp_path) == sorted(map(str, range(100)))
    # Each of the four tasks wrote its own gzip member.
    assert (tmp_path / "year=2006" / "all.gz").read_bytes().count(b"\x1f\x8b\x08") >= 4
    assert_rows(archive.read(), [(2006, str(n)) for n in range(100)])


def test_archive_read_prunes_year_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.add(
        create_df(
            spark, "year int, line string", [(2006, "a"), (2007, "b"), (2008, "c")]
        )
    )
    pruned_df = archive.read([2006, 2008, 2020])
    assert_rows(pruned_df, [(2006, "a"), (2008, "c")])
    assert not any("year=2007" in file for file in pruned_df.inputFiles())
    assert_rows(archive.read([]), [])
