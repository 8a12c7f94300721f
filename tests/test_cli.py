import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_rows, create_factor_model, read_gzip_lines, write_dump
from threadmill.cli import main
from threadmill.plans.catalog import QUERIES
from threadmill.sources.models import load_model, save_model
from threadmill.streaming.totals import StreamingHourlyProfile

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic comment record.
POST = {
    "name": "t1_a",
    "parent_id": "t3_a",
    "body": "two\nlines",
    "author": "ann",
    "subreddit": "cats",
    "created_utc": 1_200_000_000,
    "retrieved_on": 1_300_000_000,
    "score": 3,
}


@pytest.fixture
def dump(tmp_path):
    write_dump(tmp_path / "in" / "posts.jsonl", [POST, "junk"])
    return str(tmp_path / "in")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_job_logs_skipped_lines_and_fails_if_output_exists(dump, output, caplog):
    assert main(["hourly-profile", dump, output]) == 0
    assert pq.read_table(output)["hour"].to_pylist() == [21]
    assert "skipped 1 lines" in caplog.text
    assert main(["hourly-profile", dump, output]) == 1
    assert "already exists" in caplog.text


def test_keyword_options_are_passed_to_job(dump, output):
    assert (
        main(["keyword-depth", dump, output, "--words", "LINES", "--whole-body"]) == 0
    )
    assert pq.read_table(f"{output}/histogram").to_pylist() == [{"depth": 1, "n": 1}]


def test_recommend_writes_report_for_single_author(dump, output, tmp_path):
    assert main(["recommend", dump, dump, output, "ann", "3"]) == 0
    reports = tmp_path.glob("out/recommendations/*/reports/part-*")
    assert "0: /r/cats" in "".join(report.read_text() for report in reports)
    with pytest.raises(SystemExit):
        main(["recommend", dump, dump, output])


def test_named_queries_run_on_ingested_dumps(dump, output, tmp_path):
    assert main(["ingest", dump, dump, f"{tmp_path}/tables"]) == 0
    assert main(["query", "thread_shape_summary", f"{tmp_path}/tables", output]) == 0
    (summary,) = pq.read_table(output).to_pylist()
    assert (summary["root"], summary["n_comments"]) == ("t3_a", 1)
    assert (
        pq.read_table(tmp_path / "tables" / "set_aside")["line"].to_pylist()
        == ["junk"] * 2
    )


@pytest.mark.parametrize("trainer", ["recommend", "train"])
def test_named_queries_run_on_newly_trained_model(dump, output, tmp_path, trainer):
    tables_path = f"{tmp_path}/tables"
    model_path = f"{tmp_path}/trained"
    assert main(["ingest", dump, dump, tables_path]) == 0
    assert (
        main(["query", "top_n_by_factors", tables_path, output, "--model", model_path])
        == 1
    )
    args_by_command = {
        "recommend": [dump, dump, model_path, "ann"],
        "train": [tables_path, model_path],
    }
    assert main([trainer, *args_by_command[trainer], "--rank", "2"]) == 0
    assert (
        main(["query", "top_n_by_factors", tables_path, output, "--model", model_path])
        == 0
    )
    (recommendation,) = pq.read_table(output).to_pylist()
    assert (recommendation["author"], recommendation["subreddit"]) == ("ann", "cats")


def test_refresh_model_adds_version_and_keeps_previous_readable(spark, dump, output):
    old_model = save_model(
        create_factor_model(spark, {"ann": [1.0, 0.0]}, {"dogs": [2.0, 2.0]}), output
    )
    assert main(["refresh-model", dump, output, output]) == 0
    new_model = load_model(spark, output)
    assert_rows(new_model.communities.select("subreddit"), [("cats",)])
    assert_rows(new_model.author_ids, old_model.author_ids.collect())
    assert_rows(old_model.communities, [("dogs", [2.0, 2.0])])


@pytest.mark.parametrize(
    ("command", "n_dumps", "option"),
    [
        ("archive-year", 1, "--year"),
        ("archive-years", 2, "--years"),
        ("deliver", 1, "--years"),
    ],
)
def test_archive_commands_write_gzip_output(dump, output, command, n_dumps, option):
    assert main([command, *[dump] * n_dumps, output, option, "2008"]) == 0
    assert len(read_gzip_lines(output)) == n_dumps


@pytest.mark.parametrize(
    ("command", "n_dumps"), [("ingest", 2), ("merge-comments", 1), ("merge-ratings", 1)]
)
def test_ingest_and_merge_commands_write_tables(
    dump, output, tmp_path, command, n_dumps
):
    assert main([command, *[dump] * n_dumps, output]) == 0
    output_tables = [
        pq.ParquetFile(file).read() for file in tmp_path.rglob("part-*.parquet")
    ]
    assert any(
        row.get("author") == "ann"
        for table in output_tables
        for row in table.to_pylist()
    )


def test_strict_validation_sets_exit_status(dump, output):
    assert main(["validate", dump, dump, output, "--strict"]) == 1


def test_named_query_writes_results(tables, tables_dir, output):
    assert main(["query", "resolve_requests", tables_dir, output]) == 0
    assert pq.read_table(output).num_rows == tables.requests.count()


def test_stream_without_trigger_interval_processes_all_available_input(
    spark, dump, output
):
    assert main(["stream-hourly-profile", dump, output]) == 0
    assert_rows(StreamingHourlyProfile(spark, output).read(), [(21, 3, 1, 3.0)])


@pytest.mark.parametrize(
    ("command", "n_inboxes", "needs_tables"),
    [
        ("stream-archive", 1, False),
        ("stream-keyword-counts", 1, False),
        ("stream-keyword-depth", 1, False),
        ("stream-keyword-alerts", 1, True),
        ("stream-ratings", 2, False),
        ("stream-first-hour", 2, False),
        ("stream-model", 2, True),
        ("stream-requests", 1, True),
    ],
)
def test_streams_start_with_empty_input_directories(
    tmp_path, tables_dir, command, n_inboxes, needs_tables
):
    (tmp_path / "inbox").mkdir()
    input_dirs = [f"{tmp_path}/inbox"] * n_inboxes + [tables_dir] * needs_tables
    assert main([command, *input_dirs, f"{tmp_path}/live"]) == 0
    assert (tmp_path / "live" / "checkpoint").is_dir()
