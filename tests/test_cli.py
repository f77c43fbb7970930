"""The command line. All input is made up for the tests."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tests.frames import rows, read_table_rows
from tidetally import cli
from tidetally.plans.catalog import QUERIES
from tidetally.streaming.catalog import JOBS
from tidetally.streaming.job import StreamJob
from tidetally.streaming.landing import TextArchiveJob

DIR_ARGS = "--output out --checkpoint state"


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out.splitlines()

    return run_cli


@pytest.fixture
def run_job(run, job_folders):
    output_dir, checkpoint_dir = job_folders
    return lambda *args: run(
        *args, "--output", output_dir, "--checkpoint", checkpoint_dir, "--catch-up"
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        f"numbers {DIR_ARGS}",
        "numbers --source in --output out",
        f"numbers --source in {DIR_ARGS} --batch-ms soon",
        f"numbers --source in {DIR_ARGS} --batch-ms 0",
        f"numbers --source tcp://host {DIR_ARGS}",
        f"numbers --source tcp://host:70000 {DIR_ARGS}",
        f"words --source= {DIR_ARGS}",
        f"words --source in {DIR_ARGS} --top -1",
        f"job unknown --data in {DIR_ARGS}",
        f"job word-totals --data in {DIR_ARGS} --close-after-seconds 60",
        "query unknown --data in",
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(
    arguments, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", Mock(side_effect=AssertionError))
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: tidetally")


@pytest.mark.parametrize("variant", [[], ["--estimate"]])
def test_numbers_command_reads_text_files(run_job, inbox, variant):
    inbox.add_text("1 2\n2 x\n")
    output_lines = run_job("numbers", "--source", inbox.folder, *variant)
    assert output_lines == [
        "############## Empty RDD",
        "############## Distinct numbers up to date: 2",
    ]


@pytest.mark.parametrize(
    "content, options",
    [
        ("go go on\nstop", ["--format", "text"]),
        ('{"text":"go go on"}\n{"text":"stop"}', ["--format", "json"]),
        (
            '{"id":1,"text":"go go on"}\n{"id":2,"text":"go',
            ["--format", "text", "--raw"],
        ),
    ],
)
def test_words_command_reads_each_format(run_job, inbox, content, options):
    inbox.add_text(content)
    output_lines = run_job(
        "words", "--source", inbox.folder, "--keywords", "GO,x", "--top", 1, *options
    )
    assert output_lines[1:] == [
        "############## Top 1 words",
        "go\t2",
        "############## ",
    ]


def test_job_runs_with_one_second_trigger_until_interrupted(run, inbox, monkeypatch):
    mock_follow = Mock(side_effect=KeyboardInterrupt)
    monkeypatch.setattr(StreamJob, "follow", mock_follow)
    monkeypatch.setattr("signal.signal", Mock())
    run("numbers", "--source", inbox.folder, *DIR_ARGS.split())
    assert mock_follow.call_args.kwargs == {"batch_ms": 1000, "restarts": 0}


def test_job_reports_empty_state_for_empty_source_dir(run_job, inbox):
    assert run_job("words", "--source", inbox.folder) == ["##############  Empty RDD"]


def test_close_after_seconds_is_passed_to_job(run_job, small_dir, monkeypatch):
    started_jobs = []
    monkeypatch.setattr(
        StreamJob, "catch_up", lambda job, *sources: started_jobs.append(job)
    )
    run_job("job", "feed-sessions", "--data", small_dir, "--close-after-seconds", 60)
    assert [job.close_after_seconds for job in started_jobs] == [60]


def test_archive_uses_file_timestamp_as_arrival_time(
    run_job, spark, inbox, job_folders
):
    inbox.add_text("1 x\r\n\n", "1 2\n")
    run_job("archive", "--source", inbox.folder)
    summary_df = TextArchiveJob(spark, *job_folders).summary()
    epoch_seconds_df = summary_df.withColumn(
        "arrived_at", summary_df["arrived_at"].cast("bigint")
    )
    assert rows(epoch_seconds_df) == [(1, 2, 1, 1, 1), (2, 1, 2, 0, 2)]


def test_catalog_job_runs_on_data_dir(run_job, small_dir):
    assert (
        run_job("job", "heavy-words", "--data", small_dir)[0]
        == "############## Top 5 words"
    )


@pytest.mark.parametrize("name", JOBS)
def test_catalog_job_builds_streaming_plan_from_its_sources(
    spark, small_dir, job_folders, name
):
    job = JOBS[name].build(spark, small_dir, *job_folders)
    streams = job.plan(*JOBS[name].sources(spark, small_dir))
    assert streams and all(stream.isStreaming for stream in streams.values())


def test_query_command_writes_result(run, small_dir, tmp_path):
    run(
        "query",
        "top_words_report",
        "--data",
        small_dir,
        "--output",
        tmp_path / "report.parquet",
    )
    assert len(read_table_rows(tmp_path, "report")) == 7


def test_list_command_prints_one_line_per_job_and_query(run):
    assert len(run("list")) == len(JOBS) + len(QUERIES)
