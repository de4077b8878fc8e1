"""CLI tests, from argument parsing to output tables."""

import json
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from changeloom.catalogue import all_queries
from changeloom.cli.commands import ANALYSES, JOBS
from changeloom.cli.main import build_parser, main
from changeloom.cli.parameters import resolve_parameter
from changeloom.duckdb_sql import load_sql
from changeloom.streaming.runner import EVERY_MINUTE, UNTIL_DRAINED, TriggerPolicy
from tests.support import assert_matches_sql, event, make_events_df, collect_rows

TEN_AM = datetime(2025, 3, 3, 10)
INGEST_FLAGS = {
    "--source": "folder",
    "--topic": "changes",
    "--database": "wiki",
    "--target-table": "raw",
    "--checkpoint-base": "checkpoints",
}


def words(flags):
    return [f"{flag}={value}" for flag, value in flags.items()]


@pytest.fixture(scope="module")
def parser():
    return build_parser()


def test_every_command_prints_help(parser, capsys):
    for command in [
        *([name] for name in JOBS),
        *(["analyse", name] for name in ANALYSES),
        [],
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert "usage: changeloom" in capsys.readouterr().out


@pytest.mark.parametrize("flag", INGEST_FLAGS)
def test_error_names_missing_or_blank_flag(parser, capsys, flag):
    other_flags = {name: value for name, value in INGEST_FLAGS.items() if name != flag}
    for flags in (other_flags, other_flags | {flag: " "}):
        with pytest.raises(SystemExit, match="2"):
            parser.parse_args(["ingest", *words(flags)])
        assert flag in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    ("flags", "cadence"),
    [
        ([], EVERY_MINUTE),
        (["--interval=5"], TriggerPolicy(5)),
        (["--drain"], UNTIL_DRAINED),
    ],
)
def test_flags_set_trigger_policy(parser, flags, cadence):
    args = parser.parse_args(["ingest", *words(INGEST_FLAGS), *flags])
    assert resolve_parameter("cadence").value(None, args) == cadence


def test_threshold_types_are_inferred_from_defaults(parser):
    table_flags = ["--database=wiki", "--source-table=raw", "--target-table=out"]
    burst_args = parser.parse_args(["analyse", "bursts", *table_flags, "--span=90"])
    assert (burst_args.min_editors, burst_args.span) == (5, timedelta(seconds=90))
    similarity_args = parser.parse_args(
        ["analyse", "similar-accounts", *table_flags, "--min-jaccard=0.1"]
    )
    assert similarity_args.min_jaccard == Fraction(1, 10)


def test_pipeline_loads_captures_and_files_end_to_end(database, tmp_path, checkpoints):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "1.sse").write_text(
        f"data: {json.dumps(event(meta_id='a'))}\n\n" * 2
    )
    (tmp_path / "late.jsonl").write_text(json.dumps(event(meta_id="b")))
    (tmp_path / "topic.flags").write_text(
        f"--source={tmp_path}/topics\n--topic=changes\n"
    )
    topic_argfile = f"@{tmp_path}/topic.flags"
    db_flag = f"--database={database.name}"

    main(
        [
            "relay",
            topic_argfile,
            f"--captures={tmp_path}/feed",
            f"--checkpoint={tmp_path}/at",
            "--drain",
        ]
    )
    main(
        [
            "ingest",
            topic_argfile,
            db_flag,
            "--target-table=raw",
            "--checkpoint-base",
            checkpoints,
            "--drain",
        ]
    )
    main(["rollup", db_flag, "--source-table=raw", "--target-table=summary"])
    main(
        [
            "backfill",
            db_flag,
            f"--location={tmp_path}/late.jsonl",
            "--target-table=batch",
        ]
    )
    source_flags = ["--stream-table=raw", "--batch-table=batch"]
    main(["analyse", "reconcile", db_flag, *source_flags, "--target-table=routes"])
    main(
        [
            "analyse",
            "backlog",
            topic_argfile,
            db_flag,
            "--source-table=batch",
            "--target-table=backlog",
        ]
    )

    assert collect_rows(database.read("summary")) == [(TEN_AM, "a.example", 2)]
    assert collect_rows(database.read("routes")) == [(TEN_AM.date(), 0, 1, 1, 0)]
    assert database.read("backlog").first().pending_records == 2


def test_saved_model_scores_table(spark, database, tmp_path):
    database.table("raw").append(
        make_events_df(spark, [event(), event("2025-03-20", bot=True)])
    )
    common_flags = [
        f"--database={database.name}",
        "--source-table=raw",
        f"--model-path={tmp_path}/bots",
    ]
    main(["train-bot-model", *common_flags, "--cutoff=2025-03-17"])
    main(["analyse", "bot-scores", *common_flags, "--target-table=scores"])
    assert collect_rows(database.read("scores").select("bot_score")) == [(0.0,), (0.0,)]


def test_analysis_rejects_overwriting_source_table(spark, database):
    database.table("raw").append(make_events_df(spark, [event()]))
    table_flags = [
        f"--database={database.name}",
        "--source-table=raw",
        "--target-table=Raw",
    ]
    with pytest.raises(ValueError, match="would replace"):
        main(["analyse", "cube", *table_flags])
    assert database.read("raw").count() == 1


def test_queries_are_listed_and_run(spark, awkward_dir, tmp_path, capsys):
    main(["queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *all_queries()
    ]
    main(
        [
            "query",
            "hourly_edit_counts",
            f"--data={awkward_dir}",
            f"--output={tmp_path}/out",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(output_df, load_sql("hourly_edit_counts"), awkward_dir)
