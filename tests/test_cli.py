"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from eventlens.cli import build_parser, main
from eventlens.plans.shop.hot_items import ranking_table
from eventlens.sinks import BatchTable
from tests.support import assert_same_rows, run_reference_sql, numbered, write_feeds


def test_stream_command_accepts_job_parameters_as_options(spark, tmp_path):
    # Synthetic login events.
    (tmp_path / "logins.csv").write_text(
        "1,5,192.0.2.1,fail,10\n2,6,192.0.2.1,success,19\n"
    )
    main(
        f"stream login_pattern --source {tmp_path}/logins.csv --format csv --output {tmp_path}/out "
        f"--checkpoint {tmp_path}/progress --until end-of-input "
        "--key ip --steps fail success --within-s 10".split()
    )
    matches = BatchTable(spark, f"{tmp_path}/out/CEP").read()
    assert_same_rows(matches.drop("message"), [(1, 2, "192.0.2.1", 10, 19)])


def test_batch_command_accepts_window_and_ranks_options(spark, tmp_path):
    write_feeds(
        tmp_path, {"user_behavior": numbered([(1, 7, 1, "pv", 5), (1, 8, 1, "pv", 5)])}
    )
    main(
        f"batch hot_items_backfill --source {tmp_path}/user_behavior.parquet "
        f"--output {tmp_path}/out --window 20/10 --ranks 1".split()
    )
    ranking = ranking_table(spark, f"{tmp_path}/out").read().drop("window_date")
    assert_same_rows(ranking, [(10, 1, 7, 1), (20, 1, 7, 1)])


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    main(
        f"query topic_offset_audit --data-dir {odd_dir} --output {tmp_path}/out".split()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_reference_sql("topic_offset_audit", odd_dir),
    )


def test_query_command_prints_all_rows_unless_max_rows_is_set(spark, odd_dir, capsys):
    command = f"query word_running_count --data-dir {odd_dir}".split()
    main(command)
    tokens = run_reference_sql("tokens", odd_dir)["word"].to_pylist()
    assert len(tokens) > 100
    assert capsys.readouterr().out.count("\n") == 1 + len(tokens) + "".join(
        tokens
    ).count("\n")
    main([*command, "--max-rows", "0"])
    assert capsys.readouterr().out == "seq\ttoken_no\tword\trunning_count\n"


@pytest.mark.parametrize("kind", ["stream", "batch", "query"])
def test_help_lists_job_and_query_names(kind, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([kind, "--help"])
    assert "hot_items" in capsys.readouterr().out


def test_invalid_window_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        main("batch hot_items_backfill --source in --output out --window 5/7".split())
    assert "at most the size" in capsys.readouterr().err
