"""Tests for scratch storage and the CLI."""

from datetime import date
from types import SimpleNamespace

import pytest

from marketloom import cli, runtime
from marketloom.sources import files
from marketloom.streaming.runner import Pace


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in runtime.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_only_latest_iteration_checkpoint_is_retained(spark):
    checkpointer = runtime.Generations()
    first_df = checkpointer.advance(spark.range(3))
    first_files = first_df.inputFiles()
    assert checkpointer.advance(first_df.union(first_df)).count() == 6
    assert not any(files.exists(spark, path) for path in first_files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope():
        (inner_df,) = runtime.run_concurrently(
            spark, [lambda: runtime.materialize(outer_df)]
        )
        inner_files = inner_df.inputFiles()
        assert inner_df.count() == 3
    assert not any(files.exists(spark, path) for path in inner_files)
    assert outer_df.count() == 3


def test_truncated_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "cut").write_text("12")
    files.write_marker(spark, str(tmp_path / "whole"), "123")
    values = [
        files.read_marker(spark, str(tmp_path / name))
        for name in ("cut", "whole", "absent")
    ]
    assert values == [None, "123", None]


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("reports top_states data --k 3", "k", 3),
        ("plans dashboard_tables data --start 2024-01-31", "start", date(2024, 1, 31)),
        ("plans dashboard_tables data --end none", "end", None),
        ("models late_delivery_risk data --no-retrain", "retrain", False),
        ('plans sql_query data --parameters {"n":1}', "parameters", {"n": 1}),
        (
            'streaming stream_daily_funnel data --pace {"files_per_batch":2}',
            "pace",
            Pace(2),
        ),
    ],
)
def test_job_parameters_are_exposed_as_cli_options(command, option, value):
    assert getattr(cli.build_parser().parse_args(command.split()), option) == value


def test_cli_prints_or_exports_result(spark, extract, capsys, tmp_path):
    source = extract(payments=[("o1", 1, "card", 1, "1234.50")])
    cli.main(["reports", "average_paid_order_value", source])
    assert "R$ 1,234.50" in capsys.readouterr().out
    cli.main(["reports", "average_paid_order_value", source, "--csv", str(tmp_path)])
    (part_file,) = tmp_path.glob("average_paid_order_value/*.csv")
    assert part_file.read_text() == 'avg_order_value,display\n1234.5,"R$ 1,234.50"\n'
