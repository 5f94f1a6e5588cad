"""Test the CLI on the synthetic tables."""

import pytest

from dispatchlens.catalog import JOBS, STREAMS
from dispatchlens.cli import main
from dispatchlens.plain_sql import load_job_sql
from tests.compare import assert_matches_sql, read_csv_output
from tests.made_up import write_files


def test_jobs_describes_every_job(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * (len(JOBS) + len(STREAMS))


def test_run_writes_job_output(odd, tmp_path):
    main(["run", "poll_counts", odd.folder, str(tmp_path), "--csv"])
    assert len(read_csv_output(tmp_path)) == odd.orders.count()


def test_run_passes_cutoff_to_model(spark, odd, tmp_path):
    main(
        [
            "run",
            "missed_order_model",
            odd.folder,
            str(tmp_path),
            "--cutoff",
            "2024-03-10",
        ]
    )
    holdout_orders = odd.orders.dropna().where(
        "order_creation_time >= TIMESTAMP_NTZ '2024-03-10'"
    )
    assert spark.read.parquet(str(tmp_path)).count() == holdout_orders.count()


def test_backfill_writes_requested_date_partitions(odd, tmp_path):
    main(["backfill", odd.folder, str(tmp_path), "--dates", "2024-03-09", "undated"])
    partitions = sorted(
        folder.name for folder in (tmp_path / "report").glob("order_date=*")
    )
    assert partitions == ["order_date=2024-03-09", "order_date=undated"]


@pytest.mark.parametrize(
    "command, same_as",
    [("upsert", "stream_order_report"), ("merge-polls", "poll_log_merge")],
)
def test_delivery_merge_is_idempotent(spark, odd, tmp_path, command, same_as):
    state_dir = str(tmp_path / "state")
    export_dir = str(tmp_path / "export")
    for _ in range(2):
        main(
            [
                command,
                odd.folder,
                state_dir,
                "--delivery",
                "monday",
                "--export",
                export_dir,
            ]
        )
    merged_df = spark.read.parquet(export_dir).drop("merge_action")
    assert_matches_sql(merged_df, load_job_sql(JOBS[same_as]), odd.folder)


def test_stream_can_start_before_input_exists(spark, odd, tmp_path):
    inbox, state_dir, export_dir = (
        str(tmp_path / name) for name in ("inbox", "state", "export")
    )
    main(["stream", "outages", inbox, state_dir])
    odd.statuses.write.mode("append").parquet(f"{inbox}/statuses")
    main(["stream", "outages", inbox, state_dir, "--export", export_dir])
    assert_matches_sql(
        spark.read.parquet(export_dir), load_job_sql(JOBS["stream_outages"]), odd.folder
    )


@pytest.mark.parametrize(
    "arguments, message",
    [
        ("audit {0}/kept {0}", "must not lie in one that gets replaced"),
        ("stream outages {0}/in {0}/kept --export {0}/kept/", "must not lie in one"),
        ("run poll_counts {0}/absent {0}/kept", "absent/device_orders.parquet"),
        ("audit {0}/absent {0}/kept", "absent"),
        ("run poll_counts {0}/in {0}/kept --cutoff 2024-03-10", "takes no --cutoff"),
        ("backfill {0}/in {0}/kept --dates tuesday", "invalid order_date"),
    ],
)
def test_invalid_arguments_exit_with_error_and_preserve_data(
    spark, tmp_path, capsys, arguments, message
):
    write_files(tmp_path, {"kept/earlier.csv": b"n\n1\n"})
    with pytest.raises(SystemExit):
        main([argument.format(tmp_path) for argument in arguments.split()])
    assert message in capsys.readouterr().err
    assert (tmp_path / "kept" / "earlier.csv").exists()
