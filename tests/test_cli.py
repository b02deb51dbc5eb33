"""End-to-end CLI tests against a directory of image files."""

from datetime import timedelta

import pytest

from framelytics import cli
from framelytics.functions.times import as_utc
from framelytics.sources.topics import FolderTopic
from tests.building import (
    RED_SQUARE,
    make_timestamp,
    make_box,
    make_model_call,
    calls,
    dim_class,
    dim_source,
    draw_rectangles,
    make_fact,
    facts,
    make_payload,
    encode_png,
    make_topic_df,
)
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def run(spark, warehouse, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its output. ``{}`` expands to ``tmp_path``."""
    (tmp_path / "pictures").mkdir()
    (tmp_path / "pictures/one.jpg").write_bytes(RED_SQUARE)
    (tmp_path / "pictures/two.jpg").write_bytes(
        encode_png(draw_rectangles((0, 0, 9, 9, 0), (16, 9, 30, 20, 2)))
    )
    (tmp_path / "classes.txt").write_text("person\ncar\ntrolley\n")

    def run_command(command, *extra_args, status=0):
        arguments = [part.replace("{}", str(tmp_path)) for part in command.split()]
        assert (
            cli.main(
                ["--warehouse", warehouse.location, *arguments, *extra_args], spark
            )
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_runs_end_to_end_with_separate_commands(run, warehouse):
    run("setup --stream yard")
    run("publish {}/pictures --topic-folder {}/topics --stream yard")
    run(
        "consume --topic-folder {}/topics --classes {}/classes.txt --start earliest --trigger available-now"
    )
    run("compact")
    run("compact --table run_metrics --since 2025-01-01")
    assert "/detection_events/version=3/change=append/" in run(
        "unused --keep-versions 1"
    )
    assert "detection_summary has 1 rows" in run("rollup")
    assert "|person    |2          |" in run(
        "sql", "SELECT class_name, total_count FROM detection_summary"
    )
    assert collect_sorted_tuples(warehouse.facts.read(), "class_id", "source_id") == [
        (None, 2),
        (1, 2),
        (1, 2),
    ]
    assert collect_sorted_tuples(warehouse.run_metrics.read(), "rows_written") == [(3,)]
    run("setup --class-name trolley")
    run("relink")
    assert collect_sorted_tuples(warehouse.facts.read(), "class_id") == [
        (1,),
        (1,),
        (11,),
    ]


def test_pipeline_runs_end_to_end_with_single_command(run):
    assert "|person    |2    |" in run(
        "run {}/pictures --topic-folder {}/topics --classes {}/classes.txt"
    )


def test_maintenance_commands_update_live_table_and_time_dimension(
    spark, run, warehouse
):
    warehouse.dim_class.append(dim_class(spark))
    warehouse.facts.append(
        facts(spark, [make_fact(1, frame_id="resent"), make_fact(2, frame_id="resent")])
    )
    run("live live_summary --trigger available-now")
    run("fill-time --since 2025-03-17")
    assert collect_sorted_tuples(
        warehouse.sql("SELECT class_name, total_count FROM live_summary")
    ) == [("person", 2)]
    assert "removed 1 facts" in run("clean")
    run("live live_summary --trigger available-now")
    assert collect_sorted_tuples(
        warehouse.sql("SELECT class_name, total_count FROM live_summary")
    ) == [("person", 1)]
    assert collect_sorted_tuples(warehouse.dim_time.read(), "day_of_week") == [
        ("Monday",)
    ]


def test_consumer_downstream_of_dedupe_stores_duplicate_frame_once(
    spark, run, warehouse, tmp_path
):
    FolderTopic(spark, tmp_path / "topics").publish(
        make_topic_df(
            spark, [make_payload(), make_payload(), make_payload(frame_id="b")]
        )
    )
    stream_options = "--start earliest --trigger available-now"
    run(f"dedupe --topic-folder {{}}/topics {stream_options}")
    run(
        f"consume --topic-folder {warehouse.location} --topic unique_frames --classes {{}}/classes.txt {stream_options}"
    )
    assert collect_sorted_tuples(warehouse.facts.read(), "frame_id") == [
        ("b",),
        ("frame",),
    ]


@pytest.mark.parametrize(
    "retry", ["retry ambiguous_source --topic-folder {}/topics", "reconsume"]
)
def test_quarantined_frame_is_stored_after_cause_is_fixed(
    spark, run, warehouse, tmp_path, retry
):
    FolderTopic(spark, tmp_path / "topics").publish(
        make_topic_df(spark, [make_payload(stream="twice"), b"junk"])
    )
    warehouse.dim_source.append(dim_source(spark))
    consume_command = "consume --topic-folder {}/topics --classes {}/classes.txt --start earliest --trigger available-now"
    run(consume_command)
    warehouse.dim_source.rewrite(lambda sources_df: sources_df.filter("source_id != 3"))
    run(retry)
    run(consume_command)
    assert collect_sorted_tuples(warehouse.facts.read(), "source_id") == [(2,)]
    assert collect_sorted_tuples(warehouse.rejected_frames.read(), "reason") == [
        ("bad_json",)
    ]


def test_watch_scores_images_in_folder(run):
    run("watch {}/pictures --trigger available-now")
    assert "|two.jpg |2 " in run(
        "sql", "SELECT filename, n_detections FROM scored_pictures"
    )


def test_load_backfill_and_quarantine_after_failed_quality_check(
    spark, run, warehouse, tmp_path
):
    calls(spark, [make_model_call(1, [make_box(0, 0, 9, 9, cls=2)])]).write.parquet(
        str(tmp_path / "calls")
    )
    facts(
        spark, [make_fact(50), make_fact(51, as_utc() + timedelta(days=1))]
    ).write.parquet(str(tmp_path / "facts"))
    run("load-calls {}/calls --classes {}/classes.txt --register")
    run("load-facts {}/facts")
    run("backfill 2025-03-17 2025-03-18")
    assert collect_sorted_tuples(
        warehouse.summary.read(), "hour_bucket", "class_name", "total_count"
    ) == [(make_timestamp("17:00"), "trolley", 2)]
    assert "future_timestamps failed on 2 rows" in run(
        "rollup --now 2025-03-17T17:00", status=1
    )
    run("quarantine --now 2025-03-17T17:00")
    assert "has 0 rows" in run("rollup --now 2025-03-17T17:00")


def test_publish_to_archive_with_glob_pattern_and_model_class_names(
    run, warehouse, tmp_path
):
    for name, content in {
        "_DSC0001.png": RED_SQUARE,
        "b.png": RED_SQUARE,
        "empty.png": b"",
    }.items():
        (tmp_path / "pictures" / name).write_bytes(content)
    run("publish {}/pictures --topic-folder {}/topics --pattern *.png")
    run(
        "consume --topic-folder {}/topics --start earliest --trigger available-now --experiment trial"
    )
    assert collect_sorted_tuples(
        warehouse.sql("FROM rejected_files"), "filename", "reason"
    ) == [("empty.png", "bad_image")]
    assert collect_sorted_tuples(warehouse.calls.read(), "filename", "class_names") == [
        ("_DSC0001.png", ["red"]),
        ("b.png", ["red"]),
    ]
    assert collect_sorted_tuples(warehouse.run_metrics.read(), "experiment_name") == [
        ("trial",)
    ]
    run("render {}/pictures --pattern *.png")
    assert collect_sorted_tuples(
        warehouse.sql("FROM rendered_pictures"), "filename", "n_boxes"
    ) == [("_DSC0001.png", 1), ("b.png", 1)]
    run("archive 2999-01-01")
    assert (
        warehouse.facts.read().count(),
        warehouse.sql("FROM archived_facts").count(),
    ) == (0, 2)
