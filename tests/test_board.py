"""The board of a running consumer, a batch job over its topic, and starting jobs from the command line."""

import os
import subprocess
import sys

import pytest

from plantstream.__main__ import main, parse_arguments
from plantstream.plans import board
from plantstream.plans.producer import reading_messages
from plantstream.sources.topics import KafkaTopic, publish_topic
from plantstream.tables import read_table
from tests.compare import assert_same, check, duck, rows_of_spark

KEYS = ["site_id", "kind"]


def test_live_board_equals_batch_and_sql(spark, sf001, odd, tmp_path):
    for folder in (sf001, odd):
        out = str(tmp_path / os.path.basename(folder))
        live = board.live_site_board(spark, folder, out)
        check(live, duck(folder), board.LIVE_SITE_BOARD_SQL, KEYS)
        batch = board.topic_board(spark, f"{out}/topic", read_table(spark, folder, "sensor_registry"))
        assert_same(rows_of_spark(live, live.columns), rows_of_spark(batch, live.columns))


def test_board_follows_each_round(spark, odd, tmp_path):
    readings, registry = (read_table(spark, odd, t) for t in ("sensor_readings", "sensor_registry"))
    topic, out = str(tmp_path / "topic"), str(tmp_path)
    board.create_topic(spark, topic)
    consumer = board.watch_topic(spark, topic, registry, out)
    run = consumer.runId
    try:
        # The latest readings come first, so those of the second round are all late.
        for i, part in enumerate(["ts >= '2026-03-16'", "ts < '2026-03-16' OR ts IS NULL"], 1):
            board.send_readings(readings.where(part), topic, 2)
            consumer.processAllAvailable()
            now = board.current_board(spark, out)
            batch = board.topic_board(spark, topic, registry)
            assert_same(rows_of_spark(now, now.columns), rows_of_spark(batch, now.columns))
        assert consumer.isActive and consumer.runId == run
        assert now.agg({"n_readings": "sum"}).first()[0] == readings.count()
    finally:
        consumer.stop()


def test_a_backlog_of_many_files_is_one_update(spark, odd, tmp_path):
    readings, registry = (read_table(spark, odd, t) for t in ("sensor_readings", "sensor_registry"))
    topic, out = str(tmp_path / "topic"), str(tmp_path)
    publish_topic(reading_messages(readings.limit(120).coalesce(1)), topic, records_per_file=10)
    consumer = board.watch_topic(spark, topic, registry, out)
    try:
        consumer.processAllAvailable()
        assert os.listdir(f"{out}/board") == ["batch_id=0"]
        assert board.current_board(spark, out).agg({"n_readings": "sum"}).first()[0] == 120
    finally:
        consumer.stop()


def test_jobs_from_the_command_line(spark, odd, tmp_path):
    topic, live, result = (str(tmp_path / x) for x in ("topic", "live", "board"))
    shared = ["--data", odd, "--topic", topic]
    main(["watch", *shared, "--out", live, "--seconds", "1"])
    main(["send", *shared, "--rounds", "2"])
    main(["watch", *shared, "--out", live, "--seconds", "40"])
    main(["board", *shared, "--out", result])
    found, want = board.current_board(spark, live), spark.read.parquet(result)
    assert_same(rows_of_spark(found, found.columns), rows_of_spark(want, found.columns))
    assert found.count() > 10
    main(["report", *shared, "--out", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report" / "report")).count() > 5


def test_arguments():
    args = parse_arguments(["send", "--data", "d", "--topic", "kafka://a:9092,b:9092/sensor_data"])
    assert args.topic == KafkaTopic("a:9092,b:9092", "sensor_data")
    with pytest.raises(SystemExit):
        parse_arguments(["send", "--data", "d", "--topic", "kafka://sensor_data"])
    shown = subprocess.run([sys.executable, "-m", "plantstream", "--help"], capture_output=True, text=True, check=True)
    assert "watch" in shown.stdout
