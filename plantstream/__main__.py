"""Start a job from the command line, for example with ``spark-submit`` or ``python -m``.

    plantstream send  --data FOLDER --topic TOPIC            publish the readings
    plantstream watch --data FOLDER --topic TOPIC --out DIR  keep a board while they arrive
    plantstream board --data FOLDER --topic TOPIC --out DIR  work the board out from the topic
    plantstream report --data FOLDER --topic TOPIC --out DIR explore the topic's readings

TOPIC is the folder of a file topic, or ``kafka://server:port/name``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plantstream.plans import board, messages
from plantstream.plans.common import tables
from plantstream.sources.files import write_result
from plantstream.sources.topics import KafkaTopic, Topic


def parse_topic(text: str) -> Topic:
    if text.startswith("kafka://"):
        servers, _, name = text.removeprefix("kafka://").rpartition("/")
        if not servers or not name:
            raise argparse.ArgumentTypeError("a Kafka topic is given as kafka://server:port/name")
        return KafkaTopic(servers, name)
    return text


def parse_arguments(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="plantstream", description="Send, watch or summarise sensor readings.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, text in (("send", "publish the readings"), ("watch", "keep a board while messages arrive"),
                       ("board", "work the board out from the whole topic"),
                       ("report", "summarise the topic's readings and set bad messages aside")):
        job = jobs.add_parser(name, help=text)
        job.add_argument("--data", required=True, help="folder of the sensor tables")
        job.add_argument("--topic", required=True, type=parse_topic)
        if name == "send":
            job.add_argument("--rounds", type=int, default=4, help="parts to send one after another")
        else:
            job.add_argument("--out", required=True, help="folder for the result")
        if name == "watch":
            job.add_argument("--seconds", type=float, help="stop after this time; by default, run until stopped")
    return parser.parse_args(arguments)


def main(arguments: Sequence[str] | None = None) -> None:
    args = parse_arguments(arguments)
    spark = SparkSession.builder.appName(f"plantstream {args.job}").getOrCreate()
    readings, registry = tables(spark, args.data, "sensor_readings", "sensor_registry")
    if args.job == "send":
        board.send_readings(readings, args.topic, args.rounds)
    elif args.job == "report":
        messages.batch_eda_report(spark, args.data, args.out, args.topic)
    elif args.job == "board":
        write_result(board.topic_board(spark, args.topic, registry), args.out)
    else:
        if isinstance(args.topic, str):
            board.create_topic(spark, args.topic)
        consumer = board.watch_topic(spark, args.topic, registry, args.out)
        consumer.awaitTermination(args.seconds)
        consumer.stop()


if __name__ == "__main__":
    main()
