"""Command line for the two jobs, for ``spark-submit`` or ``python -m feedsmith``.

    python -m feedsmith feed-batch  --input DIR --sink DIR [--topic T] [--as-of TS]
    python -m feedsmith feed-quarantine --input DIR --out DIR [--topic T] [--as-of TS]
    python -m feedsmith feed-stream --input DIR --sink DIR --checkpoint DIR [--max-files N] [--continuous]
    python -m feedsmith feed-kafka  --input DIR --topic T --brokers HOSTS --user U [--password-env VAR]
    python -m feedsmith grades      --input DIR --target DIR [--typed]

The Kafka password is read from an environment variable (``--password-env``,
default ``FEED_KAFKA_PASSWORD``) so it never appears in the process list or
in logs.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="feedsmith")
    sub = p.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("feed-batch", help="article folder -> messages in a Parquet folder sink")
    batch.add_argument("--input", required=True)
    batch.add_argument("--sink", required=True)
    batch.add_argument("--topic", default="articles")
    batch.add_argument("--as-of")
    batch.add_argument("--overwrite", action="store_true")

    quarantine = sub.add_parser(
        "feed-quarantine", help="article folder -> messages and rejected lines, in one pass"
    )
    quarantine.add_argument("--input", required=True)
    quarantine.add_argument("--out", required=True)
    quarantine.add_argument("--topic", default="articles")
    quarantine.add_argument("--as-of")

    stream = sub.add_parser("feed-stream", help="the feed as a stream over a landing folder")
    stream.add_argument("--input", required=True)
    stream.add_argument("--sink", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--topic", default="articles")
    stream.add_argument("--max-files", type=int, default=1)
    stream.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    kafka = sub.add_parser("feed-kafka", help="article folder -> keyless JSON messages on a Kafka topic")
    kafka.add_argument("--input", required=True)
    kafka.add_argument("--topic", required=True)
    kafka.add_argument("--brokers", required=True)
    kafka.add_argument("--user", required=True)
    kafka.add_argument("--password-env", default="FEED_KAFKA_PASSWORD")

    grades = sub.add_parser("grades", help="grade sheets -> one cleaned CSV file")
    grades.add_argument("--input", required=True)
    grades.add_argument("--target", required=True)
    grades.add_argument("--typed", action="store_true", help="use the fixed schema instead of inference")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"feedsmith-{args.command}").getOrCreate()
    if args.command == "feed-batch":
        from feedsmith.plans.feed import article_feed_job

        mode = "overwrite" if args.overwrite else "errorifexists"
        article_feed_job(spark, args.input, args.sink, args.topic, args.as_of, mode=mode)
    elif args.command == "feed-quarantine":
        from feedsmith.plans.feed import feed_with_quarantine
        from feedsmith.sources.lines import drop_headers, scan_lines

        lines = drop_headers(scan_lines(spark, args.input))
        accepted, rejected = feed_with_quarantine(lines, args.out, args.topic, args.as_of)
        print(f"messages: {accepted}\nrejected lines: {rejected}")
    elif args.command == "feed-stream":
        from feedsmith.streaming.feed import feed_stream_job

        query = feed_stream_job(
            spark, args.input, args.sink, args.checkpoint, args.topic,
            max_files=args.max_files, available_now=not args.continuous,
        )
        if args.continuous:
            query.awaitTermination()
    elif args.command == "feed-kafka":
        from feedsmith.plans.feed import article_feed_kafka_job

        password = os.environ.get(args.password_env)
        if password is None:
            print(f"set {args.password_env} to the Kafka password", file=sys.stderr)
            return 2
        article_feed_kafka_job(spark, args.input, args.topic, args.brokers, args.user, password)
    elif args.command == "grades":
        from feedsmith.plans import grades

        job = grades.grade_sheet_cleanup_typed if args.typed else grades.grade_sheet_cleanup
        job(spark, args.input, args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
