"""Run a stream from the command line.

    python -m candlestack.streaming STREAM name=value ... [--stored CANDLES] [--follow "1 minute"] [--master URL]

STREAM is candles, closed-sessions, live-session or gaps. Its folders and settings are given as
``name=value``; without them, the names are listed. The stream takes all pages that have landed
and stops; with --follow it goes on, one batch each interval. Either way it resumes from its
checkpoint.
"""

import argparse
import inspect
import sys

from candlestack.streaming.gaps import start_gap_report
from candlestack.streaming.ingest import start_candle_ingest
from candlestack.streaming.sessions import start_closed_sessions, start_live_session

STREAMS = {
    "candles": start_candle_ingest,
    "closed-sessions": start_closed_sessions,
    "live-session": start_live_session,
    "gaps": start_gap_report,
}
_OWN_OPTIONS = ("spark", "stored", "available_now", "processing_time")


def stream_settings(start, pairs: list[str]) -> dict:
    """The settings given as ``name=value``; numbers where the default or its type is one."""
    known = {n: p for n, p in inspect.signature(start).parameters.items() if n not in _OWN_OPTIONS}
    given = dict(pair.partition("=")[::2] for pair in pairs)
    needed = [n for n, p in known.items() if p.default is p.empty]
    if set(given) - set(known) or set(needed) - set(given):
        raise SystemExit(f"the stream needs {needed} and may take {[n for n in known if n not in needed]}")
    whole = {n for n, p in known.items() if "int" in str(p.annotation)}
    return {n: int(text) if n in whole else text for n, text in given.items()}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m candlestack.streaming", description="Run a stream over landed pages.")
    parser.add_argument("stream", choices=sorted(STREAMS))
    parser.add_argument("settings", nargs="*", help="name=value settings of the stream")
    parser.add_argument("--stored", help="candle table (Parquet) that the stream starts from")
    parser.add_argument("--follow", metavar="INTERVAL", help='keep running, one batch each interval such as "1 minute"')
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    start = STREAMS[args.stream]
    settings = stream_settings(start, args.settings)
    if args.stored and "stored" not in inspect.signature(start).parameters:
        parser.error(f"{args.stream} takes no --stored")
    from candlestack.session import build_session

    spark = build_session(args.master)
    if args.stored:
        settings["stored"] = spark.read.parquet(args.stored)
    start(spark, **settings, available_now=not args.follow, processing_time=args.follow).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
