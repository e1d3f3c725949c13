"""candlestack: a PySpark engine for hourly price candles and daily trading sessions.

It decodes landed exchange pages into candles, audits stored history and finds gaps, rolls
candles into 24-hour sessions with their price move, range and trailing statistics, keeps
the tables current through keyed upserts, incremental refreshes and Structured Streaming,
and answers the history and live-session questions of the read endpoints. Every operator
is a DataFrame transformation keyed by symbol.
"""

__version__ = "0.1.0"
