"""DataFrame operators over candles, sessions, data quality and reports, keyed by symbol."""
