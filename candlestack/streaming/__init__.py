"""Structured Streaming jobs over landed pages: candle ingest, closed sessions, live session."""
