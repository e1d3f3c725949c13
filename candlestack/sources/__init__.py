"""Readers of the stored tables, the landed-page decoder and the relational round trip."""
