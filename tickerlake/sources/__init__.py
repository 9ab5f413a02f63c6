"""Readers and decoders of the landed tables, payloads, pages and feed lines."""
