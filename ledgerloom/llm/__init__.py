"""Operators that prepare text corpora for training: filters, deduplication, scoring, redaction."""
