"""Readers for the raw platform tables and the small configuration tables."""

from clipstat.sources.tables import read_table, slice_days_present, word_terms, ordered_terms

__all__ = ["read_table", "slice_days_present", "word_terms", "ordered_terms"]
