"""Readers for the inputs of a filings run."""
