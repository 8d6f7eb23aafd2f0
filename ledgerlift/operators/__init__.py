"""DataFrame-to-DataFrame building blocks of a filings run."""
