"""Data quality profiles and audits for the staged data, the feed and the exports."""
