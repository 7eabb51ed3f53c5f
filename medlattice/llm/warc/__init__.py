"""Web archives in the WARC format (ISO 28500): a Spark data source and deduplicated page archiving."""
