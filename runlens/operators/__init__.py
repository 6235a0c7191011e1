"""DataFrame-to-DataFrame operators: harvest, comparison, statistics, redaction, cube, snapshot."""
