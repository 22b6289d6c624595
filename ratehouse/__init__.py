"""ratehouse: a PySpark ratings warehouse (staging, star schema, daily snapshots, reports)."""
