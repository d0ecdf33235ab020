"""Sources and sinks: raw CSV exports, the source-folder manifest, Bronze ingestion and
dated Parquet snapshots with completion markers."""
