"""Loading and layout jobs: database ingest, landing, warehouse loads, reloads, lake, backfill, validation."""
