"""Writers: CSV lines and exports, evenly split Parquet files, catalog tables."""
