"""Reading uploads (CSV, JSON, Parquet), the dataset store and publishing to folders."""
