"""Readers and writers: Parquet tables, CSV text, xz archives, GeoJSON
boundaries and the stored panel."""
