"""Readers and writers: Parquet tables, zone folders, staging and exports."""
