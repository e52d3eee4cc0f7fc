"""Readers and writers for Parquet tables, JSON Lines landing zones, the airport CSV file and the flight store."""
