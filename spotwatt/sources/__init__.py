"""Readers and writers: Parquet tables, landed text files, databases and the market data provider."""
