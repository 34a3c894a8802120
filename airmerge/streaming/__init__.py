"""Streaming tables that are updated as raw data arrives.

Blocks of rows and whole files can arrive arbitrarily late and must still be included, so these
streams set no watermark. Their state is stored off-heap in RocksDB.
"""
