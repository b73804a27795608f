"""Incremental upkeep of the price and latest-facts tables with Structured Streaming."""
