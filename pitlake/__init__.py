"""pitlake: point-in-time equity datasets as Spark DataFrame jobs.

The library turns already-downloaded raw inputs (listing web pages, company id
registries, vendor price bars and their JSON replies, filed financial facts)
into the datasets a quantitative researcher needs: daily index membership,
corporate events, clean prices, trailing-twelve-month fundamentals and a daily
feature table joined to filings as of each filing date.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans the whole job.
"""

from pitlake.schemas import METRICS, PRICE_COLUMNS, SPAN_END, SPAN_START

__all__ = ["METRICS", "PRICE_COLUMNS", "SPAN_START", "SPAN_END"]
