"""farebox: yellow-cab trip analytics on Spark.

Loads monthly trip files into a raw table despite schema drift, cleans,
de-duplicates and enriches the trips, builds daily, hourly and per-zone KPI
marts and checks their quality, with DataFrame and Structured Streaming jobs.
"""

__version__ = "0.1.0"
