"""stratolake: a Spark-native lake for hourly weather readings.

Raw API responses (bronze) are flattened into typed, deduplicated and
validated hourly rows (silver), rolled up per city and day (gold), and
answered through DataFrame functions and Spark SQL.  Every function takes
and returns DataFrames; reading and writing happen at the edges in
``stratolake.sources``.
"""

__all__ = ["schemas"]
