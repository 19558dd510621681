"""Reference implementation that computes the expected query results row by row in plain Python.

It shares no code with the library: it defines its own layouts, processes files sequentially,
and reads 7z archives with the Java library that ships with Spark.
"""
