"""Movie-rating analytics on Spark.

Loads delivered ``::``-separated users, movies and ratings lines into typed
tables, keeps current profile and catalogue rows, and answers rating-activity
questions as batch and streaming DataFrame jobs.  See ``marquee.plans`` for
the named analyses and ``marquee.analyses`` for the classic five as
functions of DataFrames.
"""
