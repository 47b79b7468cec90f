"""Incident analytics on Spark: merge, summarise, audit and forecast city
incident records and their daily delta files with DataFrame jobs."""
