"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The README lists the input tables. Queries that write output use a new scratch workspace in the
cluster's shared directory; call the job in ``txrisk.plans`` directly to set the output location.
"""
