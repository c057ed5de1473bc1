"""Pipeline jobs that take DataFrames as input and write tables and reports to a workspace."""
