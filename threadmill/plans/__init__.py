"""Named queries. Each takes a SparkSession and a forum tables directory, and returns a DataFrame.

Queries that run a job write to a scratch directory and return the job's output. Most queries have
a matching ``*_SQL`` constant: a reference implementation in DuckDB SQL, written for clarity
rather than scale. The tests compare the two results.
"""
