"""Entry points that combine sources, operators and stored tables into reports and jobs.

Each takes a SparkSession and a `source` and returns a DataFrame. The source is a landing directory
or a store whose layers have been refreshed. Reports are lazy and write nothing. Jobs also take a
`store` for their output tables, which defaults to a new store in the cluster's shared directory.
"""
