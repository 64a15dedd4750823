"""Jobs: operators wired to tables on storage.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``), runs one piece of the product end to end and
returns its result as a DataFrame. Jobs that write keep their output in a
fresh folder under the session's shared checkpoint folder unless told where.
"""
