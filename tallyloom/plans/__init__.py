"""Jobs over a data folder.

Every job takes a ``SparkSession`` and the folder holding the raw tables
(one ``<name>.parquet`` per table) and returns a DataFrame.  Jobs that
produce files write them to a fresh folder under the session's shared
checkpoint folder unless an output folder is given.
"""
