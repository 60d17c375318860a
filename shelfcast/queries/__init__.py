"""Built-in analyses. Each takes a SparkSession and a data folder and returns one DataFrame.

The folder holds the tables as ``<name>.parquet``. Analyses that run a full job write to a new path
in the shared checkpoint directory; call the job in ``plans`` directly to set the output path.
"""
