"""Batch jobs. Each takes a SparkSession and a directory path, and returns a DataFrame.

The jobs share these path parameters:

``data_dir``
    The directory of source tables. Also supplies the warehouse tables if ``warehouse_dir`` does not.
``warehouse_dir``
    The warehouse directory. If omitted, jobs that modify the warehouse perform a dry run.
``out_dir``
    The parent directory for the job's outputs. Defaults to the cluster's shared directory.
"""
