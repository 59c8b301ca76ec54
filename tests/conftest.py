"""Makes the shared fixtures known to every test below this folder."""

from spark_checks import data_root, same_rows, spark

__all__ = ["data_root", "same_rows", "spark"]
