"""A retail bank's data warehouse on Spark: landing files, raw layer, Data Vault and star schema."""

__version__ = "0.1.0"
