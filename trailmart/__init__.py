"""A clickstream warehouse on Spark: from raw web-server logs to a star schema and its reports."""

__version__ = "0.1.0"
