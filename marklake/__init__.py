"""Student results on Spark: medallion ETL for marks, record stores, reports and notifications."""

__version__ = "0.1.0"
