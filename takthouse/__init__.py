"""A manufacturing data warehouse on Apache Spark.

Ingests production records and a sensor feed to build a star schema, plant reports, forecasts and streaming tables.
"""

__version__ = "0.1.0"
