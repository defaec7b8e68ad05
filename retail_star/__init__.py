"""Spark-native retail sales warehouse.

Turns raw invoice lines into a cleaned, normalised five-table star schema
(``dim_producto``, ``dim_cliente``, ``dim_fecha``, ``dim_region`` and
``fact_ventas``), reports on data quality and answers dashboard KPI queries.
Every stage is a ``DataFrame -> DataFrame`` function built on Spark's
built-in operators, so Catalyst plans it and the work scales out.
"""

__version__ = "0.1.0"
