"""orderstar: a Spark-native sales-order warehouse.

Loads multi-market phone-order feeds (CSV, Parquet, JSON) with file lineage and
rejected-row auditing, keeps each order day's newest delivery, converts local
amounts to US dollars at daily exchange rates, and maintains an insert-only star
schema (six dimensions and a sales fact) with reports on top.  Everything is a
Spark DataFrame transformation; tables are Parquet directories addressed by path.
"""

__version__ = "0.1.0"
