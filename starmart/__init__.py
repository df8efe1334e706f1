"""starmart: a retail sales warehouse built on Spark.

Staged sale lines are modelled as a star schema (six dimensions and one sales fact) and
aggregated into report marts. Every step is a DataFrame transformation that Spark plans,
partitions and shuffles; the package adds the sales model, the key and survivor rules,
strict CSV parsing and the jobs that write and check the tables.
"""

__all__ = ["schema"]
