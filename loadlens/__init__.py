"""loadlens: load auditing and table analytics on Spark.

The library audits replica tables that land in a set of catalog schemas: it keeps a
registry of the tables, records every new load batch with its row count in a load fact,
and reports on the health of the landing zone. Beside the audit it carries the analytic
questions and column operators of the same data team, all written as DataFrame plans.
"""

__all__ = ["layout"]
