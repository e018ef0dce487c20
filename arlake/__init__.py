"""arlake: receivables analytics on Spark.

Cleanses raw ERP customer-ledger extracts, keeps customer history, links
payments to the invoices they settle, explains unlinked cash, ages open
balances, forecasts monthly collections and reconciles the results.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's public DataFrame API; :mod:`arlake.plans` wires them into jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
