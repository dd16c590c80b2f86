"""cardwarden: a Spark-native card-transaction warehouse with fraud detection.

Daily transaction, passport-blacklist and terminal files are validated, typed
and merged into type-2 (SCD2) histories; four fraud rules run over those
histories joined to the bank's client, account and card tables, and new
findings are appended to a report.  Every step is a DataFrame plan.
"""

__all__ = ["schemas"]
