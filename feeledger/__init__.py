"""feeledger: a Spark-native ledger of course sales, instalment payments and receivables.

Plain functions from DataFrames to DataFrames: load and check the branch, user,
sale and payment tables, keep every sale's received amount, pending amount and
status current as payments change (in batches or from a stream), and answer
revenue, collection, trend, top-k and dashboard reports.
"""

__version__ = "0.1.0"
