"""cambio: a Spark analytics warehouse for currency-exchange transactions.

Raw user extracts, transactions and hourly price candles are staged, valued in
USD, joined to the KYC (identity verification) level each user held at the time
of a transaction, and published as a star schema with data-quality checks.
Every step is a DataFrame transformation; Catalyst plans the work.
"""

__all__ = ["jobs"]
