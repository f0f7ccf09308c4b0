"""resinbook: Spark jobs for the back office of a resin-materials seller.

Quotations, invoices and payments, a product catalog, a project portfolio and
a media gallery with engagement events, plus the log of API requests that
change them.  Every job is a function from DataFrames to DataFrames; batch
jobs compose through ``DataFrame.transform`` and the streaming jobs reuse the
same column expressions.
"""

DEFAULT_AS_OF = "2025-01-01 00:00:00"
