"""tidemart: a PySpark warehouse for live-stream commerce data.

The package turns raw marketplace order feeds, campaign snapshots, operational
tables and hand-kept sheet grids into clean detail tables, dated ownership
history, daily sales marts, a cohort-based income forecast and the reports
that sales, finance and review teams read. Every model is a plain function
from DataFrames to a DataFrame, so the same code runs as a batch rebuild or
inside a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
