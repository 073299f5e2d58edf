"""deskbook: trade P&L, execution quality, note enrichment and data-quality jobs on Spark.

Every operator is a plain function from DataFrames (or Columns) to a DataFrame
(or Column); nothing is collected to the driver except small summaries. The
``plans`` package wires operators into the jobs a data team runs, and the
``streaming`` package keeps the same results current as trades or bars arrive.
"""

__version__ = "0.1.0"
