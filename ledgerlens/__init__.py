"""Retail-bank warehouse analytics on PySpark.

Loads and audits the bank's star schema, computes balance, utilization, branch,
risk and call-centre reports, answers metric queries over the declared table
relationships, and searches call transcripts and documents.  Every query is a
function from DataFrames to a lazy DataFrame that Spark plans and runs.
"""

__version__ = "0.1.0"
