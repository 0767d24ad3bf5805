"""candlewick: a Spark-native lake for daily equity bars.

The package turns landed vendor quotes into a date-partitioned raw table
("bronze"), cleans and deduplicates those bars, and derives per-symbol
technical indicators into a refined table ("silver") that can be rebuilt
in full or refreshed one business day at a time.  Around that core sit
ingestion reports, data-quality checks, market analytics and streaming
maintenance of the latest bars.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans, prunes and pushes filters, and
the work scales with the cluster.
"""

__version__ = "0.1.0"
