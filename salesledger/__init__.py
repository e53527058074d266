"""Sales order loading and reporting on Spark.

The package moves sales orders from an operational table or a change-data-capture
feed through a stamped staging table and a quality gate into two warehouse tables
(per-rep revenue facts and company KPIs), and writes dated CSV reports.  Every
operator is a DataFrame-to-DataFrame function built from Spark's own column
expressions, so the same code serves one night, a long backfill or a live stream.
"""

__all__ = ["schemas"]
