"""dailywx: daily station weather observations on Spark.

Loads per-station text files (or a landing-table copy of them) into a daily
records table with all-or-nothing admission per file, rolls complete days up
into yearly statistics per station, and answers filtered, paged lookups over
both tables.  Every step is a DataFrame transformation; I/O sits at the edges
in ``dailywx.sources`` and ``dailywx.plans``.
"""

__all__ = ["schemas"]
