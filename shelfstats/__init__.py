"""Holdings, availability and popularity of library titles, with change tracking, on Apache Spark.

A *title* is identified by ``biblionumber``, a *copy* by ``itemnumber`` and a *branch* by a location code. A *record*
holds the aggregates for one title, and a *cycle* refreshes the record *store* from one *extract* of the source tables.
"""

__version__ = "0.1.0"
