"""Land-supply transaction records on Spark.

Turns stored portal pages (result listings and parcel detail pages), saved
searches, code dictionaries and exported JSON feeds into clean, typed tables,
and answers searches over them: by signing date, district, land use, supply
method, supervision number, location and area, with the portal's ordering,
numbering and page cap.

Layout:

* ``functions`` – column expressions (typing, URLs) and the small per-page
  helpers that run inside Arrow batches on executors.
* ``sources`` – readers and writers: page tables, feeds, searches, dictionaries.
* ``operators`` – DataFrame → DataFrame steps: extraction, cleaning, filters,
  lookups, matching, ranking, de-duplication, quality reports.
* ``plans`` – complete jobs over a folder of tables, one function per job.
* ``streaming`` – the same extraction as Structured Streaming queries.
"""

__version__ = "0.1.0"
