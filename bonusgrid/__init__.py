"""bonusgrid: sign-up bonus pricing for electricity and gas tariffs on Spark.

The package turns price-comparison feeds into daily market snapshots, prices
the new-customer and instant bonus each own product needs to reach a target
market rank in every place and consumption band, and renders the results as
per-campaign export files.

Layout:

* ``functions``  - column expressions (rounding, feed tags, dates, text codecs)
* ``operators``  - reusable DataFrame operators (as-of join, ordered dedup,
  minimum-with-ties, band closing, checked broadcast)
* ``sources``    - table schemas, feed parsing, archives, storage and sinks
* ``plans``      - the ingest, calculation, export and monitoring jobs
* ``streaming``  - Structured Streaming variants of ingest and calculation
"""

__version__ = "0.1.0"
