"""stockyard: daily stock-price analytics as composable PySpark DataFrame operators.

The package cleans and joins daily prices with company listings, reports yearly
statistics per ticker and per industry, parses landed price and company files,
keeps tables current as new files land, and draws repeatable samples to enlarge
datasets for scaling runs.

Layout:

* ``functions``  column expressions (percent change, rounding, parsing, formatting)
* ``sources``    readers and writers for tables, CSV, text lines and catalog tables
* ``operators``  generic DataFrame operators: joins, aggregates, ranking, sampling
* ``plans``      the workloads built from those operators
* ``streaming``  Structured Streaming and incremental versions of the workloads
"""

from stockyard.session import checkpoint_root, get_session, scratch_path

__all__ = ["checkpoint_root", "get_session", "scratch_path"]
