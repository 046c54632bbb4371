"""tessera: a Spark warehouse for a wide sales extract and clinical staging drops.

The package turns raw extracts into normalised, integrity-checked tables and
answers analytical questions over them.  Everything is expressed with the
DataFrame API so that Catalyst plans the work and it runs unchanged on a
single machine or a large cluster.

Layout
------
``sources``    reading input tables and tab-separated files, JDBC
``functions``  column expressions (text, numbers, dates)
``operators``  reusable DataFrame operators (dense keys, lookups, checks, loads)
``plans``      the jobs: sales normalisation and reports, the clinical
               warehouse load and analytics, assistant answer processing
``streaming``  incremental versions of the validation and lab loads
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
