"""lodgeflow: constraint-checked loading of rooms and students, and reports on them, as Spark jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (conversion,
first-wins deduplication, cascade removal), ``plans`` (reports, loads, the
commit-logged store), ``sources`` and ``sinks`` (tables, JSON files,
documents, JDBC), ``streaming`` (continuous load) and ``jobs`` (ready-made
jobs over a folder of Parquet tables).
"""

__version__ = "0.1.0"
