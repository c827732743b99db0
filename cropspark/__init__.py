"""Spark jobs that turn stacked, human-formatted crop-progress workbooks into a tidy weekly dataset.

Modules:

- ``functions``: column expressions (text folding, percentages, cell dates, row labels).
- ``sources``: landing-zone scans, workbook and archive decoding, HTML anchors, sinks.
- ``operators``: DataFrame-to-DataFrame steps (vocabulary lookups, row context, dedup, analytics).
- ``plans``: whole jobs that read a folder of tables and return a DataFrame.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
