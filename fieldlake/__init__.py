"""fieldlake: a Spark-native lake for bird sightings and behavioural trials.

Raw inputs (two append-only Bronze sighting feeds, raw API pages and three
trial CSV files stored one text line per row) are cleaned into Silver tables,
published as staging views, unified into one fact table and summarised in
marts. Every step is a lazy DataFrame transformation; jobs add the writes.

Sub-packages:

- ``functions``: column expressions (dates, CSV fields, keys, rounding).
- ``operators``: reusable ``DataFrame -> DataFrame`` steps.
- ``sources``: readers for the raw inputs, API pages, sinks and the catalog.
- ``plans``: the Silver, staging and gold pipelines, checks and analyses.
- ``streaming``: incremental and streaming variants of the loads.
"""

__version__ = "0.1.0"
