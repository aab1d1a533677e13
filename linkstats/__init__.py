"""linkstats: corpus statistics for entity linking, as Spark DataFrame jobs.

Reads wiki dumps and revision tables, builds the page link graph and its
in-link lists, mines candidate name mentions from text, and scores each
phrase by keyphraseness, the share of pages containing it that use it as
link text.
"""

__version__ = "0.1.0"
