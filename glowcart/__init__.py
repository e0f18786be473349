"""glowcart: a PySpark engine for a cosmetics shop's event data.

Business events (new users, sales, stock changes) and click logs arrive on
topics.  glowcart streams them into a raw zone and a daily log store, merges
the raw zone into warehouse tables, publishes per-product summaries, locates
where searches come from, and ranks logs or any text table with lemmatised
fuzzy BM25 search.  Everything runs as DataFrame, SQL and Structured
Streaming plans.
"""

__version__ = "0.1.0"
