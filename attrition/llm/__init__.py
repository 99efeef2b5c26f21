"""LLM training data preparation: crawl records, quality scoring, deduplication, tokenization and vector search.

Nothing else in the library imports this package. `queries` applies each operator to a data folder.
"""
