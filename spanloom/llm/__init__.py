"""Web text preprocessing for pretraining: extraction, filtering, deduplication, tokenization, packing and search.

Nothing else in the library depends on this subpackage. Its operators accept any DataFrame with the required columns;
``jobs`` applies them to the tables in a data directory.
"""
