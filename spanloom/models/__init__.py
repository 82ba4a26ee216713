"""Tokenizers and models trained on Spark: a lexicon, a tagger, a type classifier and next-token models."""
