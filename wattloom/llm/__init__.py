"""Prepare text corpora for language-model training: filtering, deduplication, privacy and output formats.

Nothing else in wattloom depends on this package. `queries` applies each operator to a folder of tables.
"""
