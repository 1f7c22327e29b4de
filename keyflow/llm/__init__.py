"""Preparation of training text: filtering, deduplication, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Common rules:

* null texts count as empty, and null ids are kept as ids of their own;
* input rows that repeat are each answered, except where an operator says so;
* extra input columns are ignored, whatever their names;
* empty tables give empty results with the same columns.
"""
