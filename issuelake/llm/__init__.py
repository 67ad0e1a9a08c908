"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames: token counts, byte-level BPE,
quality rules, line deduplication, chat formatting, near-duplicate detection,
language identification, URL filters, benchmark decontamination, packed token
files, shared conversation starts, hard negatives and nearest neighbours. ``queries`` applies them to the tables of a corpus folder.
"""
