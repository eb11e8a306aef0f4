"""Corpus preparation for language-model training: filtering, deduplication, mixing, token output.

Each module holds one operator as DataFrame functions and a thin query over a
folder of tables (``documents``, ``labels``, ``benchmark``, ``pages``). Intermediate
tables go to the shared folder that ``spark.checkpoint.dir`` names.
"""
