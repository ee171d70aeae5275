"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame functions. Document operators read only ``doc_id`` and ``text``, so other
columns cannot cause name collisions. ``queries`` applies the operators to the tables in a directory.
"""
