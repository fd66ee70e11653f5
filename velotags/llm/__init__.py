"""Operators that prepare web text for language-model training.

Each module holds one operator with a general DataFrame interface;
``velotags.llm.jobs`` applies them to the tables of a data folder.
"""
