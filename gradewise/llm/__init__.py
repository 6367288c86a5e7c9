"""Jobs that prepare a text corpus for language-model training.

Each module holds one operator with its general interface and the query that applies it
to the tables of a folder.  Nothing outside this subpackage imports it.
"""
