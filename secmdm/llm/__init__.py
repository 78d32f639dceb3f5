"""Operators that prepare a text corpus for language-model training, as Spark jobs over a documents table."""
