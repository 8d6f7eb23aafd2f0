"""Operations on text corpora for training language models.

Each module holds one operation with an interface of its own; ``queries`` applies them to the
tables of a corpus. Nothing else in the library imports this package.
"""
