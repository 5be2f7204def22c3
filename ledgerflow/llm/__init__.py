"""Operations on text corpora: filtering, deduplication, search, mixing, sharding and tokenisation.

Each module holds one operator with its own interface; ``queries`` applies
them to whole corpus tables. Nothing else in the library imports this package.
"""
