"""Operations that prepare text corpora for language-model training.

Each module holds one operation with its general interface; ``jobs`` applies them
to the tables of a folder with production settings.  Nothing else in the library
imports this package.
"""
