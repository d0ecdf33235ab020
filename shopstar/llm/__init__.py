"""Operators that prepare a text corpus for training language models.

Quality and toxicity classifiers, benchmark decontamination, personal-data and secret
scanning, URL filtering, near-duplicate grouping, language-model scoring, exact vector
search and sequence packing.  Each module holds one operator with a general interface;
``queries`` applies them to the tables of a data folder.
"""
