"""Operators that prepare text corpora for language-model training.

Each module holds one operator on documents, pages or vectors; ``queries``
applies them to the tables of a folder with production parameters:

* ``toxicity``        - subword-bag classifier for toxic text
* ``packing``         - best-fit packing of tokenised documents
* ``token_counts``    - byte-pair token counts
* ``warc``            - web archives with revisit records
* ``language``        - language identification
* ``neighbours``      - nearest vectors through an inverted multi-index
* ``jaccard_join``    - documents with nearly equal shingle sets
* ``decontamination`` - benchmark passages in documents
* ``secrets``         - credentials in text
* ``scoring``         - hidden Markov language model
* ``prefix_trie``     - first turns that conversations share
* ``filter_audit``    - overlap of text filters in every order
* ``line_frequency``  - lines that a host repeats, and repetition in a text
"""
