"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents or vectors:

    mixing           sources mixed to target weights
    packing          documents packed into fixed-length token sequences
    jaccard_join     groups of documents whose word shingles largely agree
    pii              personal data found and redacted
    neighbours       nearest vectors of a query set
    paragraph_dedup  paragraphs that repeat across documents
    token_counts     token counts of every prefix of a text
    token_files      compressed files of token ids
    lattice_dedup    groups of vectors that point the same way
    toxicity         abusive documents scored
    decontamination  benchmark passages found in documents
    spelling         rare spellings of frequent words
    alignment        tokens of two tokenizers over the same text

``queries`` applies them to the tables of a folder.
"""
