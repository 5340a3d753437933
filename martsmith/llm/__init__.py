"""Training data preparation for language models: filtering, deduplication, scans, mixing and tokenization.

Text operators read the columns ``doc_id`` (an integer that identifies one text) and ``text``; vector operators read
``vec_id`` and ``embedding``. Other columns never affect a result. Operators that add columns overwrite input
columns of the same name and pass the rest through. Nothing outside this subpackage depends on it.
"""
