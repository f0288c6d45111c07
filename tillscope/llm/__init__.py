"""Preparation of text collections for language-model training.

Each module holds one operator, a function of DataFrames, and the function of
``(spark, data_dir)`` that applies it to the tables of a folder:

* ``near_duplicates`` - documents whose word shingles overlap almost wholly
* ``quality_rules``   - line-by-line cleaning and rejection of poor documents
* ``token_counts``    - token counts under a unigram vocabulary
* ``licenses``        - licence notices found inside documents
* ``chat_format``     - conversations written as training text with a loss mask
* ``decontaminate``   - benchmark passages found in and removed from documents
* ``bpe``             - byte-pair encoding and decoding
* ``quality_model``   - a trained classifier of text quality
* ``main_text``       - the article of a web page without its surroundings
* ``secrets``         - passwords, keys and other random strings

``words`` hashes the words of whole Arrow batches with numpy, and ``tables``
reads inputs and cuts lineage through the shared checkpoint folder.
"""
