"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames and, beside it, the query that
applies it to a folder of tables:

* ``quality``     -- reject documents whose characters or words do not look like
  their language.
* ``simhash``     -- groups of nearly equal documents by fingerprint distance.
* ``privacy``     -- personal data: find, confirm, score and mask it.
* ``packing``     -- pack tokenized documents into fixed-length sequences.
* ``pieces``      -- subword encoding and decoding with a SentencePiece model.
* ``urls``        -- allow or block pages by URL rules and labelled URL templates.
* ``token_files`` -- token-id files with random access to any token.
* ``chat``        -- conversations as training windows with a loss mask.
* ``neighbours``  -- approximate nearest neighbours by inner product.
* ``html_text``   -- main text of web pages without their boilerplate.
"""
