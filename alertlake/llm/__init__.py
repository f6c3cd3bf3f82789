"""Operations that prepare a text corpus for training language models:
quality rules, deduplication of lines, passages and documents, secret
scanning, tokenization, token counts, packing, a quality classifier and exact
vector search.

Every operator takes DataFrames and plain parameters. Shared conventions:

* A NULL text counts as an empty text; extra columns are ignored unless an
  operator says that it carries them.
* ``doc_id`` may be NULL or repeat. Rows that agree in ``doc_id`` and text are
  treated alike and each gives its own result row.
"""
