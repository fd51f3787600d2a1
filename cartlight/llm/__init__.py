"""Text preparation for LLM training: filtering, deduplication, tokenization, packing and search.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless a
docstring says otherwise:

- null text is treated as empty, and long text is never truncated;
- every row is a document, including duplicate rows and rows with a null ``doc_id``;
- other columns are passed through, unless an output column of the same name overwrites them;
- empty input produces an empty result with the usual schema.
"""
