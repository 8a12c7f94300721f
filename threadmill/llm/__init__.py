"""Text corpus preprocessing for language model training.

- Token counting and encoding: ``token_counts``, ``sentence_pieces``.
- Filtering: ``toxicity``, ``url_filter``.
- Deduplication: ``exact_dedup``, ``simhash_dedup``, ``embedding_dedup``, ``line_dedup``.
- Data layout: ``packing``, ``sharding``.
- ``cli``: exposes each operator as a subcommand of ``python -m threadmill.llm``.
- ``queries``: applies each operator to a directory of corpus tables.

Documents are rows with an integer ``doc_id`` and a string ``text``. Nothing else in the library
imports this package.
"""
