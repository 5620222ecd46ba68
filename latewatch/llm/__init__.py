"""Prepare a text corpus for training language models: extract, filter, deduplicate and mix it.

Documents have a bigint ``doc_id`` and a ``text``; web pages have ``page_id``, ``url`` and ``html``.
Nothing else in latewatch depends on this package.
"""
