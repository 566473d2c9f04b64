"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over a table of documents, pages or phrases;
``queries`` applies them to whole tables with production settings.
"""
