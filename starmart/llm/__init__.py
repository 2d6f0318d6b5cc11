"""Preparing a text corpus for language-model training.

Exact and near deduplication, removal of repeated passages, language and
toxicity scores, tokenization, packing, token files, chat formatting, exact
vector search, importance sampling, filter audits and source mixing, each as
a Spark job over whole tables.
"""
