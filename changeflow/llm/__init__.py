"""Preparation of text corpora for language-model training: one module per operator.

``changeflow.llm.jobs`` applies each operator to a folder of tables.
"""
