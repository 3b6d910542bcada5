"""Preparation of text corpora for language-model training.

Each module is one operator over tables of texts: toxicity, exact and near
duplicates, benchmark decontamination, boilerplate lines, text quality,
licences, personal data, secrets and sequence packing. Operators take
DataFrames and column names; the ``*_job`` functions in
:mod:`opskpi.llm.jobs` apply them to a folder of tables.
"""
