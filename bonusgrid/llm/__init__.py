"""Operators for preparing large text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns a DataFrame;
:mod:`bonusgrid.llm.queries` applies them to a folder of tables.
"""
