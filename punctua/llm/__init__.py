"""Operators that turn web pages and raw documents into training data for language models.

Each module implements one operator that takes DataFrames and produces DataFrames or files.
``queries`` applies them to a folder of corpus tables. Nothing else in the library depends on this
package.
"""
