"""Preparing text for the training of language models.

Each module holds one operator over a DataFrame of documents; ``queries``
applies them to a folder of tables. Operators read the columns they name and
ignore all others. A column that an operator adds replaces one of the same
name.
"""
