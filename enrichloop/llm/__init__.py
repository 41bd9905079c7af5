"""Operators for preparing text corpora: de-duplication, filtering, mixing and tokenising.

Every operator is a function of DataFrames. Names of the columns it reads are
parameters; any other column of the input is ignored or passed through as the
operator's docstring says. ``queries`` applies the operators to whole tables.
"""
