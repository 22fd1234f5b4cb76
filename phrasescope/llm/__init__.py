"""Operators for preparing text corpora: encoding, de-duplication, filtering and labelling.

Every operator takes a DataFrame and column names, reads only those columns (so
other columns, whatever their names, never clash), and returns a DataFrame. The
``*_table`` functions apply an operator to one of the Parquet tables of a folder.
"""
