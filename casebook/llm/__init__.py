"""Operators for preparing large text corpora: filters, de-duplication, search, packing and archives."""
