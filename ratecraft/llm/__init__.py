"""Operators for preparing training text: filters, de-duplication, tokenisation, packing and scoring."""
