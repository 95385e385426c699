"""Operators for preparing large text corpora: quality, duplicates, packing, archives, chat logs."""
