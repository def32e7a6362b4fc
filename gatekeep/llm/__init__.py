"""Preparing training text for language models: filters, duplicate removal, packing and shards."""
