"""Distributed algorithms shared across jobs: domain parsing, fuzzy-join keys, salting and connected components."""
