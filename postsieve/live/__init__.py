"""Ingest data from the network into the input tables.

Spark plans the requests and distributes them across executors, where a lightweight client sends each one. These are
the only jobs that need the package installed on executors.
"""
