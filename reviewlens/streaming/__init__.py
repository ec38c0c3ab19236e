"""Incremental jobs: process the files that have landed since the last run, then stop.

A review can arrive years after it was published, so a watermark would drop late rows, and a state
store without one would grow into a second copy of the data. The jobs therefore keep their state
in their output tables.
"""
