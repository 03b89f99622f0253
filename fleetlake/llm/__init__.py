"""Jobs that prepare text corpora for training language models.

Words are runs of characters other than ``[\\x20\\x09-\\x0D]`` throughout, and a
NULL text counts as empty unless a job says otherwise.
"""
