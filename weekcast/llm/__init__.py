"""Operators that prepare text corpora for language-model training.

Web archives, near-duplicate grouping, fingerprints, URL filtering, token
counts, language identification, benchmark decontamination, token-id files,
source mixing and removal of repeated passages, each as a Spark job.
"""
