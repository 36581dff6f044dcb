"""Operators that prepare text for training language models: duplicate
removal, decontamination, filtering, extraction and mixing, as Spark jobs
over tables of documents and pages."""
