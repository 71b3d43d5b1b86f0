"""Operators for preparing text for language-model training: finding personal data and
toxic text, language and quality classifiers, near-duplicate removal, benchmark
decontamination, tokenising, URL filtering, vector search and page text extraction."""
