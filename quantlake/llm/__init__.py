"""Operators for preparing language-model training text: secret scanning, benchmark
decontamination, toxicity scoring, exact, near and repeated-passage deduplication,
sub-word encoding, language identification, page text extraction, token counts, token
alignment, collocations and quality rules.

Each module holds one operator over DataFrames; :mod:`quantlake.llm.queries` applies
them to a folder of tables."""
