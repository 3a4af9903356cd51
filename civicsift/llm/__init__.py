"""Preparing text corpora for language-model training: quality selection,
deduplication, decontamination, source mixing, token files, archives, search
and scoring.  Each module holds one operator; ``queries`` applies them to the
tables of a corpus folder."""
