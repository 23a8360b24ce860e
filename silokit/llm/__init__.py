"""Preparation of text corpora for language-model training: licence and secret scans, quality
rules, near-duplicate groups, n-gram scores, tokens, packed sequences, chat formatting, web
archives and nearest-neighbour search, each as a Spark job over whole tables."""
