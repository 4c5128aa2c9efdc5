"""Preparing text for language-model training: deduplication, filtering,
extraction, mixing and packing, each as a Spark job over whole tables."""
