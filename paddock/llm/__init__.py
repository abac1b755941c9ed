"""Operators that turn crawled pages and documents into training data:
extraction, language and quality labels, toxicity, exact and near duplicates,
tokenising, packing and chat formatting."""
