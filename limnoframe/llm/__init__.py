"""Preparation of language-model training text: archives, chat turns, language
identification, secrets, benchmark leaks, sharding, quality, packing, toxicity
and near-duplicate joins."""
