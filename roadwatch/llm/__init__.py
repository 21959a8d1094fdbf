"""Text-corpus preparation for language-model training.

Each module holds one operator: archives of crawled pages, language-model
scores, near-duplicate groups, tokenisation, secrets, benchmark leaks, quality
rules, a quality classifier, chat logs and language identification.  ``jobs``
applies them to the tables of a data folder.
"""
