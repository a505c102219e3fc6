"""Text corpus preprocessing for language model training.

Each module implements one operator as DataFrame transformations; ``queries`` applies them to an
input folder. See this package's README for usage.
"""
