"""Training data preparation for language models, from web archives to packed sequences.

Nothing else in the library imports this subpackage. In addition to NumPy and Arrow, it requires
``tiktoken``, ``tokenizers`` and ``xxhash`` on the executors.
"""
