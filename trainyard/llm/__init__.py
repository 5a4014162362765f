"""Operators that prepare text, web pages, chats and embeddings for language-model training.

Each operator takes its input column names as arguments and reads no other columns. Output columns
added to the input replace existing columns of the same name. Invalid UTF-8 bytes are decoded as
U+FFFD.
"""
