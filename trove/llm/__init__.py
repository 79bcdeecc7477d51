"""Jobs that prepare a text corpus for training language models.

Each module holds one operator with its own interface and the job that applies
it to the ``documents`` (or ``pages``) table of a folder.
"""
