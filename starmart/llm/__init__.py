"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface; `queries` applies them to a
folder of tables. Nothing outside this package imports it.
"""
