"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents: deduplication at
document, paragraph and line level, benchmark decontamination, licence and
language labels, language-model scores, tokenisation and token files.
``jobs`` has ready-to-run jobs taking ``(spark, data_dir)``.

Functions that run in Python workers are shipped by value, so executors need
the third-party packages but not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
