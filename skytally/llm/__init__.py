"""Prepare text corpora for language model training.

| Module | Purpose |
| --- | --- |
| `html_text` | extract the main text from web pages |
| `url_filter` | allow or block URLs |
| `language_id` | detect the language of each document |
| `quality` | filter documents by similarity to trusted text |
| `exact_dedup`, `simhash` | remove exact and near duplicates |
| `secret_scan` | detect credentials |
| `decontamination` | detect benchmark questions, even with changed names and numbers |
| `mixing` | sample sources to target weights |
| `token_counts` | compute document lengths in flat token files |

A corpus is a DataFrame with an integer `doc_id` and a `text` column; see `documents` for how
operators handle nulls, duplicates and extra columns. The rest of the library does not depend on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
