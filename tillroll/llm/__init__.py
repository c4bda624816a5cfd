"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames; :mod:`tillroll.llm.queries` applies
them to stored tables with production parameters. Functions that run on executors
are shipped by value, so a cluster needs the third-party libraries but no installed
copy of this package.
"""

from tillroll.session import pickle_by_value

pickle_by_value(__name__)
