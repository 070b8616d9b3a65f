"""cinesim: content-based item similarity on Spark.

Joins film catalog exports, builds one stemmed tag document per item, counts
terms over a bounded vocabulary, scores items by cosine similarity and serves
the most similar items for a title, a film id, a whole catalog or a stream of
lookups.

The package registers itself to be pickled by value, so the few Python
functions that run inside Spark tasks (the stemmer and the tile product) reach
executors without the package being installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
