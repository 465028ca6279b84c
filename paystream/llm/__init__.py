"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface, and a thin
query function taking ``(spark, folder)`` that applies it to a whole table:

* ``chat_format``       - conversations as training text with a loss mask.
* ``quality_ranking``   - document quality learned from preference pairs.
* ``byte_bpe``          - byte-level BPE encoding and decoding.
* ``repeated_passages`` - passages that several documents share.
* ``sharding``          - documents to shards through a weighted hash tree.
* ``near_duplicates``   - documents with nearly the same word shingles.
* ``exact_duplicates``  - documents with the same text.
* ``secrets``           - credentials, and who else in the corpus holds them.
* ``decontamination``   - documents that contain benchmark passages.
* ``toxicity``          - toxicity from the nearest labelled examples.
* ``personal_data``     - personal data, by rules and by boosted trees.
* ``fill_in_middle``    - texts cut and rearranged for filling in the middle.
* ``whitening``         - embeddings on directions of equal variance.

Python code that runs inside tasks travels to the workers by value, so the
package does not have to be installed on them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
