"""Operators that prepare a text corpus for training a language model.

Each module implements one operator as a DataFrame function. ``python -m leadlake.llm`` applies any
of them to the tables in a folder. Nothing else in the library imports this package.

========================  ======================================================================
``html_text``             main-text extraction by diffing web pages with similar URLs
``url_filter``            URL filtering with allow/block rules and a Bloom-filtered block list
``licenses``              license text and notice detection with templates compiled to automata
``toxicity``              calibrated toxicity scoring from the nearest labelled examples
``exact_dedup``           exact deduplication by length, then prefix, then full hash
``line_dedup``            deduplication of line sequences with content-defined chunking
``simhash``               near-duplicate detection by Hamming distance between fingerprints
``decontamination``       benchmark overlap detection with a positional inverted index
``preferences``           chosen/rejected pairs formatted as a prompt and masked completions
``bpe``                   byte-level BPE encoding and decoding
``sentence_pieces``       SentencePiece encoding and decoding with a table of distinct chunks
``collocations``          frequent phrases and association scores via Rabin-Karp fingerprints
``conversation_repair``   minimum-cost repair of malformed chats using per-block tables
========================  ======================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
