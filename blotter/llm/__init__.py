"""Operators that turn a raw text corpus into training data for language models.

``pseudo_likelihood``  scores documents with a network that predicts each token from bidirectional context
``grammar_shards``     stores token ids as Re-Pair grammars that support random access
``quality``            filters documents using thresholds learned per language and source
``simhash``            clusters near-duplicates, finding every pair within the Hamming distance threshold
``neighbours``         finds nearest neighbours using multiprobe p-stable hashing
``url_filter``         classifies URLs using rules and the words embedded in their names
``packing``            packs token ids into nearly full training sequences
``secret_scan``        detects credentials and filters false positives with a random forest
``mixing``             samples documents from overlapping sources to meet target weights
``toxicity``           detects toxic passages and uses them to score documents
``alignment``          aligns tokens across two vocabularies; ``link_counts`` counts the links over the corpus
``collocations``       ranks phrases by word association, using a de Bruijn graph of the corpus
``chat``               formats conversations containing text and attachments, with a loss mask

Each operator takes and returns DataFrames. ``jobs`` applies them to the tables in a folder.
"""
