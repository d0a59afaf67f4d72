"""murmuration: incremental text classification and clustering on Spark.

The library turns labelled short texts, arriving as JSON envelopes on a line
stream or as rows of a table, into cleaned tokens and hashed, L2-normalised
term vectors; it trains multinomial Naive Bayes, a linear SVM (SGD) and a
passive-aggressive classifier batch by batch, clusters texts with mini-batch
k-means, projects them to three dimensions and reports per-batch quality.
Every step is a DataFrame job; models are versioned tables.
"""

__version__ = "0.1.0"
