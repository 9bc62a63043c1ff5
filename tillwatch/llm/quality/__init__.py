"""Quality classifier: random-indexing word vectors, pooled per document and fed to a small calibrated neural network."""
