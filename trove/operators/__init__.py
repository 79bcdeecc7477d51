"""DataFrame-to-DataFrame operators: corpus cleaning, text features, sampling,
Naive Bayes, nearest neighbours, vector transforms, metrics, matrix and
ordering operators, and the data-parallel neural network."""
