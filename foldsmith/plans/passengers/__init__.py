"""Ship passenger survival: profiling, features from names and tickets, and small classifiers."""
