"""DataFrame-in, DataFrame-out operators that compute results for all users or articles in batch."""
