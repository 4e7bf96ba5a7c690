"""Query plan helpers shared by the operators: skew-tolerant rankings and joins."""
